"""Reading CSV drop folders whose files may differ in header: columns are matched by name.

One Spark CSV scan applies one schema by position, which would silently misalign
files of different layouts or with reordered headers. Here every file is read
once as raw text fields; each file's first record is its header (files are read
whole, one task per file, so read order is line order), and every value is
placed under the column its own file's header names. The distinct headers (one
per layout) are the only thing brought to the driver, to fix the output columns.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from carelake.session import materialize
from carelake.sources.checked import check_csv_files

LOG = logging.getLogger(__name__)


def read_csv_by_header(spark: SparkSession, root: str, glob: str = "*.csv*", checked: DataFrame | None = None) -> DataFrame:
    """Every CSV file under ``root`` (recursively), columns by header name, plus ``source_file``.

    Values stay text, as landed; a column missing from a file's header is null for
    that file's rows. ``source_file`` is the file's base name and ``line_no`` the
    1-based data line within it (header excluded), unless the files carry one.

    ``checked`` is the result of ``check_csv_files``, if the caller has it. Files with a problem are
    left out whole, and reported in the log; all others are read.
    """
    checked = materialize(check_csv_files(spark, root, glob)) if checked is None else checked
    bad = checked.where("problem is not null").select(F.col("path").alias("_path"), "problem")
    for row in bad.collect():
        LOG.error("%s was skipped: %s", row["_path"], row["problem"])
    headers = [r[0] for r in checked.where("problem is null").select("header").distinct().collect()]
    if not headers:
        return spark.createDataFrame([], "source_file string, line_no int")
    max_columns = max(map(len, headers))
    schema = StructType([StructField(f"_c{i}", StringType()) for i in range(max_columns)])
    raw = (
        spark.read.schema(schema)
        .option("header", "false")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .option("multiLine", "true")
        .option("escape", '"')
        .option("ignoreCorruptFiles", "true")
        .csv(root)
        .select(
            F.col("_metadata.file_path").alias("_path"),
            F.monotonically_increasing_id().alias("_rid"),
            F.array(*[F.col(f"_c{i}") for i in range(max_columns)]).alias("_v"),
        )
    )
    raw = raw.join(F.broadcast(bad.select("_path")), "_path", "left_anti")
    w = Window.partitionBy("_path").orderBy("_rid")
    tagged = raw.withColumns({"_h": F.first("_v").over(w.rowsBetween(Window.unboundedPreceding, 0)), "_n": F.row_number().over(w)})
    names: list[str] = []
    for h in headers:
        for name in h:
            if name is not None and name not in names:
                names.append(name)
    rows = tagged.where(F.col("_n") > 1)
    cols = []
    for name in names:
        pos = F.array_position(F.col("_h"), F.lit(name)).cast("int")
        cols.append(F.when(pos > 0, F.element_at(F.col("_v"), pos)).alias(name))
    extra = [F.regexp_extract(F.col("_path"), r"([^/]+)$", 1).alias("source_file")]
    if "line_no" not in names:
        extra.append((F.col("_n") - 1).cast("int").alias("line_no"))
    return rows.select(*cols, *extra)
