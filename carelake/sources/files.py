"""Format-dispatched reads and writes of whole tables (Parquet, CSV with header, JSON)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FORMATS = ("parquet", "csv", "json")


def detect_format(path: str, fmt: str | None = None) -> str:
    """The format named by the caller, else by the path's extension, else Parquet."""
    if fmt:
        if fmt not in FORMATS:
            raise ValueError(f"unsupported format {fmt!r}; expected one of {FORMATS}")
        return fmt
    lower = path.rstrip("/").lower()
    for f in ("csv", "json"):
        if lower.endswith("." + f):
            return f
    return "parquet"


def read_table(spark: SparkSession, path: str, fmt: str | None = None, schema=None) -> DataFrame:
    """Read a table; CSV has a header row, JSON may span lines (one document or array per file)."""
    kind = detect_format(path, fmt)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    if kind == "csv":
        return reader.option("header", "true").option("escape", '"').option("multiLine", "true").csv(path)
    if kind == "json":
        return reader.option("multiLine", "true").json(path)
    return reader.parquet(path)


# Values keep their padding, so a copy reads back as it was.
EXACT_CSV = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table at ``path`` in the given format."""
    kind = detect_format(path, fmt)
    writer = df.write.mode("overwrite")
    if kind == "csv":
        writer.options(**EXACT_CSV).csv(path)
    else:
        writer.format(kind).save(path)
