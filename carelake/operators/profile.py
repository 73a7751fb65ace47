"""Table profiling operators: column statistics, example values and duplicate counts.

Statistics over many columns are computed in one pass per table. Distinct
counts and example values go through an unpivot to (column, value) pairs, so one
shuffle serves every column of a table; map-side combining absorbs frequent
values, and example values use a salted top-k, so no task holds a whole column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from carelake.functions.numeric import half_even
from carelake.operators.topk import top_k


def is_numeric(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, NumericType)


def as_text(df: DataFrame, c: str) -> Column:
    """A value as text: dates ``yyyy-MM-dd``, instants in UTC ``yyyy-MM-dd HH:mm:ss[.ffffff]``."""
    t = df.schema[c].dataType
    col = F.col(c)
    if isinstance(t, DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(t, (TimestampType, TimestampNTZType)):
        if isinstance(t, TimestampType):
            epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
            wall = F.timestamp_add("MICROSECOND", F.unix_micros(col), epoch)
        else:
            wall = col
        micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), wall)
        frac = F.pmod(micros, F.lit(1_000_000))
        return F.concat(
            F.date_format(wall, "yyyy-MM-dd HH:mm:ss"),
            F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))).otherwise(F.lit("")),
        )
    return col.cast("string")


def unpivot_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) pairs of the non-null values of ``columns``, as text."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, value string")
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), as_text(df, c).alias("value")) for c in columns]))
    return df.select(cells.alias("_c")).select("_c.column_name", "_c.value").where(F.col("value").isNotNull())


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column: type, nulls, null percent, numeric min/max as text, distinct count of the rest."""
    cols = df.columns
    numeric = [c for c in cols if is_numeric(df, c)]
    other = [c for c in cols if c not in numeric]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        if c in numeric:
            aggs += [F.min(c).cast("string").alias(f"_mn{i}"), F.max(c).cast("string").alias(f"_mx{i}")]
    stats = df.agg(*aggs)
    types = dict(df.dtypes)
    rows = []
    for i, c in enumerate(cols):
        num = c in numeric
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(types[c]).alias("data_type"),
                F.col(f"_n{i}").alias("null_count"),
                (F.col(f"_mn{i}") if num else F.lit(None).cast("string")).alias("min_value"),
                (F.col(f"_mx{i}") if num else F.lit(None).cast("string")).alias("max_value"),
                F.lit(num).alias("_numeric"),
            )
        )
    per_col = stats.select("_rows", F.inline(F.array(*rows)))
    distinct = (
        unpivot_text(df, other).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c"))
        .groupBy("column_name").agg(F.count(F.lit(1)).alias("_d"))
    )
    out = per_col.join(distinct, "column_name", "left")
    pct = F.when(F.col("_rows") > 0, half_even(F.col("null_count") * 100.0 / F.col("_rows"), 2)).otherwise(F.lit(0.0))
    return out.select(
        F.lit(table).alias("table_name"),
        "column_name",
        "data_type",
        "null_count",
        pct.alias("null_percent"),
        "min_value",
        "max_value",
        F.when(~F.col("_numeric"), F.coalesce(F.col("_d"), F.lit(0))).cast("long").alias("distinct_count"),
    )


def sample_values(df: DataFrame, table: str, k: int = 3, width: int = 50) -> DataFrame:
    """Up to ``k`` smallest distinct values (by code point) of each non-numeric column."""
    other = [c for c in df.columns if not is_numeric(df, c)]
    distinct = unpivot_text(df, other).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c")).drop("_c")
    picked = top_k(distinct, ["column_name"], [F.col("value")], k, salt_by=["value"])
    return picked.select(
        F.lit(table).alias("table_name"), "column_name", F.col("rank"), F.substring("value", 1, width).alias("value")
    )


def quality_summary(df: DataFrame, table: str) -> DataFrame:
    """Rows, columns, null cells and rows that repeat an earlier row exactly."""
    null_cells = sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0))
    totals = df.agg(F.count(F.lit(1)).alias("row_count"), null_cells.cast("long").alias("null_cells")).withColumn(
        "table_name", F.lit(table)
    )
    distinct = df.distinct().agg(F.count(F.lit(1)).alias("_distinct")).withColumn("table_name", F.lit(table))
    j = totals.join(distinct, "table_name")
    return j.select(
        "table_name",
        "row_count",
        F.lit(len(df.columns)).alias("column_count"),
        "null_cells",
        (F.col("row_count") - F.col("_distinct")).alias("duplicate_rows"),
    )
