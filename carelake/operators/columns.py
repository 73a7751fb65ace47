"""Column-level table operators: name normalisation, keep-if-present selects, conforming."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def normalise_columns(df: DataFrame) -> DataFrame:
    """Lower-case column names and turn each space into ``_``; collisions are an error."""
    names = [c.lower().replace(" ", "_") for c in df.columns]
    if names == df.columns:
        return df
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalising: {df.columns}")
    return df.toDF(*names)


def select_present(df: DataFrame, mapping: Sequence[tuple[str, str]] | Iterable[str]) -> DataFrame:
    """Select listed columns that exist, in list order, renaming ``(source, target)`` pairs."""
    pairs = [(m, m) if isinstance(m, str) else m for m in mapping]
    return df.select(*[F.col(s).alias(t) for s, t in pairs if s in df.columns])


def conform(df: DataFrame, target: StructType, defaults: dict | None = None) -> tuple[DataFrame, list[str], list[str]]:
    """Shape ``df`` to ``target``: shared columns in target order, cast to the target types.

    Missing columns take ``defaults`` (a Column per name) or null; extra columns are
    dropped. NaN becomes null before any cast. Returns the frame, the extra names
    and the missing names; fails when the two share no column.
    """
    defaults = defaults or {}
    have = set(df.columns)
    shared = [f.name for f in target.fields if f.name in have]
    if not shared:
        raise ValueError("source and target share no column")
    extra = [c for c in df.columns if c not in {f.name for f in target.fields}]
    missing = [f.name for f in target.fields if f.name not in have]
    types = dict(df.dtypes)
    cols = []
    for f in target.fields:
        if f.name in have:
            c = F.col(f.name)
            if types[f.name] in ("double", "float"):
                c = F.when(~F.isnan(c), c)
            cols.append(c.try_cast(f.dataType).alias(f.name))
        else:
            cols.append(defaults.get(f.name, F.lit(None)).try_cast(f.dataType).alias(f.name))
    return df.select(*cols), extra, missing
