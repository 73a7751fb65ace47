from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession


@pytest.fixture
def documents(spark: SparkSession):
    """Build a documents table from (doc_id, text[, lang, source]) rows."""

    def build(rows: list[tuple]) -> DataFrame:
        full = [(r + ("en", "a"))[:4] if len(r) == 2 else r for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string").repartition(3)

    return build
