"""From a table of documents to training shards.

Each stage takes (spark, docs, root), where ``root`` holds the tables, and returns what it
keeps. Stages are written as Parquet and read back in between, so none is ever repeated and a
lost executor costs no more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.decontaminate import without_passages
from carelake.llm.langid import identify
from carelake.llm.mixing import mixed
from carelake.llm.sharding import sharded
from carelake.llm.similar import one_of_each
from carelake.llm.text import read_table, saved


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters, such as empty ones, and name the language of all others by their text.

    Given labels are what is learned from; a wrong one is put right unless its own document is
    in the sample. Without any labels, all documents are ``und``.
    """
    # All other columns travel in one, where no name of theirs can clash.
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    found = identify(docs.where(F.col("text").rlike(r"\p{L}")).select("text", others), docs.select("doc_id", "text", "lang"))
    kept = {"text": F.col("text"), "lang": F.col("lang_pred").alias("lang")}
    return found.select(*[kept.get(c, F.col("others")[c].alias(c)) for c in docs.columns])


def distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return one_of_each(docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of a benchmark item."""
    return without_passages(docs, read_table(spark, root, "benchmark"))


def weighted_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents of each source, some of them twice, until it has its share of words."""
    return mixed(docs)


def even_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add ``shard`` and ``slot``, so that all shards hold the same mixture."""
    return sharded(docs)


STAGES = [
    ("language", known_language),
    ("near_copies", distinct_texts),
    ("benchmarks", no_benchmarks),
    ("mixture", weighted_sources),
    ("shards", even_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in turn, from the table ``documents`` to documents with their shards."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), f"stage-{name}")
    return docs
