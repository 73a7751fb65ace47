"""Shards that all hold the same mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked. A row's fractional
rank (how far down its source it stands) orders all rows, which interleaves the
sources in proportion; equal cuts of that order are the shards. Their row counts
differ by one at most. Only DataFrame functions are used, and texts are not moved
to decide where a document goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.ranking import hash_slice, ranked, seeded_hash
from carelake.llm.text import read_table, saved, unused

SHARDS = 40
SEED = 17


def shard_plan(rows: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in the shard) to small rows.

    ``rows`` needs ``doc_id`` and ``source``; other columns are carried through three
    shuffles, so leave texts out. Null sources form one source, repeated rows are dealt
    out like any others, and an empty table stays empty.
    """
    own = [c for c in rows.columns if c not in ("shard", "slot")]
    dealt = rows.select(*own, seeded_hash(seed, "doc_id").alias("_hash")).withColumn("_slice", hash_slice(F.col("_hash")))
    dealt = ranked(dealt, ["source"], "_slice", ["_hash", "doc_id"], "_rank")
    totals = rows.groupBy(F.col("source").alias("_source")).agg(F.count(F.lit(1)).alias("_total"))
    dealt = dealt.join(totals, F.col("source").eqNullSafe(F.col("_source")))
    dealt = dealt.withColumn("_share", (F.col("_rank") + 0.5) / F.col("_total"))
    dealt = saved(dealt.select(*own, "_share", F.floor(F.col("_share") * 1024).alias("_part"), F.lit(0).alias("_all")), "shards")
    n = dealt.count()
    placed = ranked(dealt, ["_all"], "_part", ["_share", "source", "doc_id"], "_place")
    shard = F.expr(f"_place * {shards} div {max(n, 1)}")
    start = F.expr(f"(shard * {n} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_place") - start).select(*own, "shard", "slot")


def sharded(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """The documents with all their columns, and the ``shard`` and ``slot`` of each.

    A document that stands in the table several times gets a place for every copy.
    """
    own = [c for c in docs.columns if c not in ("shard", "slot")]
    key, places = unused(docs, "_key"), unused(docs, "_places")
    # All places of an id stand in one row, so texts are shuffled once, by id. Ids whose hashes are equal share theirs.
    plan = shard_plan(docs.select("doc_id", "source"), shards, seed).groupBy(F.xxhash64("doc_id").alias(key))
    plan = plan.agg(F.sort_array(F.collect_list(F.struct("source", "shard", "slot"))).alias(places))
    placed = docs.select(*own, F.xxhash64("doc_id").alias(key)).join(plan, key)
    copy = F.row_number().over(Window.partitionBy(key).orderBy("source"))
    place = unused(docs, "_place")
    return placed.withColumn(place, F.element_at(places, copy)).select(*own, F.col(place)["shard"].alias("shard"), F.col(place)["slot"].alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Place all documents in 40 shards of equal row counts and equal mixture.

    ``size`` is the text's bytes plus 16 for its record; a null text has none and the
    checksum of an empty one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return shard_plan(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )
