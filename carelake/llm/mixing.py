"""Mix sources to target weights by whole documents.

Every source has a target number of words. Whole passes over the source cover as much
of it as they can; the rest is a subset-sum problem over document lengths. Documents
are counted by exact length, an equal share of every length is taken, and a knapsack with
room for several of the longest documents fills what is left to the word where the lengths
allow it. Which documents of
a length are taken is decided by a seeded hash, so reruns agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.ranking import hash_slice, ranked, seeded_hash
from carelake.llm.text import read_table, saved, unused

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MOST_REPEATS = 2
SEED = 23
KNAPSACK_WORDS = 20_000
KNAPSACK_LONGEST = 8


def word_count(col: str = "text") -> F.Column:
    """Words of a text, divided by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET, most: int = MOST_REPEATS) -> DataFrame:
    """Each source's ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources in code-point order (null last) take the weights in turn and share
    ``budget`` times all words. A target stops at ``most`` times its source's size; the
    excess goes to the others by weight. Sources reach their limit in the order of
    limit over weight, so running sums in that order give the final shares at once.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1
    per = per.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
    per = per.withColumn("_limit", F.col("source_size") * float(most)).withColumn("_full_at", F.col("_limit") / F.col("_weight"))
    by = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    total = F.sum("source_size").over(Window.partitionBy()) * float(budget)
    full_before = F.coalesce(F.sum("_limit").over(by.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("_weight").over(by.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    per = per.withColumn("_share", (total - full_before) / weight_left)
    # The first source whose limit is not reached fixes the share of one unit of weight.
    not_full = F.when(F.col("_full_at") >= F.col("_share"), F.col("_full_at"))
    level = F.min_by("_share", not_full).over(Window.partitionBy())
    target = F.least(F.col("_limit"), F.coalesce(level * F.col("_weight"), F.col("_limit")))
    return per.select("source", "source_size", target.alias("target"))


def fill_knapsack(lengths: list[int], counts: list[int], room: int) -> list[int]:
    """How many of each length to take so that their sum comes closest to ``room`` from below.

    Each length may be taken up to its count; counts are split into powers of two. For every
    sum, the step that reached it first is kept, which leads back to the documents.
    """
    first, steps, top = np.full(room + 1, -1, np.int32), [], 0
    first[0] = 0
    for i, (length, count) in enumerate(zip(lengths, counts)):
        if not 0 < length <= room:
            continue
        count, part = min(count, room // length), 1
        while count > 0:
            part = min(part, count)
            steps.append((i, part))
            jump = length * part
            top = min(room, top + jump)
            new = (first[: top + 1 - jump] >= 0) & (first[jump : top + 1] < 0)
            first[jump : top + 1][new] = len(steps)
            count -= part
            part *= 2
        if first[room] >= 0:
            break
    at, taken = int(np.flatnonzero(first >= 0)[-1]), [0] * len(lengths)
    while at:
        i, part = steps[first[at] - 1]
        taken[i] += part
        at -= lengths[i] * part
    return taken


def plan_lengths(lengths: list[int], counts: list[int], target: float) -> tuple[int, list[int]]:
    """Whole passes over a source, and how many documents of each length to add.

    An equal share of every length comes first, then single documents from the longest
    down, then the knapsack. The first two leave it room for several of the longest documents.
    """
    total = sum(n * c for n, c in zip(lengths, counts))
    if total <= 0:
        return 0, [0] * len(lengths)
    goal = round(target)
    passes, room = divmod(goal, total)
    spare = max(KNAPSACK_WORDS, KNAPSACK_LONGEST * max(lengths))
    taken = [c * max(0, room - spare) // total for c in counts]
    room -= sum(n * t for n, t in zip(lengths, taken))
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        if lengths[i] > 0 and room > spare:
            more = min(counts[i] - taken[i], (room - spare) // lengths[i])
            taken[i] += more
            room -= more * lengths[i]
    # In a scattered order, so that the knapsack does not prefer short documents.
    order = sorted(range(len(lengths)), key=lambda i: (lengths[i] * 2654435761 % 2**32, i))
    for i, n in zip(order, fill_knapsack([lengths[i] for i in order], [counts[i] - taken[i] for i in order], room)):
        taken[i] += n
    return passes, taken


def _plan_source(table: pd.DataFrame) -> pd.DataFrame:
    table = table.sort_values("size")
    passes, taken = plan_lengths(table["size"].tolist(), table["n"].tolist(), float(table["target"].iloc[0]))
    return table.assign(passes=passes, extra=taken)[["source", "size", "source_size", "target", "passes", "extra"]]


def mix(docs: DataFrame, seed: int = SEED, **targets) -> DataFrame:
    """One row per document with ``size``, its source's target and ``repeats`` (0, 1, 2).

    ``docs`` needs ``doc_id``, ``source`` and ``text``. Documents without words are never
    taken. Null sources form one source; repeated rows count one by one.
    """
    sized = saved(docs.select("doc_id", "source", word_count().alias("size")), "mix")
    goals = source_targets(sized, **targets)
    lengths = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    lengths = lengths.join(goals.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of"))).drop("_of")
    plan = lengths.groupBy("source").applyInPandas(
        _plan_source, "source string, size long, source_size long, target double, passes long, extra long"
    )
    plan = saved(plan.select(F.col("source").alias("_source"), F.col("size").alias("_size"), "source_size", "target", "passes", "extra"), "mix")
    rows = sized.withColumn("_hash", seeded_hash(seed, "doc_id")).withColumn("_slice", hash_slice(F.col("_hash")))
    rows = ranked(rows, ["source", "size"], "_slice", ["_hash", "doc_id"], "_rank")
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")))
    repeats = F.when(F.col("size") > 0, F.col("passes") + (F.col("_rank") < F.col("extra")).cast("long")).otherwise(0)
    return rows.select("doc_id", "source", "size", "source_size", "target", repeats.cast("int").alias("repeats"))


def mixed(docs: DataFrame, seed: int = SEED, **targets) -> DataFrame:
    """The mix itself: documents with all their columns, each as often as it is taken."""
    own = docs.columns
    key, times = unused(docs, "_id"), unused(docs, "_repeats")
    plan = mix(docs, seed, **targets).groupBy(F.col("doc_id").alias(key)).agg(F.max("repeats").alias(times)).where(F.col(times) > 0)
    taken = docs.join(plan, F.col("doc_id").eqNullSafe(F.col(key)))
    return taken.select(*own, F.explode(F.sequence(F.lit(1), F.col(times))).alias(times)).select(*own)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix of all sources takes, repeats counted."""
    plan = mix(read_table(spark, root, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source", "repeats"
    )
