"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

Nobody has to confirm that a text is harmless. The classifier learns from toxic examples
and from text nobody looked at, some of which is toxic too. Its risk on harmless text is
the risk of calling unlabelled text toxic, less what the toxic share of that text (the
prior) adds to it; where that estimate falls below zero, the fit is undone instead of
driven on. Texts are read whole, as the set of their words and word beginnings.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.langid import training_rows
from carelake.llm.text import byte_table, find_words, read_table, row_of, spans_hash, text_slices, texts_of

BITS = 20
STEM = 5
NOT_WORDS = "".join(chr(c) for c in range(128) if not chr(c).isalpha())
SAMPLE_BYTES = 50_000_000
Rows = tuple[np.ndarray, np.ndarray]


class Model(NamedTuple):
    """The features that count, their weights, and the score's offset."""

    known: np.ndarray
    weights: np.ndarray
    offset: float


def features(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray | None = None) -> Rows:
    """Each row's distinct words and word beginnings, as numbers below ``2 ** BITS``, with the rows' offsets.

    Given weights, only features that have one are returned.
    """
    inside, values = byte_table(NOT_WORDS, True)
    starts, ends, _ = find_words(data, offsets, inside)
    values = values[data]
    long = ends - starts > STEM
    row = row_of(offsets, starts)
    shift = np.uint64(64 - BITS)
    whole = (spans_hash(values, starts, ends) >> shift).astype(np.int64)
    stem = (~spans_hash(values, starts[long], starts[long] + STEM) >> shift).astype(np.int64)
    found, row = np.concatenate([whole, stem]), np.concatenate([row, row[long]])
    if weights is not None:
        known = weights[found] != 0
        found, row = found[known], row[known]
    keys = np.unique((row << BITS) | found)
    return keys & ((1 << BITS) - 1), np.searchsorted(keys >> BITS, np.arange(len(offsets)))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def learn(toxic: Rows, unlabelled: Rows, prior: float, rounds: int = 200, rate: float = 0.1, shrink: float = 0.01, seen: int = 10) -> Model:
    """A model of ``features``, by the non-negative risk estimator.

    With logistic losses, the risk is ``prior * loss(toxic, 1)`` plus the larger of zero and
    ``loss(unlabelled, 0) - prior * loss(toxic, 0)``. Features found in fewer than ``seen``
    texts keep no weight, and every round draws all weights towards zero by ``shrink``, where uninformative ones stay. Both
    steps get smaller from round to round.
    """
    size = 1 << BITS
    known = np.flatnonzero(np.bincount(toxic[0], minlength=size) + np.bincount(unlabelled[0], minlength=size) >= seen)
    place = np.full(size, -1)
    place[known] = np.arange(len(known))

    def kept(rows: Rows) -> Rows:
        at = place[rows[0]]
        return at[at >= 0], np.concatenate([[0], np.cumsum(at >= 0)])[rows[1]]

    (tf, to), (uf, uo) = kept(toxic), kept(unlabelled)
    n_toxic, n_unlabelled = len(to) - 1, len(uo) - 1
    w, offset = np.zeros(len(known)), float(np.log(prior / (1 - prior)))
    mean, square = np.zeros(len(known) + 1), np.zeros(len(known) + 1)
    for step in range(1, rounds + 1):
        zt, zu = _sums(w[tf], to) + offset, _sums(w[uf], uo) + offset
        pt, pu = _chance(zt), _chance(zu)
        harmless = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zt).mean()
        if harmless >= 0:
            gt, gu = -prior * np.ones(n_toxic) / n_toxic, pu / n_unlabelled
        else:
            gt, gu = prior * pt / n_toxic, -pu / n_unlabelled
        slope = np.bincount(tf, np.repeat(gt, np.diff(to)), len(known)) + np.bincount(uf, np.repeat(gu, np.diff(uo)), len(known))
        slope = np.append(slope, gt.sum() + gu.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        slower = 1 - (step - 1) / rounds
        move = slower * rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-4)
        w, offset = w - move[:-1], offset - move[-1]
        w = np.sign(w) * np.maximum(np.abs(w) - slower * shrink, 0)
    return Model(known[w != 0], w[w != 0], float(offset))


def scores(texts: pa.Array, model: Model) -> np.ndarray:
    """The chance that each text is toxic; a null text counts as empty."""
    weights = np.zeros(1 << BITS)
    weights[model.known] = model.weights
    found = (features(data, offsets, weights) for _, _, data, offsets in text_slices(texts))
    return np.concatenate([np.zeros(0), *(_chance(_sums(weights[f], rows) + model.offset) for f, rows in found)])


def toxicity(text: str | Column, model: Model) -> Column:
    """``scores`` for a text column of any table."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(scores(texts, model))

    return score(text)


def _feature_lists(texts: pa.Array) -> pa.Array:
    lists = []
    for _, _, data, offsets in text_slices(texts):
        found, rows = features(data, offsets)
        lists.append(pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(found, pa.int32())))
    return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))


def _sample(docs: DataFrame, rows: int, among: DataFrame | None = None) -> Rows:
    """Features of up to ``rows`` whole documents and ``SAMPLE_BYTES`` of text, in the order of a hash of their ids.

    ``among`` names the ids to choose from. Only ids and sizes are joined and sorted; texts stay where they are read.
    """
    sizes = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.octet_length("text").alias("size"))
    if among is not None:
        sizes = sizes.join(among, "doc_id", "left_semi")
    first = sizes.orderBy(F.xxhash64(F.lit(13), "doc_id"), "doc_id").limit(rows).collect()
    total = np.cumsum([row["size"] or 0 for row in first])
    ids = sorted({row["doc_id"] for row, bytes_so_far in zip(first, total) if bytes_so_far <= SAMPLE_BYTES})
    chosen = docs.sparkSession.createDataFrame([(i,) for i in ids], "doc_id long")
    lists_of = F.arrow_udf(_feature_lists, "array<int>")
    found = docs.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).select("doc_id", lists_of("text").alias("found")).collect()
    lists = [row["found"] for row in sorted(found)]
    return np.array([f for one in lists for f in one], np.int64), np.cumsum([0, *map(len, lists)])


def learned(docs: DataFrame, toxic: DataFrame, prior: float, toxic_rows: int = 1500, unlabelled_rows: int = 5000) -> Model:
    """Learn from documents of which the share ``prior`` is toxic, though only those in ``toxic`` are known to be.

    ``docs`` needs ``doc_id`` (long) and ``text``, ``toxic`` only ``doc_id``; other columns are ignored. Whole
    documents are sampled, at most as many as the last arguments say and 50 MB of text for either side; these
    bounds hold for learning only. Rows without an id teach nothing, and repeated ids count once. Without toxic
    examples every text scores the prior.
    """
    prior = min(max(prior, 1e-4), 1 - 1e-4)
    examples, others = _sample(docs, toxic_rows, toxic), _sample(docs, unlabelled_rows)
    if len(examples[1]) < 2:
        return Model(np.zeros(0, np.int64), np.zeros(0), float(np.log(prior / (1 - prior))))
    return learn(examples, others, prior)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents; the labels of a fifth of them are held out from learning."""
    docs = texts_of(read_table(spark, root, "documents"))
    labels = read_table(spark, root, "labels").where(training_rows() & F.col("toxic").isNotNull())
    prior = labels.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    model = learned(docs.where(training_rows()), labels.where("toxic = 1"), prior)
    scored = docs.select("doc_id", (~training_rows()).alias("held_out"), toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
