"""Language identification by cross-parsing entropy.

A sample of labelled text per language is turned into a suffix automaton, which knows
every substring of it. A document is parsed into the longest phrases each automaton
knows. A phrase costs the bits that name a place in the sample, so that languages with
little text to learn from compare fairly; the language that needs the fewest bits describes
the document best. Automata become transition tables, so numpy parses thousands of text
pieces at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.text import read_table, text_slices, texts_of

SAMPLE_DOCS = 64
SAMPLE_CHARS = 32_000
DENSE_LETTERS = 255
PIECE = 512
UNKNOWN = "und"
Follow = Callable[[np.ndarray, np.ndarray], np.ndarray]


def training_rows(folds: int = 5) -> Column:
    """Documents to learn from: those outside the held-out fold of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds != 0


def labelled_sample(docs: DataFrame, rows: int = SAMPLE_DOCS, chars: int = SAMPLE_CHARS) -> dict[str, str]:
    """Text to learn from per language: at most ``rows`` documents and ``chars`` characters.

    The documents are the first of each language in the order of a hash of their ids.
    Each gives an equal share of the characters; what short ones leave over goes to the
    longer ones. These bounds limit what is learned
    from, never what is predicted.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64(F.lit(5), "doc_id"), "doc_id")
    usable = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & (F.length("text") > 0))
    ids = usable.select("doc_id", "lang", F.length("text").alias("_size")).withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= rows)
    # With the i shortest taken whole, the others share what is left; the largest such share fits.
    by_size = Window.partitionBy("lang").orderBy("_size", "_n")
    shorter = F.coalesce(F.sum("_size").over(by_size.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.count(F.lit(1)).over(Window.partitionBy("lang")) - F.row_number().over(by_size) + 1
    ids = ids.withColumn("_share", F.ceil((F.lit(chars) - shorter) / others))
    ids = ids.withColumn("_share", F.max("_share").over(Window.partitionBy("lang"))).groupBy("doc_id").agg(F.max("_share").cast("int").alias("_share"))
    part = F.substring("text", F.lit(1), F.col("_share")).alias("text")
    found = docs.where(F.col("lang").isNotNull()).join(F.broadcast(ids), "doc_id").select("lang", "doc_id", part).collect()
    out: dict[str, list[str]] = {}
    for row in sorted(found, key=lambda r: (r["lang"], r["doc_id"], r["text"] or "")):
        out.setdefault(row["lang"], []).append(row["text"] or "")
    return {lang: "\n".join(texts)[:chars] for lang, texts in out.items()}


def letters(codes: np.ndarray) -> np.ndarray:
    """Lower-cased code points, with 32 for all that isn't a letter."""
    fold = _fold()
    return fold[np.minimum(codes, len(fold) - 1)]


@lru_cache(maxsize=1)
def _fold() -> np.ndarray:
    fold = np.full(0x30000, 32, np.uint32)
    for c in range(0x30000):
        if not 0xD800 <= c < 0xE000 and chr(c).isalpha():
            low = chr(c).lower()
            fold[c] = ord(low) if len(low) == 1 else c
    fold[-1] = 32
    return fold


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def squeeze(codes: np.ndarray) -> np.ndarray:
    """Drop all but the first of neighbouring gaps."""
    gap = codes == 32
    keep = np.ones(len(codes), bool)
    keep[1:] = ~(gap[1:] & gap[:-1])
    return codes[keep]


def _transitions(symbols: list[int]) -> list[dict[int, int]]:
    """The automaton of all substrings: for each state, where each symbol leads."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for s in symbols:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and s not in step[p]:
            step[p][s] = new
            p = link[p]
        if p >= 0:
            q = step[p][s]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                twin = len(step)
                step.append(dict(step[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = twin
                while p >= 0 and step[p].get(s) == q:
                    step[p][s] = twin
                    p = link[p]
        last = new
    return step


def _restarts(step: list[dict[int, int]], alphabet: int) -> np.ndarray:
    return np.array([2 * step[0].get(s, 0) + 1 for s in range(alphabet)], np.int32)


def suffix_automaton(symbols: list[int], alphabet: int) -> np.ndarray:
    """Transitions of the automaton of all substrings, as ``2 * state + new phrase``.

    Where no longer match exists, the phrase ends and the next one starts with the
    symbol that broke it.
    """
    step = _transitions(symbols)
    table = np.tile(_restarts(step, alphabet), (len(step), 1))
    for state, out in enumerate(step):
        for s, to in out.items():
            table[state, s] = 2 * to
    return table


def follower(symbols: list[int], alphabet: int) -> Follow:
    """``suffix_automaton`` as a function of states and symbols.

    Scripts with thousands of letters would make its table too large; for them only the
    transitions that exist are kept, in order, and searched.
    """
    if alphabet <= DENSE_LETTERS + 1:
        flat = suffix_automaton(symbols, alphabet).ravel()
        return lambda state, symbol: flat[state * alphabet + symbol]
    step = _transitions(symbols)
    restart = _restarts(step, alphabet)
    pairs = np.array(sorted((state * alphabet + s, 2 * to) for state, out in enumerate(step) for s, to in out.items()), np.int64)
    keys, to = pairs[:, 0].copy(), pairs[:, 1].astype(np.int32)

    def follow(state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        key = state.astype(np.int64) * alphabet + symbol
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        return np.where(keys[at] == key, to[at], restart[symbol])

    return follow


@lru_cache(maxsize=1)
def _automata(sample: tuple[tuple[str, str], ...]) -> list[tuple[np.ndarray, Follow, float]]:
    """Per language: each letter's symbol (0 if the sample lacks it), the automaton, and a phrase's bits."""
    out = []
    for _, text in sample:
        codes = squeeze(letters(_codes(text)))
        own = np.unique(codes)
        symbol = np.zeros(0x30000, np.uint16)
        symbol[own] = np.arange(1, len(own) + 1)
        out.append((symbol, follower(symbol[codes].tolist(), len(own) + 1), float(np.log2(len(codes) + 1))))
    return out


def phrase_bits(codes: np.ndarray, offsets: np.ndarray, automata: list[tuple[np.ndarray, Follow, float]]) -> np.ndarray:
    """Bits each language needs for each row, texts being parsed in pieces of 512 letters."""
    counts = np.diff(offsets)
    pieces = -(-counts // PIECE)
    row = np.repeat(np.arange(len(counts)), pieces)
    first = np.concatenate([[0], np.cumsum(pieces)[:-1]])
    start = offsets[row] + (np.arange(len(row)) - first[row]) * PIECE
    length = np.minimum(offsets[row + 1] - start, PIECE)
    order = np.argsort(-length, kind="stable")
    start, length, row = start[order], length[order], row[order]
    live = np.searchsorted(-length, -np.arange(PIECE), "left")  # pieces longer than each step
    result = np.zeros((len(counts), len(automata)))
    for j, (symbol, follow, bits) in enumerate(automata):
        symbols = symbol[codes]
        state, phrases = np.zeros(len(row), np.int32), np.ones(len(row), np.int32)
        for t in range(int(length[0]) if len(length) else 0):
            n = live[t]
            to = follow(state[:n], symbols[start[:n] + t])
            phrases[:n] += to & 1
            state[:n] = to >> 1
        result[:, j] = bits * np.bincount(row, phrases, len(counts))
    return result


def predict(texts: pa.Array, sample: tuple[tuple[str, str], ...]) -> tuple[list[str], np.ndarray]:
    """The language of each text and how much better it fits than the next one (0 to 1)."""
    languages, scores = [], []
    names = np.array([lang for lang, _ in sample] + [UNKNOWN], object)
    automata = _automata(sample)
    for _, _, data, offsets in text_slices(texts):
        codes = letters(_codes(data.tobytes().decode("utf-8", "replace")))
        # Character offsets: bytes that begin a character, up to each row's end.
        begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        offsets = begins[offsets]
        gap = codes == 32
        keep = np.ones(len(codes), bool)
        keep[1:] = ~(gap[1:] & gap[:-1])
        keep[offsets[:-1][np.diff(offsets) > 0]] = True
        known = np.concatenate([[0], np.cumsum(~gap)])
        has_letters = np.diff(known[offsets]) > 0
        offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
        if not automata:
            languages += [UNKNOWN] * (len(offsets) - 1)
            scores.append(np.zeros(len(offsets) - 1))
            continue
        cost = phrase_bits(codes[keep], offsets, automata)
        best = np.where(has_letters, cost.argmin(axis=1), len(automata))
        ranked = np.sort(cost, axis=1)
        margin = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1) if len(automata) > 1 else np.ones(len(best))
        languages += names[best].tolist()
        scores.append(np.where(has_letters, margin, 0.0))
    return languages, np.concatenate(scores) if scores else np.zeros(0)


def _predictor(sample: tuple[tuple[str, str], ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = predict(batch.column("text"), sample)
            columns = [batch.column(i) for i, name in enumerate(batch.schema.names) if name not in ("lang_pred", "score")]
            names = [name for name in batch.schema.names if name not in ("lang_pred", "score")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64())], [*names, "lang_pred", "score"])

    return run


def identify(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to the documents, learning from ``labelled``.

    ``labelled`` needs ``doc_id``, ``text`` and ``lang``. A null text or one without
    letters is ``und`` with score 0, as is everything when nothing is labelled.
    Columns of ``docs`` named like the new ones are replaced.
    """
    sample = tuple(sorted(labelled_sample(labelled).items()))
    own = docs.drop("lang_pred", "score")
    schema = own.withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema
    for field in schema:
        field.nullable = True
    return own.mapInArrow(_predictor(sample), schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of all documents; a fifth of them is held out from learning."""
    docs = read_table(spark, root, "documents")
    labelled = docs.where(training_rows()).select("doc_id", "text", "lang")
    return identify(texts_of(docs), labelled).select("doc_id", (~training_rows()).alias("held_out"), "lang_pred", "score")
