"""Language identification, token counts, benchmark search and language-model scores."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carelake.llm import decontaminate
from carelake.llm.decontaminate import benchmark_windows, covered_words, find_passages, without_passages
from carelake.llm.gru import log_probabilities, new_network, score, step, train
from carelake.llm.langid import document_languages, identify, labelled_sample, suffix_automaton
from carelake.llm.lmscore import document_likelihoods, score_documents
from carelake.llm.text import read_table, setting, tokenizer_path
from carelake.llm.tokencount import MODEL, token_counts


def test_automaton_parses_into_longest_phrases():
    rng = random.Random(1)
    learned, text = ([rng.randrange(4) for _ in range(n)] for n in (60, 200))
    table = suffix_automaton(learned, 5)
    state, phrases = 0, 1
    for s in text:
        to = int(table[state, s])
        phrases, state = phrases + (to & 1), to >> 1
    known = {tuple(learned[i:j]) for i in range(60) for j in range(i + 1, 61)}
    by_hand, phrase = 1, ()
    for s in text:
        phrase += (s,)
        if phrase not in known:
            by_hand, phrase = by_hand + 1, (s,)
    assert phrases == by_hand


def test_languages_of_held_out_documents(spark, sf01):
    got = document_languages(spark, sf01).where("held_out").join(read_table(spark, sf01, "documents").select("doc_id", "lang"), "doc_id")
    assert got.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_texts(documents):
    # Made-up sentences stand in for labelled text.
    rows = [(1, "the stone and the river " * 20, "en", "a"), (2, "der Stein und der Fluss " * 20, "de", "a"), (3, None, None, None), (4, "12 !", "en", "a"), (5, "the river 𝒳", None, "a"), (5, "the river 𝒳", None, "a")]
    docs = documents(rows).withColumn("score", F.lit("old"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify(docs, docs).collect()}
    assert [got[i][0] for i in range(1, 6)] == ["en", "de", "und", "und", "en"] and all(0 <= s <= 1 for _, s in got.values())
    assert {r.lang_pred for r in identify(docs, docs.where("false")).collect()} == {"und"}
    assert identify(docs.where("false"), docs).count() == 0


def test_rare_languages_and_large_scripts(documents):
    # Made-up languages: words of random letters. "rare" has two labelled documents, "often" has 80.
    rng = random.Random(3)
    script = lambda first, n: [chr(first + i) for i in range(n)]
    words = lambda letters, n, size: ["".join(rng.choices(letters, k=size)) for _ in range(n)]
    often, rare = words("abcdefghij", 900, 4), words("abcdefghij", 900, 4)
    east, west = words(script(0x4E00, 600), 400, 2), words(script(0x5E00, 600), 400, 2)
    text = lambda own, n: " ".join(rng.choices(own, k=n))
    known = [(i, text(often, 400), "often") for i in range(80)] + [(100 + i, text(rare, 700), "rare") for i in range(2)]
    known += [(200 + i, text(own, 300), lang) for i, (own, lang) in enumerate([(east, "east"), (west, "west")] * 20)]
    new = {1000 + i: (text(own, 12), lang) for i, (own, lang) in enumerate([(often, "often"), (rare, "rare"), (east, "east"), (west, "west")] * 50)}
    labelled = documents([(*r, "a") for r in known])
    got = {r.doc_id: r.lang_pred for r in identify(documents([(i, t, None, "a") for i, (t, _) in new.items()]), labelled).collect()}
    right = {lang: sum(got[i] == own for i, (_, own) in new.items() if own == lang) for lang in ("often", "rare", "east", "west")}
    assert min(right.values()) >= 45, right
    assert len(labelled_sample(labelled)["rare"]) == sum(len(t) for _, t, lang in known if lang == "rare") + 1


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_token_counts_match_the_library(documents):
    import sentencepiece

    rng = random.Random(1)
    texts = [None, "", " ", "  hi  there\n\n x ", "▁a ▁ b", "<s> </s> <unk> <0x0A>", "ﬁne Ⅳ ①", "a\x00b\tc\r\n", "a" * 3000, "日本語 🎉🎉 ok", "==== ----"]
    texts += ["".join(rng.choice(["a", "b", " ", "  ", "\n", "▁", "é", "ing", "1.", "the "]) for _ in range(rng.randint(1, 60))) for _ in range(400)]
    path = tokenizer_path(MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(documents(list(enumerate(texts))), path).collect()}
    assert got == {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(texts)}


def words_of(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def test_benchmark_search_matches_brute_force(spark, documents):
    rng = random.Random(7)
    words = lambda n: [rng.choice(["the", "of", "Stone", "été", "x1", "moss"]) + rng.choice(["", "", str(rng.randrange(9))]) for _ in range(n)]
    items = [(str(i), " ".join(words(rng.choice([1, 2, 3, 9, 10, 14, 30])))) for i in range(25)] + [("none", None), ("blank", "..."), ("twice", "The of the of the of the of the of the of")]
    rows = [(900, None), (901, ""), (902, "the of " * 30)]
    for i in range(80):
        own = " ".join(words(rng.randint(0, 40)))
        cut = (rng.choice(items)[1] or "").split(" ")
        rows.append((i, own + "!" + ", ".join(cut[rng.randrange(len(cut)) :]).upper() + "\n" + own[:30]))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    expected = {}
    for doc_id, text in rows:
        have, hit, found = words_of(text), set(), set()
        for item, passage in items:
            whole = words_of(passage)
            size = min(10, len(whole))
            for a in range(len(whole) - size + 1) if size else []:
                for b in range(len(have) - size + 1):
                    if have[b : b + size] == whole[a : a + size]:
                        hit |= set(range(b, b + size))
                        found.add(item)
        expected[doc_id] = (len(have), len(hit), sorted(found))
    got = find_passages(documents(rows), benchmark).withColumn("n_hit", covered_words()).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in got} == expected
    clean = {r.doc_id for r in without_passages(documents(rows), benchmark).collect()}
    assert clean == {i for i, (_, n, _) in expected.items() if not n}
    assert find_passages(documents(rows), benchmark.where("false")).where("size(spans) > 0").count() == 0


def test_repeated_rows_stay_apart_however_many_blocks_a_benchmark_has(spark, documents, monkeypatch):
    items = spark.createDataFrame([(str(i), f"made up item number {i} about the river") for i in range(30)], "item_id string, text string")
    rows = [(i % 8, f"it says made up item number {i % 8} about the river and item number 9 about") for i in range(16)] + [(3, "another text"), (None, None)]
    get = lambda: sorted((str(r.doc_id), r.n_words, r.spans, sorted(r["items"])) for r in find_passages(documents(rows), items, window=5).collect())
    one_block = get()
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 300)
    assert get() == one_block and len(one_block) == 18


def test_windows_of_short_and_long_items():
    w = benchmark_windows(["a", "b", "c"], pa.array(["one two", "", "a b c d e f g h i j k"]))
    assert w.item.tolist() == [2, 2, 0] and w.length.tolist() == [10, 10, 2]


def test_gradients_lower_the_loss_and_scores_carry_state():
    rng = np.random.default_rng(2)
    follow = np.array([1, 2, 3, 0])
    sequences = []
    for n in rng.integers(5, 90, 60):
        s = [1]
        while len(s) < n:
            s.append(int(follow[s[-1]]) if rng.random() < 0.9 else int(rng.integers(4)))
        sequences.append(np.array(s))
    net, offsets = train(sequences, 4, epochs=30), np.cumsum([0] + [len(s) for s in sequences])
    flat = np.concatenate(sequences)
    assert score(net, flat, offsets).sum() / len(flat) > -0.35 > score(new_network(4), flat, offsets).sum() / len(flat)
    h, x, total = np.zeros((1, net["state"].shape[0]), np.float32), np.array([0]), 0.0
    for c in sequences[3]:
        h, *_ = step(net, x, h)
        total, x = total + log_probabilities(net, h)[0, c] / np.log(10), np.array([c])
    assert score(net, flat, offsets)[3] == pytest.approx(total, rel=1e-4)


def test_base_scores_match_plain_counts(documents):
    texts = ["The stone the river", None, "", "moss MOSS x", "the x"] * 4
    rows = list(enumerate(texts)) + [(99, "unseen words the")]
    got = {r.doc_id: r for r in score_documents(documents(rows), F.col("doc_id") == 99).collect()}
    tokens = lambda t: (t or "").lower().split() + ["</s>"]
    seen = [w for i, t in rows if i != 99 for w in tokens(t)]
    n, v = len(seen), len(set(seen))
    for i, t in rows:
        own = tokens(t)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(w in seen for w in own), n)
        assert got[i].base_score == pytest.approx(sum(np.log10((seen.count(w) + 1) / (n + v + 1)) for w in own))
        assert got[i].score < 0
    assert score_documents(documents(rows).where("false"), F.lit(False)).count() == 0


def test_word_totals_do_not_depend_on_batches(spark, documents):
    docs = documents([(i, "the stone and the river") for i in range(20)])
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "2"):
        got = score_documents(docs, F.lit(False)).collect()
    assert {r.train_tokens for r in got} == {120}
    # 20 each of stone, and, river and the end, and 40 of the; five distinct words.
    assert got[0].base_score == pytest.approx(4 * np.log10(21 / 126) + 2 * np.log10(41 / 126))


def test_later_parts_of_long_documents_are_learned(documents):
    # Made-up text: what the last document holds comes up only after 44,000 characters of the others.
    rows = [(i, "so " * 14_700 + "left right " * 5_000) for i in range(12)] + [(99, "left right " * 50)]
    got = {r.doc_id: r for r in score_documents(documents(rows), F.col("doc_id") == 99).collect()}
    assert got[99].score / got[99].n_tokens > -0.5


def test_model_beats_word_counts_on_held_out_documents(spark, sf01):
    got = document_likelihoods(spark, sf01).where("held_out")
    better = got.agg(F.sum("score") - F.sum("base_score"), F.sum("n_tokens")).first()
    assert better[0] / better[1] > 0.05


def test_checksums_are_plain_sha256(spark):
    assert spark.range(1).select(F.sha2(F.concat_ws(",", F.array(F.lit("1"), F.lit("2"))), 256)).first()[0] == hashlib.sha256(b"1,2").hexdigest()


def test_shingles_of_overlapping_windows_take_little_memory():
    texts = pa.array([" ".join(f"w{i * 7 % 1000}" for i in range(n, n + 400)) for n in range(250)])
    windows = benchmark_windows([str(i) for i in range(250)], texts)
    tracemalloc.start()
    places = sum(len(keys) for _, _, keys in windows.shingles())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert places == 8 * len(windows.start) and peak < 12 * windows.words.nbytes
