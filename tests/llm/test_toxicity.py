"""Toxicity scores from confirmed toxic examples and unlabelled text."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from carelake.llm import toxicity
from carelake.llm.text import read_table
from carelake.llm.toxicity import document_toxicity, learn, learned


def test_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = read_table(spark, root, "labels").select("doc_id", "toxic")
    rows = document_toxicity(spark, root).where("held_out").join(labels, "doc_id").collect()
    toxic, clean = ([r for r in rows if r.toxic == label] for label in (1, 0))
    ranked = np.mean([(a.score > b.score) + (a.score == b.score) / 2 for a in toxic for b in clean])
    assert ranked > 0.95 and np.mean([r.predicted for r in toxic]) > 0.6
    assert np.mean([r.predicted for r in clean]) < 0.02


def test_toxic_text_is_found_among_unlabelled_text(documents):
    # Made-up texts: the word "vile" stands for abuse, and a fifth of the texts that nobody confirmed hold it too.
    rng = random.Random(5)
    words = [f"word{i}" for i in range(200)]

    def text(toxic: bool) -> str:
        return " ".join(rng.choices(words, k=30) + ["Vile!"] * toxic)

    bad = documents([(i, text(True)) for i in range(150)] + [(None, "vile"), (1, "repeated id")])
    other = documents([(1000 + i, text(i % 5 == 0)) for i in range(600)])
    model = learned(bad.union(other), bad.select("doc_id"), 0.36)
    tested = documents([(1, text(True)), (2, text(False)), (3, None), (4, ""), (5, text(False) * 20_000 + " vile"), (5, text(True)), (None, "!!")])
    got = tested.withColumn("score", F.lit("own")).select("doc_id", toxicity.toxicity("text", model).alias("chance")).collect()
    assert len(got) == 7 and all(0 <= r.chance <= 1 for r in got)
    assert sorted((r.doc_id or 0) for r in got if r.chance >= 0.5) == [1, 5, 5]
    assert tested.limit(0).select(toxicity.toxicity("text", model)).count() == 0


def test_without_examples_all_texts_score_the_prior(documents):
    docs = documents([(1, "some text"), (2, None)])
    model = learned(docs, docs.select("doc_id").limit(0), 0.25)
    assert [round(r[0], 9) for r in docs.select(toxicity.toxicity("text", model)).collect()] == [0.25, 0.25]


def test_estimator_corrects_for_toxic_texts_in_the_unlabelled_part():
    # Feature 1 marks toxic texts; they are half of the unlabelled ones. A plain classifier would call it undecided.
    toxic = np.ones(100, np.int64), np.arange(101)
    unlabelled = np.tile([1, 2], 100), np.arange(201)
    model = learn(toxic, unlabelled, 0.5, shrink=0.0)
    weight = dict(zip(model.known.tolist(), model.weights.tolist()))
    assert weight[1] + model.offset > 1 and weight[2] + model.offset < -1
