"""Toxicity and quality filters: accuracy on documents whose labels they never saw."""

from __future__ import annotations

import random

import numpy as np
import pytest

from reelrank.llm import quality, toxicity

SCHEMA = "doc_id long, text string, score string, label string, predicted int"


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts: some hold invented insults in changing forms, some are shouted or repeat themselves."""
    draw = random.Random(1)
    words = ["".join(draw.choices("abdeiknorstu", k=draw.randint(2, 9))) for _ in range(900)]
    docs, labels = [], []
    for i in range(900):
        text = draw.choices(words, k=draw.randint(20, 120))
        toxic, good = int(i % 7 == 0), int(i % 5 != 0)
        if toxic:
            for _ in range(3):
                text.insert(draw.randrange(len(text)), draw.choice(["zorgelo", "wuxpla"]) + draw.choice(["", "n", "st", "mi"]))
        if not good:
            text = [f"{w.upper()}!!" for w in text] if i % 2 else [w for w in text[:9] for _ in range(8)]
        docs.append((i, " ".join(text), "x", "y", 5))
        labels.append((i, good, toxic))
    docs += [(900, None, "x", "y", 5), (901, "", "x", "y", 5), (902, "word " * 200_000, "x", "y", 5), (None, "a b", "x", "y", 5), (3, "a", "x", "y", 5)]
    labels += [(900, None, None), (None, 1, 1), (5, 0, 0), (9999, 1, 1)]
    return spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("score, label", [(toxicity.score_toxicity, "toxic"), (quality.score_quality, "quality")])
def test_held_out_accuracy(corpus, score, label):
    docs, labels = corpus
    scored = score(docs, labels)
    assert scored.columns[:4] == ["doc_id", "held_out", "score", "predicted"]
    rows = scored.collect()
    assert len(rows) == docs.count()
    assert all(0 <= r.score <= 1 for r in rows)
    truth = {i: int(i % 7 == 0) if label == "toxic" else int(i % 5 != 0) for i in range(900)}
    held = [r for r in rows if r.held_out and r.doc_id in truth and r.doc_id != 3]
    assert len(held) > 100
    assert np.mean([r.predicted == truth[r.doc_id] for r in held]) > 0.97


def test_filters_keep_columns_and_survive_missing_labels(corpus):
    docs, labels = corpus
    for keep in (toxicity.drop_toxic, quality.drop_poor):
        assert keep(docs, labels).columns == docs.columns
        assert keep(docs, labels.limit(0)).count() == docs.count()
        assert keep(docs.limit(0), labels).count() == 0


def test_rare_insults_count_beside_many_frequent_ones(spark):
    """Made-up texts with invented insults: 120 are frequent, and five stand alone in ten documents each."""
    draw = random.Random(3)
    invent = lambda letters, n: ["".join(draw.choices(letters, k=9)) for _ in range(n)]
    plain, frequent, rare = invent("abdeiknorstu", 600), invent("cfghjlmpqvwxyz", 120), invent("cfghjlmpqvwxyz", 5)
    insults = [draw.sample(frequent, 4) for _ in range(450)] + [[w] for w in rare for _ in range(10)] + [[]] * 1500
    docs = [(i, " ".join(draw.choices(plain, k=20) + words)) for i, words in enumerate(insults)]
    labels = [(i, int(bool(words))) for i, words in enumerate(insults)]
    model = toxicity.fit_toxicity(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert all(model.score_text(f"{plain[0]} {w} {plain[1]}") >= 0.5 for w in rare)
    assert model.score_text(" ".join(plain)) < 0.5


def test_repeated_voters_do_not_count_repeatedly():
    """Five copies of one voter say no more than the voter alone."""
    draw = np.random.default_rng(2)
    toxic = draw.random(4000) < 0.3
    noisy = lambda: np.where(draw.random(4000) < 0.8, toxic, ~toxic).astype(float)
    one, two, three = noisy(), noisy(), noisy()
    marked = np.where(draw.random(4000) < 0.9, toxic, ~toxic).astype(int)
    alone = toxicity.posterior_labels(np.column_stack([one, two, three]), marked)
    copied = toxicity.posterior_labels(np.column_stack([one] * 5 + [two, three]), marked)
    assert np.abs(alone - copied).mean() < 0.05
    assert np.mean((copied > 0.5) == toxic) > 0.9
