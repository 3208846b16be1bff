"""Hyperdimensional language profiles: plain sums, held-out accuracy and odd rows."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from reelrank.llm import language


def plain_profile(text):
    """Sum over letters, one at a time, of the bound vectors of the letter and its neighbours."""
    total = np.zeros(language.DIMENSIONS)
    padded = f" {text.lower()} "
    vector = lambda c: language.letter_vectors(np.array([ord(c) if c.isalpha() else 0]))[0].astype(int)
    for before, middle, after in zip(padded, padded[1:], padded[2:]):
        if middle.isalpha():
            total += np.roll(vector(before), 2) * np.roll(vector(middle), 1) * vector(after)
    return total


def test_profiles_equal_plain_sums(monkeypatch):
    texts = ["A.", "Der Bär läuft, läuft.", None, "", "12 .", "日本語 text İ", "x" * 50, "\U00010400 a"]
    expected = np.array([plain_profile(t or "") for t in texts])
    assert np.array_equal(language.profiles(texts), expected)
    monkeypatch.setattr(language, "SLICE_CHARS", 7)
    assert np.array_equal(language.profiles(texts), expected)
    assert not language.profiles([None, "", "12 ."]).any()


def test_letter_vectors_are_nearly_orthogonal():
    vectors = language.letter_vectors(np.arange(200)).astype(int)
    products = vectors @ vectors.T / language.DIMENSIONS
    assert np.abs(products - np.eye(200)).max() < 0.2


def test_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    rows = language.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(rows) > 100
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_odd_rows(spark):
    rows = [
        (1, "the cat and the dog", "en"), (1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"),
        (3, None, "en"), (4, "123 !?", "de"), (None, "the dog", None), (6, "the dog " * 200_000, None), (7, "", None),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, lang_pred string")
    found = [(r["doc_id"], r["held_out"], r["lang_pred"]) for r in language.identify_languages(docs).collect()]
    held = [i is not None and zlib.crc32(str(i).encode()) % 5 == 0 for i, _, _ in rows]
    assert not any(held[:3])
    assert found == [(r[0], h, p) for r, h, p in zip(rows, held, ["en", "en", "de", "und", "und", "en", "en", "und"])]
    assert language.identify_languages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["a b", "ß", None])
def test_without_any_language(spark, text):
    docs = spark.createDataFrame([(1, text, None)], "doc_id long, text string, lang string")
    assert [(r["lang_pred"], r["score"]) for r in language.identify_languages(docs).collect()] == [("und", 0.0)]
