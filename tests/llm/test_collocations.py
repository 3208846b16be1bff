"""Phrase counts and scores against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from reelrank.llm import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_counts(rows, max_words):
    counts, total = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                counts.update((lang or "und", *words[i : i + size]) for i in range(len(words) - size + 1))
    return counts, total


def plain_collocations(rows, min_count, max_words, top):
    counts, total = plain_counts(rows, max_words)
    found = {p: a for p, a in counts.items() if a >= min_count and len(p) > 2}
    result = {}
    for (lang, *words), a in found.items():
        inside = lambda q: any(list(q[i : i + len(words)]) == words for i in range(1, len(q) - len(words) + 1))
        if any(q[0] == lang and len(q) > len(words) + 1 and b >= a and inside(q) for q, b in found.items()):
            continue
        cuts = []
        for k in range(1, len(words)):
            l, r = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
            cuts.append((1000 * a * total[lang] // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        result.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return [
        (lang, rank, phrase.decode(), -a, l, r, total[lang], -score)
        for lang in sorted(result) for rank, (score, a, phrase, l, r) in enumerate(sorted(result[lang])[:top], 1)
    ]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts over few words, with odd characters, repeats and long ones."""
    rng = random.Random(5)
    words = ["The", "cat", "sat", "on", "a", "mat", "é", "x.y", "\x1f", "\xa0", "no-no", "İ", "ZÜRICH", "\x00"]
    gaps = [" ", "  ", "\t", " ", ", ", ".", "\n", "\r\n", "\x0b", " ", " "]
    rows = []
    for i in range(400):
        text = "".join(rng.choice(words[: 4 + i % 11]) + rng.choice(gaps) for _ in range(rng.randrange(60)))
        rows.append((text, ["en", "de", None, "und"][i % 4]))
    return rows + [(None, "en"), ("", "en"), (" . ", "fr"), ("so so so so so so " * 3000, "en"), ("one two three four five. " * 9, "it")]


@pytest.mark.parametrize("shards, slice_bytes", [(4, 1 << 23), (3, 200), (1, 1000)])
def test_collocations_equal_plain_counting(spark, rows, monkeypatch, shards, slice_bytes):
    monkeypatch.setattr(collocations, "SLICE_BYTES", slice_bytes)
    docs = spark.createDataFrame([(*r, 7) for r in rows], "text string, lang string, words int").repartition(3)
    phrases = collocations.frequent_phrases(docs, min_count=8, max_words=5, shards=shards)
    counts, total = plain_counts(rows, 5)
    expected = {(p[0], " ".join(p[1:]), n) for p, n in counts.items() if n >= 8} | {(lang, "", n) for lang, n in total.items() if n}
    assert {(r["lang"], r["phrase"], r["count"]) for r in phrases.where("count > 0").collect()} == expected
    found = collocations.score_collocations(phrases, top=50).orderBy("lang", "rank").collect()
    assert [tuple(r) for r in found] == plain_collocations(rows, 8, 5, 50)


def test_scores_beyond_64_bits(spark):
    phrases = [("en", "", 0, 9 * 10**15), ("en", "a", 1, 3 * 10**12), ("en", "b", 1, 7 * 10**12), ("en", "a b", 2, 2 * 10**12)]
    found = collocations.score_collocations(spark.createDataFrame(phrases, "lang string, phrase string, words int, count long")).collect()
    assert [r["score"] for r in found] == [1000 * 2 * 10**12 * 9 * 10**15 // (21 * 10**24)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert collocations.score_collocations(collocations.frequent_phrases(docs)).count() == 0
