"""Indexed title search against testing every pattern on every title."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelrank.functions.patterns import required_literals
from reelrank.operators import similarity as sim
from reelrank.operators.title_index import add_titles, index_titles, read_title_index
from reelrank.plans.similar import CorpusInputs

# Titles and patterns are made up for the tests; some hold letters that only Unicode rules take for others.
TITLES = [
    "KILO", "miſs", "MİSS", "mıss", "straße", "STRASSE", "ςigma", "ΣIGMA", "ab", "", None, "a kilo of", "Kilo",
    "Mimok's Café", "CAFÉ", "Ångström", "ÅNGSTRÖM", "x.y (z)", "foooo bar", "fo bar", "harbor garden", "ﬁlm", "FILM", "\U00010400bcd", "a\nbcd",
]
PATTERNS = [
    "kilo", "KILO", "miss", "^kilo", "kilo$", "stra", "STRASSE", "straße", "σigma", "ab", "", "^", "\\d", "k.lo", "zzz", "kilo|miss", " of", None, "(",
    "mimok's", "CAFÉ", "café|strasse", "ångström", "x\\.y \\(", "fo+ bar", "fo{3,} bar", "(harbor|kilo) (garden|of)", "gard(en)?", "[fm]ilo|[^x]arbor",
    "(?:kilo)", "film", "\\x4bilo", "\\Qx.y\\E", "(ki|mi)(lo|ss)", "k*ilo", "(xyz)?kilo", "(kilo)*", "\U00010428bcd", "a\\sbcd", "((garden))", "kilo||zzz",
]


@pytest.mark.parametrize("stored", [False, True])
def test_indexed_search_finds_the_same_titles(spark, sf001, out_dir, stored):
    real = CorpusInputs(spark, sf001)
    corpus = spark.createDataFrame(list(enumerate(TITLES)), "row_id long, title string")
    requests = spark.createDataFrame(list(enumerate(PATTERNS)), "request_id long, pattern string")
    for name, reqs, rows in (("a", requests, corpus), ("b", real.title_requests, real.corpus_table)):
        index = index_titles(rows)
        if stored:  # in three parts, one of them added twice
            for part in (0, 1, 1, 2):
                add_titles(rows.where(F.pmod("row_id", F.lit(3)) == part), f"{out_dir}/{name}")
            index = read_title_index(spark, f"{out_dir}/{name}")
        plain = {tuple(r) for r in sim.title_search(reqs, rows).collect()}
        indexed = [tuple(r) for r in sim.title_search_indexed(reqs, index).collect()]
        assert len(indexed) == len(set(indexed)) and set(indexed) == plain and plain


@pytest.mark.parametrize("pattern, expected", [
    ("mimok's", [["mimok's"]]), ("CAFÉ", [["CAFÉ"]]), ("harbor|the (old )?mill", [["harbor"], ["the ", "mill"]]),
    ("a(bc|de)fg", [["abcfg"], ["adefg"]]), ("\\d", None), ("harbor|x", None), ("(?x)a b c", None), ("[[a]bcd", None),
])
def test_required_literals(pattern, expected):
    assert required_literals(pattern) == expected


@settings(max_examples=500, deadline=None)
@given(st.text("abc|()*+?.^$\\[]{}12,-d", max_size=12), st.lists(st.text("abc123.", max_size=12), max_size=20))
def test_matching_texts_hold_the_required_literals(pattern, texts):
    try:
        compiled = re.compile(pattern)
    except (re.error, OverflowError):
        return
    needed = required_literals(pattern)
    for text in texts:
        if needed is not None and compiled.search(text):
            assert any(all(part in text for part in way) for way in needed)


def test_few_patterns_are_tested_on_every_title(sf001, spark):
    patterns = [r["pattern"] for r in CorpusInputs(spark, sf001).title_requests.where("pattern IS NOT NULL").distinct().collect()]
    assert sum(required_literals(p) is None for p in patterns) < len(patterns) / 5


def test_search_tests_only_titles_with_the_letters_of_a_pattern(spark):
    corpus = spark.createDataFrame(list(enumerate(TITLES)), "row_id long, title string")
    requests = spark.createDataFrame(list(enumerate(PATTERNS)), "request_id long, pattern string")
    found = sim.title_search(requests, corpus)
    every = sim.classified_requests(requests).where("valid").join(corpus, F.expr("regexp_like(title, regex)"))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, every.select("request_id", "row_id").collect()))
    assert "triple" in found._jdf.queryExecution().optimizedPlan().toString()
