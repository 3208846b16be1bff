"""Parsing of dirty catalog text into typed values."""

from __future__ import annotations

import pytest

from reelrank.functions import parsing as P
from reelrank.functions.text import WORD_PATTERN, english_stop_words, remove_stop_words, unigrams_and_bigrams, word_tokens


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


# The dirty values below are made up for the tests.
@pytest.mark.parametrize("text,expected", [
    ("[{'id': 1, 'name': 'Yes, None, Maybe'}]", ["Yes, None, Maybe"]),
    ("[{'id': 1, 'name': 'A'},]", ["A"]),
    ("[{'name': 'A', 'x': [None, None]}]", ["A"]),
    ("[{'id': 1, 'name': 'A'}] trailing", []),
    ("[{'id': None, 'name': \"It's True, a\\\\b\"}, {'name': 'None'}]", ["It's True, a\\b", "None"]),
    ("[" + ", ".join(["{'id': 1, 'name': 'Drama, None', 'on': True}"] * 3000) + "]", ["Drama, None"] * 3000),
    ("[{'id': 1, 'name': \"Kid's\"}]", ["Kid's"]),
    ("[{'id': None, 'name': 'A'}]", ["A"]),
    ("[{'id': 18, 'name': 'Drama'}, {'id': 80, 'name': 'Crime'}, {'id': 18, 'name': 'Drama'}]", ["Drama", "Crime", "Drama"]),
    ("[{'iso_3166_1': 'IT', 'name': 'Italy'}]", ["Italy"]),
    ("[{'id': 3}, {'id': 4, 'name': 'B'}]", ["B"]),
    ("  [{'id': 1, 'name': 'Caf\\xe9'}]", ["Café"]),
    (None, []), ("[]", []), ("7", []), ("{'id': 1, 'name': 'A'}", []), ("oops", []), ("[{'id': 1, 'name'", []),
])
def test_tag_names(spark, text, expected):
    assert one(spark, P.tag_names("v"), text) == expected


@pytest.mark.parametrize("text,expected", [
    ("1995-10-30", 1995), ("1995", 1995), ("1", None), ("1995-13-40", None), ("1995-02-29", None),
    ("1996-02-29", 1996), (None, None), ("", None), ("30/10/1995", None),
])
def test_release_year(spark, text, expected):
    assert one(spark, P.release_year("v"), text) == expected


@pytest.mark.parametrize("text,expected", [
    ("12", 12), (" 12 ", 12), ("\t12", 12), ("-5", -5), ("+7", 7), ("12.0", None), ("1997-08-20", None),
    ("", None), (None, None), ("1_0", None), ("99999999999999999999", None),
])
def test_parse_id(spark, text, expected):
    assert one(spark, P.parse_id("v"), text) == expected


@pytest.mark.parametrize("text,expected", [
    ("123.0", 123), ("0", 0), ("12.9", 12), ("-3.7", -3), ("1e2", 100), ("abc", None), ("NaN", None), (None, None),
])
def test_parse_count(spark, text, expected):
    assert one(spark, P.parse_count("v"), text) == expected


@pytest.mark.parametrize("text,expected", [
    ("1.883829", 1.883829), (" 2.5 ", 2.5), (".5", 0.5), ("Company Text", None), ("Infinity", None), ("", None),
])
def test_parse_decimal(spark, text, expected):
    assert one(spark, P.parse_decimal("v"), text) == expected


def test_description_glues_without_separator(spark):
    df = spark.createDataFrame(
        [("red f", "ox"), ("The red fox", None), (None, "red fox"), ("", "x")], "o string, t string"
    )
    got = [r[0] for r in df.select(P.description("o", "t")).collect()]
    assert got == ["red fox", "The red fox", "", "x"]


def test_tokens_are_unicode_words_of_two_or_more(spark):
    text = "L'été à São-Paulo: R2_D2 a 42 m² ½"
    assert one(spark, word_tokens("v"), text) == ["été", "são", "paulo", "r2_d2", "42"]
    assert one(spark, word_tokens("v", WORD_PATTERN), text) == ["été", "são", "paulo", "r2_d2", "42", "m²"]


def test_stop_words_keep_order_and_repeats(spark):
    assert len(english_stop_words()) == 318
    toks = one(spark, remove_stop_words(word_tokens("v")), "The fox and the FOX ran into the forest fox")
    assert toks == ["fox", "fox", "ran", "forest", "fox"]


def test_bigrams_follow_stop_word_removal(spark):
    terms = one(spark, unigrams_and_bigrams(remove_stop_words(word_tokens("v"))), "red and fox")
    assert terms == ["red", "fox", "red fox"]
    assert one(spark, unigrams_and_bigrams(word_tokens("v")), "x") == []
    assert one(spark, unigrams_and_bigrams(word_tokens("v")), "solo") == ["solo"]
