"""Tokens and word n-grams of free text, as array expressions.

The tokenizer follows the usual 'word' analyzer of TF-IDF vectorizers:
lower-case, take maximal runs of two or more Unicode letters, decimal digits (or
all numerals, as ``WORD_PATTERN`` does) or underscores, drop stop words (keeping order and repeats), then form
unigrams and bigrams of adjacent surviving tokens.
"""

from __future__ import annotations

from functools import lru_cache
from importlib import resources
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{Nd}_]{2,}"
#: Also takes other numerals than decimal digits for parts of a word: ``m²``, ``½``, ``Ⅳ``.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"


@lru_cache(maxsize=1)
def english_stop_words() -> tuple[str, ...]:
    """The default 318-word English stop list, read from the packaged text file."""
    text = resources.files(__package__).joinpath("english_stop_words.txt").read_text("utf-8")
    return tuple(w for w in (line.strip() for line in text.splitlines()) if w and not w.startswith("#"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_tokens(text: Column | str, pattern: str = TOKEN_PATTERN) -> Column:
    """Lower-cased word tokens in text order; a null text gives ``[]``."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(_col(text)), F.lit(pattern), 0),
        F.array().cast("array<string>"),
    )


def remove_stop_words(tokens: Column | str, stop_words: Iterable[str] | None = None) -> Column:
    """Drops stop words, keeping order and repeats of the other tokens.

    The membership test becomes a hashed ``INSET`` after optimisation, so the
    cost per token does not grow with the size of the list.
    """
    words = list(english_stop_words() if stop_words is None else stop_words)
    if not words:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~t.isin(words))


def word_bigrams(tokens: Column | str) -> Column:
    """Adjacent token pairs joined by one space, in order."""
    toks = _col(tokens)
    pairs = F.transform(toks, lambda t, i: F.concat(t, F.lit(" "), F.get(toks, i + 1)))
    return F.filter(pairs, lambda p: p.isNotNull())


def unigrams_and_bigrams(tokens: Column | str) -> Column:
    """Every token followed by every adjacent pair: the terms of a document."""
    toks = _col(tokens)
    return F.concat(toks, word_bigrams(toks))
