"""What every text that a regular expression matches must contain.

``harbor|the (old )?mill`` matches only texts that hold ``harbor``, or both
``the `` and ``mill``.  Such a condition, literals joined by "and" inside
alternatives joined by "or", can be looked up in an index.  Whatever isn't
understood for certain gives no condition, which is always right.
"""

from __future__ import annotations

import functools
import re
from itertools import product

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SHORTEST = 3
MAX_ALTERNATIVES = 64
#: Letters that ignoring case takes for an ASCII letter, and that letter.
LIKE_ASCII = {"\u212a": "k", "\u017f": "s", "\u0131": "i", "\u0130": "i"}
QUANTIFIER = re.compile(r"(?:([*+?])|\{(\d+)(?:,\d*)?\})[?+]?")
CHARACTER_CLASS = re.compile(r"\[\^?(?:[^\\\[\]&]|\\[^QEpPxucNk0-9])+\]")

# One way to match part of a pattern: the literals it needs in turn. The first and the last may go on in what stands beside it.
Way = tuple[str, ...]


class _Unclear(Exception):
    """The pattern uses something that this module doesn't follow."""


@functools.cache
def _odd_letters() -> frozenset[str]:
    """Lower-case letters that ignoring case also takes for letters with another lower case."""
    odd = set()
    for letter in map(chr, range(128, 0x10000)):
        other = letter.upper().lower()
        if letter not in LIKE_ASCII and letter.lower() != other or len(letter.upper()) > 1:
            odd.update(letter.lower(), other)
    return frozenset(odd)


def _literal(letter: str) -> str | None:
    """The letter if a text without it, in any case, can't match; None for letters with unusual case rules."""
    plain = letter.isascii() or (letter < "\U00010000" and letter not in LIKE_ASCII and letter.lower() not in _odd_letters())
    return letter if plain else None


def _joined(left: list[Way], right: list[Way]) -> list[Way]:
    if len(left) * len(right) > MAX_ALTERNATIVES:
        raise _Unclear
    return [(*a[:-1], a[-1] + b[0], *b[1:]) for a, b in product(left, right)]


BREAK: list[Way] = [("", "")]


def _alternatives(pattern: str, at: int, depth: int = 0) -> tuple[list[Way], int]:
    """The ways to match from ``at`` on up to the end of the group, and where that is."""
    done: list[Way] = []
    ways: list[Way] = [("",)]
    while at < len(pattern) and pattern[at] != ")":
        sign = pattern[at]
        at += 1
        if sign == "|":
            done, ways = done + ways, [("",)]
            continue
        if sign == "(":
            if pattern.startswith("?", at) or depth > 20:
                raise _Unclear
            atom, at = _alternatives(pattern, at, depth + 1)
            at += 1
        elif sign == "[":
            found = CHARACTER_CLASS.match(pattern, at - 1)
            if not found:
                raise _Unclear
            atom, at = BREAK, found.end()
        elif sign == "\\":
            escaped = pattern[at : at + 1]
            at += 1
            if escaped.isalnum() and escaped not in "dDwWsSbB" or not escaped.isascii():
                raise _Unclear
            atom = BREAK if escaped.isalnum() else [(escaped,)]
        else:
            letter = None if sign in ".^$" else _literal(sign)
            atom = BREAK if letter is None else [(letter,)]
        quantifier = QUANTIFIER.match(pattern, at)
        if quantifier:
            at = quantifier.end()
            optional = quantifier[1] in ("*", "?") or (quantifier[2] is not None and int(quantifier[2]) == 0)
            atom = BREAK if optional else [(*way, "") for way in atom]
        ways = _joined(ways, atom)
    return done + ways, at


def required_literals(pattern: str) -> list[list[str]] | None:
    """For each alternative the literals of ``SHORTEST`` or more characters that it needs; None if one needs none."""
    try:
        ways, end = _alternatives(pattern, 0)
    except _Unclear:
        return None
    if end < len(pattern):
        return None
    needed = [[part for part in way if len(part) >= SHORTEST] for way in ways]
    return needed if all(needed) and len(needed) <= MAX_ALTERNATIVES else None


def required_parts(pattern: Column) -> Column:
    """``required_literals`` of each pattern."""

    @F.pandas_udf("array<array<string>>")
    def of_patterns(patterns: pd.Series) -> pd.Series:
        return patterns.map(required_literals, na_action="ignore")

    return of_patterns(pattern)


def folded(text: Column) -> Column:
    """Text in lower case, the same for all texts that differ only in the case of letters in ``required_literals``."""
    return F.lower(F.translate(text, "".join(LIKE_ASCII), "".join(LIKE_ASCII.values())))
