"""Parsing of the raw, all-text catalog columns into typed values.

Every function takes and returns a ``Column`` and uses only built-in
expressions, so it stays inside whole-stage code generation.  Malformed text
never raises: it gives null (or an empty list for tag lists), even with ANSI
mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of decimal digits, with surrounding white space.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# A plain decimal number such as 12, -3.5, .5 or 1e3, with surrounding white space.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
FULL_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
BARE_YEAR_TEXT = r"^[0-9]{4}$"

# A Python-literal list must start with '[' (leading blanks allowed) and end with ']'.
LIST_TEXT = r"(?s)^[ \t]*\[.*\]\s*$"
TAG_RECORDS_SCHEMA = "array<struct<name:string>>"
JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "mode": "PERMISSIVE",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_id(c: Column | str) -> Column:
    """Integer id text to ``long``; anything else ('12.0', dates, '') gives null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), F.trim(c, F.lit(" \t\n\r\f\u000b")).try_cast("long"))


def parse_decimal(c: Column | str) -> Column:
    """Decimal text to ``double``; words, NaN and infinities give null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), F.trim(c, F.lit(" \t\n\r\f\u000b")).try_cast("double"))


def parse_count(c: Column | str) -> Column:
    """Number text truncated toward zero to ``long`` ('123.0' gives 123)."""
    return parse_decimal(c).try_cast("long")


def release_year(c: Column | str) -> Column:
    """Year of a ``yyyy-MM-dd`` date or a bare ``yyyy``; impossible dates give null."""
    c = _col(c)
    full = F.try_to_timestamp(c, F.lit("yyyy-MM-dd"))
    bare = F.try_to_timestamp(c, F.lit("yyyy"))
    return (
        F.when(c.rlike(FULL_DATE_TEXT), F.year(full))
        .when(c.rlike(BARE_YEAR_TEXT), F.year(bare))
        .cast("int")
    )


def _outside_quotes(c: Column, found: str, replacement: str) -> Column:
    """Replaces ``found`` wherever it doesn't stand inside a quoted string."""
    other = r"""[^'"NTF,]|'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|(?!%s)[NTF,]""" % found
    return F.regexp_replace(c, rf"(?s)\G((?:{other})*+){found}", "$1" + replacement)


def _python_literal_to_json(c: Column) -> Column:
    """Rewrite what Python has and JSON lacks: None/True/False, a comma before a closing bracket and \\xNN."""
    out = c
    for found, replacement in ((r"None\b", "null"), (r"True\b", "true"), (r"False\b", "false"), (r",(?=\s*[\]}])", "")):
        out = _outside_quotes(out, found, replacement)
    return F.regexp_replace(out, r"\\x([0-9a-fA-F]{2})", r"\\u00$1")


def tag_names(c: Column | str) -> Column:
    """Names of a stringified Python list of dicts, in list order, repeats kept.

    ``"[{'id': 18, 'name': 'Drama'}]"`` gives ``["Drama"]``.  Dicts without a
    name are skipped.  Null, non-list or malformed text gives ``[]``.
    """
    c = _col(c)
    records = F.from_json(_python_literal_to_json(c), TAG_RECORDS_SCHEMA, JSON_OPTIONS)
    names = F.filter(F.transform(records, lambda r: r["name"]), lambda n: n.isNotNull())
    empty = F.array().cast("array<string>")
    return F.when(c.rlike(LIST_TEXT) & records.isNotNull(), names).otherwise(empty)


def description(overview: Column | str, tagline: Column | str) -> Column:
    """Overview immediately followed by tagline; a null overview gives ''."""
    overview, tagline = _col(overview), _col(tagline)
    return F.when(overview.isNull(), F.lit("")).otherwise(
        F.concat(overview, F.coalesce(tagline, F.lit("")))
    )


def truncate_to_long(c: Column | str) -> Column:
    """Double truncated toward zero (8.5 gives 8, -1.5 gives -1)."""
    return _col(c).try_cast("long")
