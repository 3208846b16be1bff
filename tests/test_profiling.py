"""Profiles of the catalog, against values worked out by hand or counted from the table."""

from __future__ import annotations

import math

import pytest

from reelrank.operators import profiling
from reelrank.plans import catalog


def test_column_profile(spark):
    rows = spark.createDataFrame([("1", None, 2.5), ("", None, None), ("3", "x", 0.0)], "id string, `odd.name` string, score double")
    assert [tuple(r) for r in profiling.column_profile(rows).orderBy("position").collect()] == [
        ("id", 0, "string", 3, 3), ("odd.name", 1, "string", 1, 3), ("score", 2, "double", 2, 3),
    ]
    assert [tuple(r)[3:] for r in profiling.column_profile(rows.limit(0)).collect()] == [(0, 0)] * 3


def test_correlations(spark):
    """Deviations of votes are -1.5, -0.5, -0.5, 2.5 and of years -1, 1, 0, 0: products sum to 1, squares to 9 and 2."""
    rows = [(1, 2.0, 3, 90, 5.0, 1, 1), (2, 4.0, 2, 90, None, 2, 3), (3, 6.0, 1, 90, None, 2, 2), (None, 8.0, 5, 90, None, 5, 2)]
    table = spark.createDataFrame(rows, "budget long, popularity double, revenue long, runtime long, vote_average double, vote_count long, year int")
    found = {(r.col_a, r.col_b): (r.pairs, r.correlation) for r in profiling.numeric_correlations(table).collect()}
    assert len(found) == 49 and all(found[b, a] == value for (a, b), value in found.items())
    assert found["budget", "popularity"] == (3, pytest.approx(1)) and found["budget", "revenue"] == (3, pytest.approx(-1))
    assert found["vote_count", "year"] == (4, pytest.approx(1 / math.sqrt(18)))
    assert found["year", "year"] == (4, pytest.approx(1))
    assert found["runtime", "year"] == (4, None) and found["vote_average", "year"] == (1, None)


def test_vote_counts_of_all_titles(spark, sf001):
    """Read from the text column itself, by position in the file."""
    raw = spark.read.parquet(f"{sf001}/movies_metadata.parquet").toPandas()["vote_count"]
    expected = []
    for text in raw:
        try:
            expected.append(int(float(text)))
        except (TypeError, ValueError):
            expected.append(0)
    assert [tuple(r) for r in catalog.vote_count_series(spark, sf001).orderBy("row_id").collect()] == list(enumerate(expected))
