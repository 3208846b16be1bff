"""Priors, qualification, scoring and ranking on small hand-made catalogs."""

from __future__ import annotations

import random

import pytest

from reelrank.operators import ranking

CATALOG_SCHEMA = (
    "row_id long, id long, title string, genres array<string>, overview string, tagline string, "
    "description string, year int, popularity double, vote_count long, vote_average double"
)


def catalog(spark, rows):
    full = [(r, r, f"t{r}", g, None, None, "", 2000, 1.0, v, a) for r, g, v, a in rows]
    return spark.createDataFrame(full, CATALOG_SCHEMA)


@pytest.fixture()
def small(spark):
    return catalog(spark, [
        (0, [], None, 0.0),
        (1, ["Crime"], 2, 9.0),
        (2, ["Crime", "Drama"], 10, 7.0),
        (3, ["Drama"], 100, 8.5),
        (4, ["Crime"], 200, 6.0),
        (5, ["Drama"], 10, None),
    ])


def test_threshold_rounds_before_truncating(spark):
    rows = [(i, [], v, 5.0) for i, v in enumerate([0, 0, 2, 10, 50, 100, 200])]
    assert ranking.chart_priors(catalog(spark, rows)).first()["m"] == 170


def test_global_rank_equals_sorting_on_many_partitions(spark):
    rnd = random.Random(7)
    rows = [(i, float(rnd.randint(0, 20))) for i in range(3000)]
    df = spark.createDataFrame(rows, "row_id long, weighted_rating double").repartition(13)
    ranked = ranking.global_rank(df, ranking.chart_order()).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    got = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, 3001))
    assert [r["row_id"] for r in got] == [r[0] for r in expected]


def test_tag_local_chart_counts_repeated_tags_and_truncates(spark):
    rows = [
        (0, ["A", "A"], 10, 8.9), (1, ["A"], 20, 6.5), (2, ["A"], 30, None), (3, ["A"], 5, 9.0), (4, ["B"], 0, 5.0),
    ]
    out = ranking.tag_local_chart(catalog(spark, rows)).orderBy("tag", "rank").collect()
    # Tag A rows (one per element): votes 10, 10, 20, 30, 5 -> 85th percentile 24.0;
    # truncated ratings 8, 8, 6, 9 -> mean 7.75.  Only row 2 (30 votes) clears it, but it has no rating.
    assert [r for r in out if r["tag"] == "A"] == []
    b = [r for r in out if r["tag"] == "B"]
    assert len(b) == 1 and b[0]["score"] is None and b[0]["vote_average"] == 5


def test_exact_quantiles_match_interpolated_percentiles(spark):
    import numpy as np

    from reelrank.operators.profiling import exact_quantiles

    rnd = random.Random(5)
    rows = [("a", float(rnd.randint(0, 30))) for _ in range(500)] + [("b", rnd.random()) for _ in range(77)]
    rows += [("c", 4.0), ("d", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {(r["g"], r["p"]): r["quantile"] for r in exact_quantiles(df, "g", "v", (0.25, 0.5, 0.95)).collect()}
    for g in ("a", "b", "c"):
        vals = [v for k, v in rows if k == g]
        for p in (0.25, 0.5, 0.95):
            assert got[(g, p)] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12)
    assert not any(k[0] == "d" for k in got)
