"""Opinions on recommended titles against plain loops over the ratings."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from reelrank.operators.ratings import current_ratings
from reelrank.plans import similar
from reelrank.sources import tables


def counted(recommended, movies_of, ratings):
    """``{(method, rank): (opinions, liked, expected)}`` by looking at every user for every recommendation."""
    by_user = defaultdict(dict)
    for user, movie, rating in ratings:
        by_user[user][movie] = rating
    likes = {u: {m for m, x in rated.items() if x > sum(rated.values()) / len(rated)} for u, rated in by_user.items()}
    fans, raters = defaultdict(set), defaultdict(set)
    for user, rated in by_user.items():
        for movie in rated:
            raters[movie].add(user)
        for movie in likes[user]:
            fans[movie].add(user)
    found = defaultdict(lambda: [0, 0, 0.0])
    for method, rank, seed, title in recommended:
        for a in movies_of[seed] if seed != title else ():
            for b in movies_of[title]:
                for user in fans[a] & raters[b]:
                    sums = found[method, rank]
                    sums[0] += 1
                    sums[1] += b in likes[user]
                    sums[2] += (len(likes[user]) - 1) / (len(by_user[user]) - 1)
    return {k: tuple(v) for k, v in found.items()}


def test_both_methods_over_all_titles(spark, sf001, out_dir):
    found = {(r.method, r.rank): (r.opinions, r.liked, pytest.approx(r.expected)) for r in similar.compare_similar_titles(spark, sf001, out_dir).collect()}
    ids = {r["row_id"]: r["id"] for r in similar.restrict_to_links(spark, sf001).collect()}
    by_credits = spark.read.parquet(f"{out_dir}/credits").collect()
    recommended = [("credits", r["rank"], ids[r["seed_row_id"]], ids[r["row_id"]]) for r in by_credits]
    for r in similar.similar_for_every_item(spark, sf001, f"{out_dir}/all").collect():
        recommended.append(("description", r["rank"], ids[r["seed_row_id"]], ids[r["row_id"]]))
    movies_of = defaultdict(list)
    for r in tables.read_links(spark, sf001).collect():
        movies_of[r["tmdbId"]].append(r["movieId"])
    ratings = current_ratings(tables.read_ratings(spark, sf001)).select("userId", "movieId", "rating").collect()
    assert found == counted(recommended, movies_of, ratings) and len(found) == 20

    answers = similar.recommend_by_credits(spark, sf001, f"{out_dir}/answers").collect()
    seeds = {r["request_id"]: r["seed_row_id"] for r in similar.resolve_seed(spark, sf001).collect()}
    best = {(r["seed_row_id"], r["rank"]): r["row_id"] for r in by_credits}
    assert answers and all(best[seeds[r["request_id"]], r["rank"]] == r["row_id"] for r in answers)
