"""User ratings: deduplication, current ratings, per-movie statistics, joins.

The ratings table is the large one and is skewed: one movie holds about a
tenth of the rows and a few users rate everything.  Aggregations here are
keyed so that partial (map-side) aggregation absorbs the hot movie, and the
join from ratings to catalog titles is salted on the hot side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.scoring import weighted_rating
from reelrank.operators.ranking import exact_threshold

RATING_COLUMNS = ("userId", "movieId", "rating", "timestamp")
SECONDS_PER_DAY = 86400


def distinct_ratings(ratings: DataFrame) -> DataFrame:
    """Exact repeats collapse to one row; re-ratings stay separate."""
    return ratings.dropDuplicates(list(RATING_COLUMNS))


def utc_day(seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_from_unix_date(F.floor(s / SECONDS_PER_DAY).cast("int"))


def with_event_time(ratings: DataFrame) -> DataFrame:
    """Adds ``rated_at`` (the instant) and ``year`` (its UTC calendar year)."""
    return ratings.select(
        *RATING_COLUMNS,
        F.timestamp_seconds("timestamp").alias("rated_at"),
        F.year(utc_day("timestamp")).alias("year"),
    )


def current_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user, movie): the greatest timestamp wins, ties to the greater rating.

    A max over ``(timestamp, rating)`` is order-independent and idempotent,
    so late rows and replays never replace a newer rating.
    """
    latest = F.max(F.struct("timestamp", "rating")).alias("_latest")
    return ratings.groupBy("userId", "movieId").agg(latest).select(
        "userId", "movieId", F.col("_latest.rating").alias("rating"), F.col("_latest.timestamp").alias("timestamp")
    )


def movie_rating_stats(current: DataFrame, links: DataFrame) -> DataFrame:
    """Per movie: current-rating count, mean, first and last time, and its catalog id."""
    stats = current.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.avg("rating").alias("mean_rating"),
        F.min("timestamp").alias("first_rated"),
        F.max("timestamp").alias("last_rated"),
    )
    return stats.join(links.select("movieId", "tmdbId"), "movieId", "left").select(
        "movieId", "tmdbId", "rating_count", "mean_rating", "first_rated", "last_rated"
    )


def total_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(movieId, ratings, total)``: what each movie gains when current ratings ``new`` replace or join the ``old`` ones.

    Both hold one row for each user and movie; ``old`` may leave out pairs that stay as they are.
    """
    before = old.select("userId", "movieId", F.col("rating").alias("_before"))
    return new.join(before, ["userId", "movieId"], "left").groupBy("movieId").agg(
        F.count_if(F.col("_before").isNull()).alias("ratings"),
        F.sum(F.col("rating") - F.coalesce("_before", F.lit(0.0))).alias("total"),
    )


def ratings_chart_priors(stats: DataFrame, quantile: float = 0.95) -> DataFrame:
    return stats.agg(
        exact_threshold(F.col("rating_count"), quantile).alias("m"),
        F.avg("mean_rating").alias("c"),
    )


def scored_movies(stats: DataFrame, m: Column, c: Column) -> DataFrame:
    """Movies with at least m current ratings, scored with the weighted rating."""
    v, r = F.col("rating_count"), F.col("mean_rating")
    return stats.where(v >= m).select(
        "movieId", "tmdbId", "rating_count", "mean_rating", weighted_rating(v, r, m, c).alias("weighted_rating")
    )


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    salt_from: list[str],
    salts: int = 8,
) -> DataFrame:
    """Left join that spreads each key of ``left`` over ``salts`` tasks.

    Each left row draws a salt from a hash of ``salt_from`` (deterministic, so
    a retried task sees the same salt); each right row is copied once per
    salt.  A key holding a large share of ``left`` is thus split evenly
    instead of landing in one task.  Use when ``right`` is small per key.
    """
    salted_left = left.withColumn("_salt", F.pmod(F.xxhash64(*salt_from), F.lit(salts)))
    salted_right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    cond = (salted_left[left_key] == salted_right[right_key]) & (salted_left["_salt"] == salted_right["_salt"])
    return salted_left.join(salted_right, cond, "left").drop(salted_left["_salt"]).drop(salted_right["_salt"])
