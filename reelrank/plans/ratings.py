"""Ratings jobs: ingest, current ratings, per-movie statistics and charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import ratings as rt
from reelrank.operators.ranking import prior_values, top_k
from reelrank.plans.inputs import CatalogInputs, with_catalog
from reelrank.sources import sinks, tables


def ratings_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deduplicates ratings, quarantines unknown movies, adds event time, writes by year.

    Writes ``ratings`` partitioned by year and ``quarantine`` (the input
    columns of ratings whose movie is not in the cross-reference); a rerun
    into the same folder replaces both.  Returns the written ratings.
    """
    ratings = tables.read_ratings(spark, data_dir)
    known = tables.read_links(spark, data_dir).select("movieId")
    path = sinks.output_dir(spark, "ratings_ingest", out_dir)
    unknown = rt.distinct_ratings(ratings.join(known, "movieId", "left_anti"))
    sinks.write_parquet(unknown.select(*rt.RATING_COLUMNS), f"{path}/quarantine")
    valid = rt.with_event_time(rt.distinct_ratings(ratings.join(known, "movieId", "left_semi")))
    written = sinks.write_parquet(valid.hint("rebalance", "year"), f"{path}/ratings", partition_by=["year"])
    return written.select("userId", "movieId", "rating", "timestamp", "rated_at", "year")


def read_current_ratings(spark: SparkSession, table_path: str) -> DataFrame:
    """The current-ratings table: of all stored changes to a (user, movie) pair, the latest."""
    return rt.current_ratings(spark.read.schema(tables.RATINGS_SCHEMA).parquet(table_path))


def merge_current_ratings(spark: SparkSession, updates: DataFrame, table_path: str) -> DataFrame:
    """Upserts rating rows into the current-ratings table at ``table_path``.

    The table stores changes and is merged when read.  A merge only adds
    files, so its cost is that of the updates, any number of tasks can write, and a
    crash in the middle loses nothing that was stored.  Merging the same rows again
    changes nothing.  ``compact_current_ratings`` shortens a long history.
    """
    rt.current_ratings(updates.select(*rt.RATING_COLUMNS)).write.mode("append").parquet(table_path)
    return read_current_ratings(spark, table_path)


def compact_current_ratings(spark: SparkSession, table_path: str, new_path: str) -> DataFrame:
    """Writes the merged table to a new folder, to be used instead of the old one from then on."""
    read_current_ratings(spark, table_path).write.parquet(new_path)
    return read_current_ratings(spark, new_path)


def ratings_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merges the ratings table into a current-ratings table keyed by (user, movie)."""
    path = sinks.output_dir(spark, "ratings_upsert", out_dir)
    return merge_current_ratings(spark, tables.read_ratings(spark, data_dir), f"{path}/current")


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: count and mean of current ratings, first and last time, catalog id."""
    current = rt.current_ratings(tables.read_ratings(spark, data_dir))
    return rt.movie_rating_stats(current, tables.read_links(spark, data_dir))


def ratings_weighted_chart(spark: SparkSession, data_dir: str, k: int = 250) -> DataFrame:
    """Top k movies by the weighted rating of their current user ratings."""
    stats = movie_rating_stats(spark, data_dir)
    m, c = prior_values(rt.ratings_chart_priors(stats))
    order = (F.col("weighted_rating").desc_nulls_last(), F.col("movieId").asc())
    return top_k(rt.scored_movies(stats, m, c), order, k).select(
        "rank", "movieId", "tmdbId", "rating_count", "mean_rating", "weighted_rating"
    )


def ratings_with_titles(spark: SparkSession, data_dir: str, salts: int = 8) -> DataFrame:
    """Current ratings with catalog titles, through the cross-reference; salted for the hot movie."""
    current = rt.current_ratings(tables.read_ratings(spark, data_dir))
    links = tables.read_links(spark, data_dir).select("movieId", "tmdbId")
    titles = CatalogInputs(spark, data_dir).catalog.where(F.col("id").isNotNull()).select(
        F.col("id").alias("_id"), "row_id", "title"
    )
    named = links.join(titles, F.col("tmdbId") == F.col("_id")).select(F.col("movieId").alias("_movie"), "row_id", "title")
    joined = rt.salted_left_join(current, named, "movieId", "_movie", ["userId", "movieId"], salts)
    return joined.select("userId", "movieId", "rating", "timestamp", "row_id", "title")


def approx_distinct_raters(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Per movie, an HLL sketch estimate of its distinct raters."""
    ratings = tables.read_ratings(spark, data_dir)
    return ratings.groupBy("movieId").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("userId", lg_k)).alias("raters")
    )


def approx_rating_median(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per movie, a median of current ratings with rank error at most n/accuracy."""
    current = rt.current_ratings(tables.read_ratings(spark, data_dir))
    return current.groupBy("movieId").agg(
        F.percentile_approx("rating", 0.5, accuracy).alias("median_rating")
    )


# Equivalent SQL (DuckDB) of the ratings queries, over the tables as views.
_CURRENT_SQL = """
current_ratings AS (
  SELECT userId, movieId, arg_max(rating, (timestamp, rating)) AS rating, max(timestamp) AS timestamp
  FROM ratings GROUP BY userId, movieId
),
movie_stats AS (
  SELECT c.movieId, l.tmdbId, count(*) AS rating_count, avg(c.rating) AS mean_rating,
         min(c.timestamp) AS first_rated, max(c.timestamp) AS last_rated
  FROM current_ratings c LEFT JOIN links l USING (movieId) GROUP BY c.movieId, l.tmdbId
)
"""
RATINGS_UPSERT_SQL = f"WITH {_CURRENT_SQL.strip()} SELECT userId, movieId, rating, timestamp FROM current_ratings"
MOVIE_RATING_STATS_SQL = f"WITH {_CURRENT_SQL.strip()} SELECT * FROM movie_stats"
RATINGS_WEIGHTED_CHART_SQL = f"""WITH {_CURRENT_SQL.strip()},
priors AS (
  SELECT CAST(floor(round(quantile_cont(rating_count, 0.95), 9)) AS BIGINT) AS m, avg(mean_rating) AS c
  FROM movie_stats
),
scored AS (
  SELECT s.movieId, s.tmdbId, s.rating_count, s.mean_rating,
         s.rating_count / (s.rating_count + p.m) * s.mean_rating + p.m / (s.rating_count + p.m) * p.c
           AS weighted_rating
  FROM movie_stats s, priors p WHERE s.rating_count >= p.m
)
SELECT CAST(row_number() OVER (ORDER BY weighted_rating DESC, movieId) AS INTEGER) AS rank,
       movieId, tmdbId, rating_count, mean_rating, weighted_rating
FROM scored ORDER BY rank LIMIT 250
"""
RATINGS_INGEST_SQL = """
SELECT DISTINCT userId, movieId, rating, timestamp, to_timestamp(timestamp) AS rated_at,
       CAST(year(to_timestamp(timestamp) AT TIME ZONE 'UTC') AS INTEGER) AS year
FROM ratings WHERE movieId IN (SELECT movieId FROM links)
"""
RATINGS_WITH_TITLES_SQL = with_catalog(f"""
, {_CURRENT_SQL.strip()}
SELECT c.userId, c.movieId, c.rating, c.timestamp, k.row_id, k.title
FROM current_ratings c LEFT JOIN links l USING (movieId)
LEFT JOIN (SELECT id, row_id, title FROM catalog WHERE id IS NOT NULL) k ON k.id = l.tmdbId
""")
