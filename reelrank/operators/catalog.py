"""Cleaning the raw catalog and the set operations around it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions import parsing as P
from reelrank.functions.scoring import votes_or_zero
from reelrank.sources.tables import CATALOG_COLUMNS

CLEAN_COLUMNS = (
    "row_id", "id", "title", "genres", "overview", "tagline", "description",
    "year", "popularity", "vote_count", "vote_average",
)


def clean_catalog(raw: DataFrame) -> DataFrame:
    """Typed catalog, one row per raw row, repeats kept.

    ``raw`` has ``row_id`` and the text columns.  Ids that do not parse become
    null here; callers drop or quarantine them.
    """
    return raw.select(
        "row_id",
        P.parse_id("id").alias("id"),
        "title",
        P.tag_names("genres").alias("genres"),
        "overview",
        "tagline",
        P.description("overview", "tagline").alias("description"),
        P.release_year("release_date").alias("year"),
        P.parse_decimal("popularity").alias("popularity"),
        P.parse_count("vote_count").alias("vote_count"),
        P.parse_decimal("vote_average").alias("vote_average"),
    )


def numeric_columns(raw: DataFrame) -> DataFrame:
    """The numeric catalog columns parsed from text, votes left null where missing."""
    return raw.select(
        "row_id",
        P.parse_decimal("budget").alias("budget"),
        P.parse_decimal("popularity").alias("popularity"),
        P.parse_decimal("revenue").alias("revenue"),
        P.parse_decimal("runtime").alias("runtime"),
        P.parse_decimal("vote_average").alias("vote_average"),
        P.parse_count("vote_count").alias("vote_count"),
        P.release_year("release_date").alias("year"),
    )


def invalid_id_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose id does not parse, with the id text unchanged."""
    return raw.where(P.parse_id("id").isNull()).select(
        "row_id", F.col("id").alias("raw_id"), "title"
    )


def link_ids(links: DataFrame) -> DataFrame:
    """Distinct non-null ``tmdbId`` values of the cross-reference."""
    return links.where(F.col("tmdbId").isNotNull()).select(
        F.col("tmdbId").alias("tmdb_id")
    ).distinct()


def restrict_to_links(catalog: DataFrame, links: DataFrame) -> DataFrame:
    """Catalog rows whose id is linked: the corpus of the similar-title recommender.

    A semi join, so repeated catalog ids all stay and repeated link values add
    nothing.  Votes are read with null as 0.
    """
    ids = link_ids(links)
    return (
        catalog.where(F.col("id").isNotNull())
        .join(ids, F.col("id") == ids["tmdb_id"], "left_semi")
        .select(
            "row_id", "id", "title", "description", "year",
            votes_or_zero("vote_count").alias("vote_count"), "vote_average",
        )
    )


def explode_tags(catalog: DataFrame) -> DataFrame:
    """One row per (row, tag position); untagged rows keep one row with nulls."""
    return catalog.select("row_id", F.posexplode_outer("genres").alias("pos", "tag"))


def tag_occurrences(catalog: DataFrame) -> DataFrame:
    return catalog.select("row_id", F.posexplode("genres").alias("pos", "tag"))


def duplicate_ids(raw: DataFrame) -> DataFrame:
    """Ids carried by two or more rows, their row ids, and whether they are exact copies.

    Exactness compares the least and greatest raw row of the id, which is
    null-safe and aggregates map-side.  Only rows of repeated ids are compared.
    """
    known = raw.withColumn("_id", P.parse_id("id")).where(F.col("_id").isNotNull())
    repeated = known.groupBy("_id").agg(F.count(F.lit(1)).alias("_rows")).where("_rows >= 2").select("_id")
    raw_row = F.struct(*[F.col(f"`{c}`") for c in CATALOG_COLUMNS])
    return (
        known.join(repeated, "_id", "left_semi").select("row_id", F.col("_id").alias("id"), raw_row.alias("_raw"))
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sort_array(F.collect_list("row_id")).alias("row_ids"),
            F.min("_raw").alias("_lo"),
            F.max("_raw").alias("_hi"),
        )
        .select("id", "rows", "row_ids", F.col("_lo").eqNullSafe(F.col("_hi")).alias("exact_copies"))
    )
