"""Catalog jobs: ingest and quarantine, tag lists, duplicates and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.scoring import votes_or_zero
from reelrank.operators import catalog as cat
from reelrank.operators import profiling
from reelrank.operators.ranking import global_rank
from reelrank.plans.inputs import CatalogInputs, _sql_decimal, with_catalog
from reelrank.sources import sinks, tables


def catalog_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parses the raw catalog, quarantines rows whose id does not parse, writes both.

    Writes ``catalog`` (every row, typed, clustered by row id) and
    ``quarantine`` (row id and raw id text of the unparseable rows) under the
    output folder, and returns the written catalog.
    """
    inp = CatalogInputs(spark, data_dir)
    path = sinks.output_dir(spark, "catalog_ingest", out_dir)
    sinks.write_parquet(cat.invalid_id_rows(inp.raw), f"{path}/quarantine")
    return sinks.write_parquet(inp.catalog.sortWithinPartitions("row_id"), f"{path}/catalog")


def invalid_id_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose id does not parse as an integer."""
    return cat.invalid_id_rows(CatalogInputs(spark, data_dir).raw)


def link_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct catalog ids the cross-reference links to."""
    return cat.link_ids(tables.read_links(spark, data_dir))


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per catalog row and tag position, keeping untagged rows."""
    return cat.explode_tags(CatalogInputs(spark, data_dir).catalog)


def distinct_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct tag with its first occurrence and its order of appearance."""
    occ = cat.tag_occurrences(CatalogInputs(spark, data_dir).catalog)
    first = occ.groupBy("tag").agg(F.min(F.struct("row_id", "pos")).alias("_first"))
    tags = first.select("tag", F.col("_first.row_id").alias("first_row_id"), F.col("_first.pos").alias("first_pos"))
    ranked = global_rank(tags, (F.col("first_row_id").asc(), F.col("first_pos").asc()), "ordinal")
    return ranked.select("tag", "ordinal", "first_row_id", "first_pos")


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids carried by several rows, their row ids and whether they are exact copies."""
    return cat.duplicate_ids(CatalogInputs(spark, data_dir).raw)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """The first n raw rows in file order."""
    raw = CatalogInputs(spark, data_dir).raw
    return raw.where(F.col("row_id") < n).select(
        "row_id", "id", "title", "genres", "release_date", "vote_average", "vote_count",
        "popularity", "overview", "tagline",
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type and non-null count of each raw catalog column."""
    return profiling.column_profile(tables.read_table(spark, data_dir, "movies_metadata"))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the numeric catalog columns, nulls ignored."""
    return profiling.numeric_summary(cat.numeric_columns(CatalogInputs(spark, data_dir).raw))


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric catalog columns."""
    return profiling.numeric_correlations(cat.numeric_columns(CatalogInputs(spark, data_dir).raw))


def rating_by_vote_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating for each of the 50 smallest vote counts."""
    return profiling.rating_by_vote_count(CatalogInputs(spark, data_dir).catalog)


def vote_count_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog row's position and vote count, null votes as 0: the line plot's data."""
    return CatalogInputs(spark, data_dir).catalog.select("row_id", F.coalesce("vote_count", F.lit(0).cast("long")).alias("vote_count"))


def vote_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows for each of the 100 smallest vote counts."""
    return profiling.vote_count_histogram(CatalogInputs(spark, data_dir).catalog)


def stage_counts(spark: SparkSession, data_dir: str, over: int = 433) -> DataFrame:
    """Rows surviving each stage of the two recommenders, in one pass plus the corpus count."""
    inp = CatalogInputs(spark, data_dir)
    m, _ = inp.prior_values
    v = votes_or_zero("vote_count")
    qualified = (v >= m) & F.col("vote_average").isNotNull()
    linked = inp.corpus.agg(F.count(F.lit(1))).scalar()

    def tagged(tag: str):
        return F.count_if(qualified & F.array_contains("genres", F.lit(tag)))

    return inp.catalog.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(v > over).alias("over_433"),
        F.count_if(qualified).alias("qualified"),
        tagged("Crime").alias("crime"),
        tagged("Action").alias("action"),
        tagged("Romance").alias("romance"),
        F.count_if(F.col("id").isNull()).alias("invalid_ids"),
    ).select("*", linked.alias("linked"))


def approx_vote_threshold(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """The vote threshold from a bounded-rank-error percentile sketch."""
    v = votes_or_zero("vote_count")
    return CatalogInputs(spark, data_dir).catalog.agg(
        F.floor(F.percentile_approx(v, 0.95, accuracy)).cast("long").alias("m_approx")
    )


# Equivalent SQL (DuckDB) of the catalog queries, over the tables as views.
CATALOG_INGEST_SQL = with_catalog(
    "SELECT row_id, id, title, genres, overview, tagline, description, year, popularity, "
    "vote_count, vote_average FROM catalog"
)
INVALID_ID_ROWS_SQL = with_catalog(
    "SELECT k.row_id, r.id AS raw_id, r.title FROM catalog k JOIN raw r USING (row_id) WHERE k.id IS NULL"
)
LINK_IDS_SQL = "SELECT DISTINCT tmdbId AS tmdb_id FROM links WHERE tmdbId IS NOT NULL"
EXPLODE_TAGS_SQL = with_catalog("""
SELECT row_id, CAST(unnest(range(0, len(genres))) AS INTEGER) AS pos, unnest(genres) AS tag
FROM catalog WHERE len(genres) > 0
UNION ALL
SELECT row_id, CAST(NULL AS INTEGER) AS pos, CAST(NULL AS VARCHAR) AS tag FROM catalog WHERE len(genres) = 0
""")
DISTINCT_TAGS_SQL = with_catalog("""
, occ AS (
  SELECT row_id, unnest(range(0, len(genres))) AS pos, unnest(genres) AS tag FROM catalog
),
firsts AS (SELECT tag, min(struct_pack(row_id := row_id, pos := pos)) AS f FROM occ GROUP BY tag)
SELECT tag, CAST(row_number() OVER (ORDER BY f.row_id, f.pos) AS INTEGER) AS ordinal,
       f.row_id AS first_row_id, CAST(f.pos AS INTEGER) AS first_pos
FROM firsts
""")
DUPLICATE_IDS_SQL = with_catalog("""
, keyed AS (
  SELECT k.id, r.row_id,
         (r.id, r.adult, r.belongs_to_collection, r.budget, r.genres, r.homepage, r.imdb_id,
          r.original_language, r.original_title, r.overview, r.popularity, r.poster_path,
          r.production_companies, r.production_countries, r.release_date, r.revenue, r.runtime,
          r.spoken_languages, r.status, r.tagline, r.title, r.video, r.vote_average, r.vote_count) AS whole
  FROM catalog k JOIN raw r USING (row_id) WHERE k.id IS NOT NULL
)
SELECT id, count(*) AS rows, list_sort(list(row_id)) AS row_ids,
       count(DISTINCT whole) = 1 AS exact_copies
FROM keyed GROUP BY id HAVING count(*) >= 2
""")
PREVIEW_ROWS_SQL = with_catalog("""
SELECT row_id, id, title, genres, release_date, vote_average, vote_count, popularity, overview, tagline
FROM raw WHERE row_id < 30
""")
RATING_BY_VOTE_COUNT_SQL = with_catalog("""
SELECT coalesce(vote_count, 0) AS vote_count, avg(vote_average) AS mean_rating
FROM catalog GROUP BY 1 ORDER BY 1 LIMIT 50
""")
VOTE_COUNT_HISTOGRAM_SQL = with_catalog("""
SELECT coalesce(vote_count, 0) AS vote_count, count(*) AS rows
FROM catalog GROUP BY 1 ORDER BY 1 LIMIT 100
""")
_NUMBERS_SQL = """
numbers AS (
  SELECT k.row_id, {budget} AS budget, k.popularity, {revenue} AS revenue, {runtime} AS runtime,
         k.vote_average, CAST(k.vote_count AS DOUBLE) AS vote_count, CAST(k.year AS DOUBLE) AS year
  FROM catalog k JOIN raw r USING (row_id)
),
long_numbers AS (
  UNPIVOT numbers ON budget, popularity, revenue, runtime, vote_average, vote_count
  INTO NAME column_name VALUE value
)
"""
NUMERIC_SUMMARY_SQL = with_catalog(f"""
, {_NUMBERS_SQL.format(budget=_sql_decimal('r.budget'), revenue=_sql_decimal('r.revenue'), runtime=_sql_decimal('r.runtime')).strip()}
SELECT c.column_name, count(l.value) AS count, avg(l.value) AS mean, stddev_samp(l.value) AS std,
       min(l.value) AS min, quantile_cont(l.value, 0.25) AS p25, quantile_cont(l.value, 0.5) AS p50,
       quantile_cont(l.value, 0.75) AS p75, max(l.value) AS max
FROM (VALUES ('budget'), ('popularity'), ('revenue'), ('runtime'), ('vote_average'), ('vote_count')) c(column_name)
LEFT JOIN long_numbers l USING (column_name)
GROUP BY c.column_name
""")
STAGE_COUNTS_SQL = with_catalog("""
SELECT count(*) AS total,
       count(*) FILTER (WHERE coalesce(vote_count, 0) > 433) AS over_433,
       (SELECT count(*) FROM qualified) AS qualified,
       (SELECT count(*) FROM qualified WHERE list_contains(genres, 'Crime')) AS crime,
       (SELECT count(*) FROM qualified WHERE list_contains(genres, 'Action')) AS action,
       (SELECT count(*) FROM qualified WHERE list_contains(genres, 'Romance')) AS romance,
       count(*) FILTER (WHERE id IS NULL) AS invalid_ids,
       (SELECT count(*) FROM corpus) AS linked
FROM catalog
""")
