"""Shared inputs of the jobs: the raw and cleaned catalog, priors and corpus."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from reelrank.operators import catalog as cat
from reelrank.operators import ranking
from reelrank.sources import sinks, tables


@dataclass
class CatalogInputs:
    """Lazily built views over one data folder.

    Nothing runs until a result is computed; every property is a plan.
    ``catalog_path``, ``weights_path`` and ``titles_path`` name tables that ``catalog_ingest``, ``tfidf_vectors`` and
    ``write_title_index`` have written; without them all are derived from the raw catalog.
    """

    spark: SparkSession
    data_dir: str
    catalog_path: str | None = None
    weights_path: str | None = None
    titles_path: str | None = None

    @cached_property
    def raw(self) -> DataFrame:
        return tables.read_raw_catalog(self.spark, self.data_dir)

    @cached_property
    def catalog(self) -> DataFrame:
        return sinks.read_written(self.spark, self.catalog_path) if self.catalog_path else cat.clean_catalog(self.raw)

    @cached_property
    def links(self) -> DataFrame:
        return tables.read_links(self.spark, self.data_dir)

    @cached_property
    def priors(self) -> DataFrame:
        return ranking.chart_priors(self.catalog)

    @cached_property
    def prior_values(self) -> tuple[Column, Column]:
        return ranking.prior_values(self.priors)

    @cached_property
    def qualified(self) -> DataFrame:
        m, c = self.prior_values
        return ranking.qualified_items(self.catalog, m, c)

    @cached_property
    def corpus(self) -> DataFrame:
        return cat.restrict_to_links(self.catalog, self.links)


def _sql_decimal(column: str) -> str:
    return (
        f"CASE WHEN regexp_matches({column}, '^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$') "
        f"THEN TRY_CAST(regexp_extract({column}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') AS DOUBLE) END"
    )


# Equivalent SQL (DuckDB) for the cleaned catalog: common table expressions
# ``raw`` (file position plus text columns) and ``catalog`` (typed columns).
CATALOG_SQL = f"""
raw AS (
  SELECT (row_number() OVER ()) - 1 AS row_id, * FROM movies_metadata
),
catalog AS (
  SELECT
    row_id,
    CASE WHEN regexp_matches(id, '^\\s*[+-]?[0-9]+\\s*$')
         THEN TRY_CAST(regexp_extract(id, '[+-]?[0-9]+') AS BIGINT) END AS id,
    title,
    CASE WHEN regexp_matches(genres, '^[ \\t]*\\[')
         THEN list_transform(
                regexp_extract_all(genres, '''name'':\\s*(''[^'']*''|"[^"]*")', 1),
                lambda x: x[2:-2])
         ELSE []::VARCHAR[] END AS genres,
    overview,
    tagline,
    CASE WHEN overview IS NULL THEN '' ELSE overview || coalesce(tagline, '') END AS description,
    CAST(CASE WHEN regexp_matches(release_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
              THEN year(TRY_CAST(release_date AS DATE))
              WHEN regexp_matches(release_date, '^[0-9]{{4}}$')
              THEN TRY_CAST(release_date AS INTEGER) END AS INTEGER) AS year,
    {_sql_decimal('popularity')} AS popularity,
    TRY_CAST(trunc({_sql_decimal('vote_count')}) AS BIGINT) AS vote_count,
    {_sql_decimal('vote_average')} AS vote_average
  FROM raw
),
priors AS (
  SELECT CAST(floor(round(quantile_cont(coalesce(vote_count, 0), 0.95), 9)) AS BIGINT) AS m,
         avg(vote_average) AS c
  FROM catalog
),
scored AS (
  SELECT k.row_id, k.title, k.year, k.genres, k.popularity,
         coalesce(k.vote_count, 0) AS vote_count, k.vote_average,
         CASE WHEN coalesce(k.vote_count, 0) + p.m = 0 THEN NULL
              ELSE coalesce(k.vote_count, 0) / (coalesce(k.vote_count, 0) + p.m) * k.vote_average
                   + p.m / (coalesce(k.vote_count, 0) + p.m) * p.c END AS weighted_rating
  FROM catalog k, priors p
),
qualified AS (
  SELECT s.* FROM scored s, priors p
  WHERE s.vote_count >= p.m AND s.vote_average IS NOT NULL
),
ranked AS (
  SELECT q.*, CAST(row_number() OVER (ORDER BY weighted_rating DESC NULLS LAST, row_id) AS INTEGER) AS rank
  FROM qualified q
),
corpus AS (
  SELECT row_id, id, title, description, year, coalesce(vote_count, 0) AS vote_count, vote_average
  FROM catalog
  WHERE id IS NOT NULL AND id IN (SELECT tmdbId FROM links WHERE tmdbId IS NOT NULL)
)
"""


def with_catalog(select: str) -> str:
    """An equivalent SQL query over the cleaned catalog CTEs."""
    return f"WITH {CATALOG_SQL.strip()}\n{select.strip()}\n"
