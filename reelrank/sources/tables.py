"""Readers for the five input tables of a data folder.

A data folder holds one Parquet table per name (a file ``<name>.parquet`` or a
folder of part files).  The catalog is raw text; every reader selects columns
by name so that the column order of the files does not matter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CATALOG_COLUMNS = (
    "id", "adult", "belongs_to_collection", "budget", "genres", "homepage", "imdb_id",
    "original_language", "original_title", "overview", "popularity", "poster_path",
    "production_companies", "production_countries", "release_date", "revenue", "runtime",
    "spoken_languages", "status", "tagline", "title", "video", "vote_average", "vote_count",
)
CATALOG_TEXT_SCHEMA = ", ".join(f"`{c}` string" for c in CATALOG_COLUMNS)
LINKS_SCHEMA = "movieId long, imdbId long, tmdbId long"
RATINGS_SCHEMA = "userId long, movieId long, rating double, timestamp long"
GENRE_REQUESTS_SCHEMA = "request_id long, tag string, requested_at timestamp"
TITLE_REQUESTS_SCHEMA = "request_id long, pattern string, requested_at timestamp"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def with_file_positions(scan: DataFrame, name: str = "row_id") -> DataFrame:
    """Adds the 0-based position of each row in file order (files ordered by path).

    Uses Parquet's hidden ``_metadata.row_index``, so no rows move: the only
    extra work is a count per file, one row per input file, broadcast back.
    ``scan`` must be a plain Parquet scan.
    """
    located = scan.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_index"),
    )
    return number_rows_by_file(located, ["_file"], name).select(name, *scan.columns)


def number_rows_by_file(located: DataFrame, file_order: list[str], name: str, base=0) -> DataFrame:
    """Numbers rows that carry ``_file`` and ``_index`` densely, files in ``file_order``.

    ``base`` (an int or Column) is added to every number.  The per-file
    counts have one row per file, so the offset table is broadcast.
    """
    per_file = located.groupBy(*file_order).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(*file_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(
        "_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    numbered = located.join(F.broadcast(offsets), "_file")
    return numbered.withColumn(name, F.lit(base) + F.col("_offset") + F.col("_index"))


def read_raw_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw catalog: ``row_id`` (file position) plus the 24 text columns."""
    scan = read_table(spark, data_dir, "movies_metadata")
    missing = [c for c in CATALOG_COLUMNS if c not in scan.columns]
    if missing:
        raise ValueError(f"catalog table lacks columns {missing}")
    positioned = with_file_positions(scan)
    return positioned.select("row_id", *[F.col(f"`{c}`").cast("string").alias(c) for c in CATALOG_COLUMNS])


def read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "links").select(
        F.col("movieId").cast("long"), F.col("imdbId").cast("long"), F.col("tmdbId").cast("long")
    )


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings").select(
        F.col("userId").cast("long"), F.col("movieId").cast("long"),
        F.col("rating").cast("double"), F.col("timestamp").cast("long"),
    )


def read_genre_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "genre_requests").select("request_id", "tag", "requested_at")


def read_title_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "title_requests").select("request_id", "pattern", "requested_at")


def stream_source_options(spark: SparkSession, data_dir: str, name: str) -> tuple[str, dict[str, str]]:
    """Folder and options that make a file stream read exactly one table.

    A table stored as a single file is streamed from its folder with a glob
    filter on its name; a table stored as a folder is streamed as is.
    """
    path = table_path(data_dir, name)
    stored = spark._jvm.org.apache.hadoop.fs.Path(path)
    if stored.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(stored).isFile():
        return os.path.dirname(path), {"pathGlobFilter": os.path.basename(path)}
    return path, {}
