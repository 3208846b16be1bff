"""CSV readers for the catalog export and the id cross-reference.

The catalog export has a header and quoted free text that may hold commas,
doubled quotes and line breaks.  Spark's multi-line mode would read each file in
one task.  So files are read as lines, by many tasks, and the lines
of a record are put together before it is parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reelrank.sources import sinks
from reelrank.sources.tables import CATALOG_COLUMNS, LINKS_SCHEMA

CATALOG_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # An unquoted empty field is null, a quoted empty field is the empty
    # string: the parser hands over this marker for the former only.
    "nullValue": "\u0000",
    "emptyValue": "",
}
#: The same for one record at a time, where line breaks are always part of a field.
RECORD_OPTIONS = {**CATALOG_CSV_OPTIONS, "header": "false", "lineSep": "\n"}


def header_text_schema(spark: SparkSession, path: str, options: dict[str, str]) -> StructType:
    """An all-text schema with the file's header names in header order."""
    names = spark.read.options(**options).csv(path).columns
    return StructType([StructField(n, StringType(), True) for n in names])


def _numbered_records(spark: SparkSession, path: str) -> DataFrame:
    """``row_id`` and ``record``, the text of each record below a header, however many lines it has.

    A line begins a record if an even number of quotes stands before it in its file.  Quotes are summed
    within each block of a file first, and then over the blocks, of which there are few.  Files are
    ordered by path.  Blank lines between records don't count.
    """
    blank = F.col("value").isin("", "\r")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value",
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
    )
    in_block = Window.partitionBy("file", "block").orderBy("line")
    earlier = (Window.unboundedPreceding, -1)
    odd = F.coalesce(F.sum("quotes").over(in_block.rowsBetween(*earlier)), F.lit(0)) % 2
    # Where records begin depends on whether the block begins inside quotes, so both cases are counted.
    begins = {"if_outside": F.when((F.col("odd") == 0) & ~blank, 1), "if_inside": F.when((F.col("odd") == 1) & ~blank, 1)}
    lines = sinks.materialize(
        lines.withColumn("odd", odd).withColumns({name: F.count(begin).over(in_block) for name, begin in begins.items()})
    )
    here = F.when(F.col("inside") == 0, F.col("if_outside")).otherwise(F.col("if_inside"))
    blocks = lines.groupBy("file", "block").agg(F.sum("quotes").alias("quotes"), *[F.max(n).alias(n) for n in begins])
    of_file = Window.partitionBy("file")
    blocks = (
        blocks.withColumn("inside", F.coalesce(F.sum("quotes").over(of_file.orderBy("block").rowsBetween(*earlier)), F.lit(0)) % 2)
        .withColumn("before", F.coalesce(F.sum(here).over(Window.orderBy("file", "block").rowsBetween(*earlier)), F.lit(0)))
        .select(
            "file", "block", "inside", "before", (F.min("before").over(of_file) + 1).alias("header"),
            F.dense_rank().over(Window.orderBy("file")).alias("headers"),
        )
    )
    number = F.col("before") + here
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "line", "value"))), lambda x: x["value"]), "\n")
    return (
        lines.join(blocks, ["file", "block"]).where((F.col("odd") != F.col("inside")) | ~blank)
        .where(number > F.col("header")).groupBy((number - F.col("headers") - 1).alias("row_id"))
        .agg(F.regexp_replace(text, r"\r\z", "").alias("record"))
    )


def read_catalog_csv(spark: SparkSession, path: str, columns=CATALOG_COLUMNS) -> DataFrame:
    """The catalog CSV as text columns chosen by header name, with ``row_id`` in file order.

    Files are ordered by path; a record never splits at an embedded line
    break, and a short record gets null trailing columns.  Quotes may only stand
    around fields and, doubled, inside quoted ones.
    """
    schema = header_text_schema(spark, path, CATALOG_CSV_OPTIONS)
    missing = [c for c in columns if c not in schema.fieldNames()]
    if missing:
        raise ValueError(f"CSV header lacks columns {missing}")
    declared = ", ".join(f"`{name}` string" for name in schema.fieldNames())
    fields = F.from_csv("record", declared, RECORD_OPTIONS)
    return _numbered_records(spark, path).select("row_id", fields.alias("fields")).select(
        "row_id", *[F.col("fields")[c].alias(c) for c in columns]
    )


def read_links_csv(spark: SparkSession, path: str) -> DataFrame:
    """The cross-reference CSV with a declared 64-bit integer schema; bad fields give null."""
    return (
        spark.read.option("header", "true").option("mode", "PERMISSIVE")
        .schema(LINKS_SCHEMA).csv(path)
        .select("movieId", "imdbId", "tmdbId")
    )
