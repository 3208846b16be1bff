"""An index of titles by runs of three letters, for finding what a regular expression matches.

Every alternative of a pattern is looked up under the one of its letter runs that the
fewest titles have; only these titles are tested.  Patterns that needn't hold any three
given letters are tested on all titles.  An index can be stored, grows by appending,
and serves any number of jobs and micro-batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.patterns import folded, required_parts
from reelrank.sources.sinks import materialize


def _triples(text: Column) -> Column:
    """The distinct runs of three characters in a text; none in shorter ones."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1)))
    runs = F.transform(starts, lambda i: F.substring(text, i, F.lit(3)))
    return F.array_distinct(F.filter(runs, lambda run: F.length(run) == 3))


@dataclass(frozen=True)
class TitleIndex:
    """``titles`` (``row_id, title``), and for each ``triple`` of letters its titles and their number."""

    titles: DataFrame
    triples: DataFrame
    frequency: DataFrame

    def matches(self, patterns: DataFrame) -> DataFrame:
        """Distinct ``(regex, row_id)`` for every title that a pattern matches.

        ``patterns`` holds distinct valid ones: ``pattern`` as typed, and ``regex`` with its flags.
        """
        known = materialize(patterns.select("regex", required_parts(F.col("pattern")).alias("ways")))
        alternatives = known.select("regex", F.posexplode("ways").alias("way", "parts"))
        needed = alternatives.select("regex", "way", F.explode("parts").alias("part")).select("regex", "way", F.explode(_triples(folded(F.col("part")))).alias("triple"))
        rarity = F.struct(F.coalesce("titles", F.lit(0).cast("long")).alias("titles"), "triple")
        rarest = needed.join(self.frequency, "triple", "left").groupBy("regex", "way").agg(F.min(rarity)["triple"].alias("triple"))
        candidates = rarest.select("regex", "triple").join(self.triples, "triple").select("regex", "row_id", "title")
        # A pattern without such letters has no join key, so this is a nested loop over all titles.
        others = known.where(F.col("ways").isNull()).select("regex")
        tested = candidates.where(F.expr("regexp_like(title, regex)")).select("regex", "row_id")
        return tested.unionByName(others.join(self.titles, F.expr("regexp_like(title, regex)")).select("regex", "row_id")).distinct()


def _by_triple(titles: DataFrame) -> tuple[DataFrame, DataFrame]:
    triples = titles.select(F.explode(_triples(folded(F.col("title")))).alias("triple"), "row_id", "title")
    return triples, triples.groupBy("triple").agg(F.count(F.lit(1)).alias("titles"))


def index_titles(corpus: DataFrame) -> TitleIndex:
    """An index of the titles of ``corpus`` for one job; null titles match nothing and aren't in it."""
    titles = materialize(corpus.select("row_id", "title").where(F.col("title").isNotNull()))
    return TitleIndex(titles, *_by_triple(titles))


def add_titles(corpus: DataFrame, path: str) -> None:
    """Adds titles to the index stored at ``path``, which may not exist yet.

    Adding a title again changes no result, so a job that broke off can be repeated.
    """
    titles = materialize(corpus.select("row_id", "title").where(F.col("title").isNotNull()))
    triples, frequency = _by_triple(titles)
    titles.write.mode("append").parquet(f"{path}/titles")
    frequency.write.mode("append").parquet(f"{path}/frequency")
    triples.repartitionByRange("triple").sortWithinPartitions("triple").write.mode("append").parquet(f"{path}/triples")


def read_title_index(spark: SparkSession, path: str) -> TitleIndex:
    """The index that ``add_titles`` has stored at ``path``."""
    titles, triples, frequency = (spark.read.parquet(f"{path}/{part}") for part in ("titles", "triples", "frequency"))
    return TitleIndex(titles, triples, frequency.groupBy("triple").agg(F.sum("titles").alias("titles")))
