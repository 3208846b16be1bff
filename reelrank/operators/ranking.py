"""Priors, qualification, scoring and ranking of the catalog charts.

Global priors are computed by one aggregate and attached to rows as a scalar
subquery (evaluated once, no join).  Top-k cuts use ``orderBy().limit()``
(a distributed partial top-k) or ``row_number() <= k`` per group, which Spark
turns into a map-side ``WindowGroupLimit`` before the shuffle, so a hot group
never ships more than k rows per partition.  The full ranking uses a
range-partitioned sort plus per-partition offsets instead of a single-task
window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.parsing import truncate_to_long
from reelrank.functions.scoring import votes_or_zero, weighted_rating
from reelrank.sources.sinks import materialize


def chart_order():
    """Chart order: weighted rating descending (nulls last), ties by row id."""
    return (F.col("weighted_rating").desc_nulls_last(), F.col("row_id").asc())


def exact_threshold(values: Column, quantile: float) -> Column:
    """Percentile by linear interpolation, rounded to 9 places, truncated to an integer.

    Rounding first keeps 169.99999999999994 from truncating to 169.
    """
    return F.floor(F.round(F.percentile(values, quantile), 9)).cast("long")


def chart_priors(catalog: DataFrame, quantile: float = 0.95) -> DataFrame:
    """One row: vote threshold ``m`` and mean rating ``c`` over the whole catalog."""
    return catalog.agg(
        exact_threshold(votes_or_zero("vote_count"), quantile).alias("m"),
        F.avg("vote_average").alias("c"),
    )


def prior_values(priors: DataFrame) -> tuple[Column, Column]:
    """``m`` and ``c`` as columns backed by one scalar subquery."""
    both = priors.select(F.struct("m", "c")).scalar()
    return both["m"], both["c"]


def scored_catalog(catalog: DataFrame, m: Column, c: Column) -> DataFrame:
    """Every catalog row with its weighted rating (null without a rating)."""
    v = votes_or_zero("vote_count")
    return catalog.select(
        "row_id", "title", "year", "genres", "popularity",
        v.alias("vote_count"), "vote_average",
        weighted_rating(v, F.col("vote_average"), m, c).alias("weighted_rating"),
    )


def qualified_items(catalog: DataFrame, m: Column, c: Column) -> DataFrame:
    """Rows with ``votes >= m`` and a rating, scored with the weighted rating."""
    return scored_catalog(catalog, m, c).where(
        (F.col("vote_count") >= m) & F.col("vote_average").isNotNull()
    )


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Adds a gapless 1-based rank over the whole frame in the given total order.

    The frame is sorted by range partitioning (no single-task window), each
    row's index inside its sorted partition is read from
    ``monotonically_increasing_id``, and a running count over the partitions
    (one row each) gives the offsets.  The tagged sort is checkpointed so both
    uses see the same partitions.
    """
    cols = df.columns
    tagged = materialize(
        df.orderBy(*order).select(
            "*",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mono"),
        )
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return tagged.join(F.broadcast(offsets), "_part").select(
        *cols, (F.col("_offset") + local + 1).cast("int").alias(name)
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first k rows in order with ranks 1..k (distributed partial top-k)."""
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, name: str = "rank"
) -> DataFrame:
    """The first k rows of each group with ranks 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def ranked_chart(qualified: DataFrame) -> DataFrame:
    return global_rank(qualified, chart_order())


def top_by_tag(qualified: DataFrame, tag: str, k: int = 20) -> DataFrame:
    """The k best qualified rows whose tag list holds exactly ``tag``."""
    return top_k(qualified.where(F.array_contains("genres", F.lit(tag))), chart_order(), k)


def tag_charts(qualified: DataFrame, k: int = 20) -> DataFrame:
    """The k best qualified rows of every tag (a row listing a tag twice counts once)."""
    per_tag = qualified.select("*", F.explode(F.array_distinct("genres")).alias("tag"))
    return top_k_per_group(per_tag, ["tag"], chart_order(), k)


def chart_series(
    qualified: DataFrame,
    overall: int = 15,
    tags: Sequence[str] = ("Crime", "Action", "Romance"),
    per_tag: int = 10,
) -> DataFrame:
    """Rows behind the chart plots: the overall top and the top of a few tags."""
    cols = ["series", "rank", "row_id", "title", "weighted_rating"]
    top = top_k(qualified, chart_order(), overall).withColumn("series", F.lit("overall"))
    tagged = qualified.select(
        "*", F.explode(F.array_distinct("genres")).alias("series")
    ).where(F.col("series").isin(list(tags)))
    by_tag = top_k_per_group(tagged, ["series"], chart_order(), per_tag)
    return top.select(*cols).unionByName(by_tag.select(*cols))


def tag_local_chart(catalog: DataFrame, quantile: float = 0.85, k: int = 250) -> DataFrame:
    """Each tag's top k under the tag's own threshold and mean of truncated ratings.

    One row per (catalog row, tag element), so a tag listed twice counts
    twice.  The per-tag priors are one aggregate (partial aggregation keeps a
    hot tag cheap) joined back on the tag.
    """
    occ = catalog.select(
        "row_id", "title", "year", "popularity",
        votes_or_zero("vote_count").alias("vote_count"),
        truncate_to_long("vote_average").alias("vote_average"),
        F.posexplode("genres").alias("pos", "tag"),
    )
    stats = occ.groupBy("tag").agg(
        F.percentile("vote_count", quantile).alias("m_tag"),
        F.avg("vote_average").alias("c_tag"),
    )
    scored = (
        occ.join(stats, "tag")
        .where((F.col("vote_count") >= F.col("m_tag")) & F.col("vote_average").isNotNull())
        .withColumn(
            "score",
            weighted_rating(F.col("vote_count"), F.col("vote_average"), F.col("m_tag"), F.col("c_tag")),
        )
    )
    order = (F.col("score").desc_nulls_last(), F.col("row_id").asc(), F.col("pos").asc())
    return top_k_per_group(scored, ["tag"], order, k).select(
        "tag", "rank", "row_id", "title", "year", "vote_count", "vote_average", "popularity", "score"
    )


def tag_stage_counts(catalog: DataFrame, m: Column) -> DataFrame:
    """Per tag: rows carrying it, qualified rows among them, and their mean rating."""
    v = votes_or_zero("vote_count")
    per_tag = catalog.select(
        v.alias("v"), "vote_average", F.explode(F.array_distinct("genres")).alias("tag")
    )
    return per_tag.groupBy("tag").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if((F.col("v") >= m) & F.col("vote_average").isNotNull()).alias("qualified"),
        F.avg("vote_average").alias("mean_rating"),
    )
