"""Profiles of the catalog: column presence, numeric summaries, group counts.

Every profile is a single aggregate pass (or a grouped one) whose result is
reshaped to long form with ``inline``; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.scoring import votes_or_zero

SUMMARY_COLUMNS = ("budget", "popularity", "revenue", "runtime", "vote_average", "vote_count")
CORRELATION_COLUMNS = ("budget", "popularity", "revenue", "runtime", "vote_average", "vote_count", "year")


def column_profile(raw: DataFrame) -> DataFrame:
    """Per column: position, type name and non-null count, plus the row count."""
    fields = raw.schema.fields
    stats = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_n{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"), F.lit(i).alias("position"),
            F.lit(f.dataType.simpleString()).alias("type"),
            F.col(f"_n{i}").alias("non_null"), F.col("_rows").alias("rows"),
        )
        for i, f in enumerate(fields)
    ])
    return stats.select(F.inline(entries))


def _long_form(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns
    ])
    return df.select(F.inline(entries))


def exact_quantiles(values: DataFrame, group: str, value: str, probs: Sequence[float]) -> DataFrame:
    """``(group, p, quantile)``: exact percentiles by linear interpolation between closest ranks.

    Works from the counts of distinct values: a running count per group (a
    sorted window, which spills to disk) gives each value its rank range,
    and the at most two ranks each percentile needs (one small row per group
    and percentile, broadcast) are looked up by range.  Unlike an in-memory
    percentile buffer, no task holds a whole column's distinct values in
    memory.
    """
    counts = values.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("_hi", F.sum("_c").over(running)).withColumn("_lo", F.col("_hi") - F.col("_c"))
    sizes = counts.groupBy(group).agg(F.sum("_c").alias("_n"))
    targets = sizes.select(group, "_n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
    targets = targets.select(
        group, "p", (F.col("p") * (F.col("_n") - 1)).alias("_pos")
    ).select(
        group, "p", F.floor("_pos").alias("_r0"), F.ceil("_pos").alias("_r1"),
        (F.col("_pos") - F.floor("_pos")).alias("_frac"),
    )
    t = F.broadcast(targets).alias("t")
    r = ranked.alias("r")
    on_group = F.col(f"t.{group}") == F.col(f"r.{group}")

    def value_at(rank: str) -> DataFrame:
        hit = (F.col(f"t.{rank}") >= F.col("r._lo")) & (F.col(f"t.{rank}") < F.col("r._hi"))
        return t.join(r, on_group & hit).select(
            F.col(f"t.{group}").alias(group), F.col("t.p").alias("p"), F.col("t._frac").alias("_frac"),
            F.col(f"r.{value}").alias(rank),
        )

    low, high = value_at("_r0"), value_at("_r1")
    both = low.join(high.drop("_frac"), [group, "p"])
    return both.select(
        group, "p", (F.col("_r0") + F.col("_frac") * (F.col("_r1") - F.col("_r0"))).alias("quantile")
    )


def numeric_summary(numbers: DataFrame, columns: Sequence[str] = SUMMARY_COLUMNS) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column.

    Nulls are ignored, not counted as 0.
    """
    long_values = _long_form(numbers, columns)
    stats = long_values.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_quantiles(long_values, "column_name", "value", (0.25, 0.5, 0.75)).groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(name)
          for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))]
    )
    return stats.join(q, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def numeric_correlations(numbers: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered column pair over rows where both exist.

    One pass computes the co-moments of all pairs, each once for both orders; a pair with fewer than two
    rows or a constant side gets null.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    aggs = []
    for i, (a, b) in enumerate(pairs):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [
            F.regr_count(y, x).alias(f"_n{i}"),
            F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))).alias(f"_r{i}"),
        ]
    stats = numbers.agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
            F.col(f"_n{i}").alias("pairs"), F.col(f"_r{i}").alias("correlation"),
        )
        for i, pair in enumerate(pairs) for a, b in dict.fromkeys((pair, pair[::-1]))
    ])
    return stats.select(F.inline(entries))


def rating_by_vote_count(catalog: DataFrame, groups: int = 50) -> DataFrame:
    """Mean rating per vote count, for the smallest vote counts."""
    return (
        catalog.groupBy(votes_or_zero("vote_count").alias("vote_count"))
        .agg(F.avg("vote_average").alias("mean_rating"))
        .orderBy("vote_count")
        .limit(groups)
    )


def vote_count_histogram(catalog: DataFrame, groups: int = 100) -> DataFrame:
    """Rows per vote count, for the smallest vote counts."""
    return (
        catalog.groupBy(votes_or_zero("vote_count").alias("vote_count"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("vote_count")
        .limit(groups)
    )
