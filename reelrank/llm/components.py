"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.sources.sinks import materialize


def _stars(links: DataFrame) -> DataFrame:
    """One large-star step, then one small-star step, over links ``(a, b)`` with ``a > b``.

    The large star ties each node's greater neighbours to the smallest node it
    knows; the small star does so with the smaller ones.  Both keep the
    components and shorten the paths in them.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    large = (
        both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        .where("a > b").distinct()
    )
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b")
    return small.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node that a link names.

    ``links`` has columns ``a`` and ``b`` of one orderable type.  Links of a
    node to itself and links with a null are ignored.  Steps repeat until the
    links no longer change, which takes about the logarithm of the longest
    path; each step's links are checkpointed, at most one for each node.
    """
    now = materialize(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a > b").distinct()
    )
    state = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")))
    before, after = None, now.select(state).first()
    while before != after:
        now = materialize(_stars(now))
        before, after = after, now.select(state).first()
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
