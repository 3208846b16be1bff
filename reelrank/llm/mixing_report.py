"""What a mix of measured documents looks like beside its targets.

Documents are drawn whole, each as often as its source, language and topic need.
The draw is spread evenly over documents of like kind and length, so that the mix comes
much nearer to its targets than independent draws would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.common import free_name, small_if_counted
from reelrank.llm.mixing import rake
from reelrank.sources.sinks import materialize
from reelrank.sources.tables import read_table

DIMENSIONS = ("source", "language", "topic")
BLOCK_ROWS = 100_000
#: Tokens of the mix for each token of the corpus: up to about four passes, repeated text serves training nearly as well as new text.
PASSES = 4.0


def target_weights(targets: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """``(dimension, value, weight)``: the summed weight of each value; other dimensions are left out."""
    known = targets.where(F.col("dimension").isin(*dimensions))
    return known.groupBy("dimension", "value").agg(F.sum("weight").alias("weight"))


def copies_of_cells(
    cells: DataFrame, weights: DataFrame, size: float = PASSES, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Adds to each combination of the dimensions its ``copies``: how often to take each of its documents on average.

    The mix has ``size`` times the tokens of ``cells``.  A dimension without targets is left as it comes
    out.  A value without a target is left out of the mix, and so are targets that no document can help to meet.
    """
    wanted = [r["dimension"] for r in weights.where("weight > 0").select("dimension").distinct().collect()]
    wanted = [d for d in dimensions if d in wanted]
    shares = {d: weights.where((F.col("dimension") == d) & (F.col("weight") > 0)) for d in wanted}
    shares = {d: table.select(F.col("value").alias(d), F.col("weight").alias("share")) for d, table in shares.items()}
    usable = cells.where("tokens > 0")
    for d, table in shares.items():
        marked = table.select(F.col(d).alias("_value"))
        usable = usable.join(marked, F.col(d).eqNullSafe(F.col("_value")), "left_semi")
    usable = materialize(usable)
    if not wanted:
        return usable.withColumn("copies", F.lit(float(size)))
    reachable = {
        d: materialize(table.join(usable.select(F.col(d).alias("_value")), F.col(d).eqNullSafe(F.col("_value")), "left_semi"))
        for d, table in shares.items()
    }
    whole, left = cells.agg(F.sum("tokens")).first()[0] or 0, usable.agg(F.sum("tokens")).first()[0] or 0
    keep = size * whole / left if left else 0.0
    fitted = rake(usable, reachable, keep, repeats=True)
    # Sums differ in their last digits with the order of the tasks; rounded, the draw is the same on every run.
    return fitted.withColumn("copies", F.round(F.col("fitted") / F.col("tokens"), 9)).drop("fitted")


def draw_evenly(docs: DataFrame, copies: DataFrame, dimensions: Sequence[str] = DIMENSIONS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Adds ``drawn`` to documents: how many times each is in the mix.

    Documents stand in a row by their kind, then by length.  Going along it, the wanted copies add up, and a document is taken
    each time that the sum passes a whole number.  Rows are cut by a hash of the id into blocks of
    about ``block_rows``, so that no kind of document, however common, ends up in one task.
    """
    names = [free_name(docs, f"_cell_{d}") for d in dimensions]
    rates = small_if_counted(materialize(copies.select(*[F.col(d).alias(n) for d, n in zip(dimensions, names)], "copies")))
    same = F.lit(True)
    for d, n in zip(dimensions, names):
        same = same & F.col(d).eqNullSafe(F.col(n))
    blocks = max(1, docs.count() // block_rows)
    placed = docs.join(rates, same, "left").withColumn("_copies", F.coalesce("copies", F.lit(0.0)))
    placed = placed.withColumn("_block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    row = Window.partitionBy("_block").orderBy(*dimensions, "tokens", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("_sum", F.round(F.sum("_copies").over(row), 6))
    before = F.lag("_sum", 1, 0.0).over(Window.partitionBy("_block").orderBy(*dimensions, "tokens", "doc_id"))
    drawn = F.floor(F.col("_sum") + 0.5) - F.floor(before + 0.5)
    return placed.withColumn("drawn", drawn.cast("long")).select(*docs.columns, "drawn")


def report_shares(drawn: DataFrame, weights: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Tokens and shares of each value before and after the draw, beside its target; shares of nothing are 0."""
    cells = drawn.groupBy(*dimensions).agg(
        F.sum("tokens").alias("tokens_before"), F.sum(F.col("tokens") * F.col("drawn")).alias("tokens_after")
    )
    values = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions])).alias("of")
    found = cells.select(values, "tokens_before", "tokens_after").select("of.*", "tokens_before", "tokens_after", F.lit(0.0).alias("weight"))
    wanted = weights.select("dimension", "value", F.lit(0).alias("tokens_before"), F.lit(0).alias("tokens_after"), "weight")
    amounts = ["tokens_before", "tokens_after", "weight"]
    sums = found.unionByName(wanted).groupBy("dimension", "value").agg(*[F.sum(a).alias(a) for a in amounts])
    totals = sums.groupBy("dimension").agg(*[F.sum(a).alias(f"all_{a}") for a in amounts])

    def share(amount: str):
        return F.coalesce(F.try_divide(F.col(amount).cast("double"), F.col(f"all_{amount}").cast("double")), F.lit(0.0))

    return sums.join(F.broadcast(totals), "dimension").select(
        "dimension", "value", "tokens_before", "tokens_after", share("tokens_before").alias("share_before"),
        share("tokens_after").alias("share_after"), share("weight").alias("target_share"),
    )


def mixed_corpus_report(spark: SparkSession, data_dir: str, size: float = PASSES) -> DataFrame:
    """Draws ``measured_documents`` to ``mix_targets`` and compares the tokens of each source, language and topic.

    The mix has about ``size`` times the tokens of the corpus.  Null is a value of its own, which never has a target.
    The fewer documents are drawn, the more a single long one can shift the shares.
    """
    docs = read_table(spark, data_dir, "measured_documents").select("doc_id", *DIMENSIONS, "tokens")
    weights = materialize(target_weights(read_table(spark, data_dir, "mix_targets")))
    cells = materialize(docs.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")))
    return report_shares(draw_evenly(docs, copies_of_cells(cells, weights, size)), weights)
