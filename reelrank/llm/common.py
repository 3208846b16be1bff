"""Helpers shared by the corpus jobs."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 200_000


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def small_if_counted(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Marks ``df`` for broadcast if a count finds at most ``max_rows`` rows.

    Beyond that the join is left to Spark, which shuffles both sides.  ``df``
    should be a written table or checkpoint, since the count reads it.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def release_memory() -> None:
    """Gives back what Arrow keeps of earlier batches, since Python workers outlive their tasks."""
    pa.default_memory_pool().release_unused()


def remainder(doc_id: str | Column, divisor: int) -> Column:
    """``crc32`` of an id's decimal text modulo ``divisor``: a stable way to deal ids into folds."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``text`` and integer ``label`` of about ``max_rows`` labelled documents, or all if fewer.

    The sample is taken by a hash of the id, so it is the same on every run.
    Its ids and labels are few by construction and are broadcast; the texts
    stay where they are.  Labels without an id or a value are ignored, and so
    is all but one of an id's repeated labels.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    known = known.groupBy("doc_id").agg(F.min(F.col(label).cast("int")).alias("label"))
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
