"""Near-duplicate documents by SimHash fingerprints, compared bit plane by bit plane.

A fingerprint has a bit for each of 64 votes: each shingle of consecutive words
votes with its hash.  Documents whose fingerprints differ in few bits are
linked, and groups are what links connect.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components
from reelrank.sources.sinks import materialize
from reelrank.sources.tables import read_table

BITS = 64
HASH_SEED = 42
BLOCK = 4096
TEXT_BLOCK_BYTES = 1 << 20
SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The lower-cased words of a text, about a megabyte at a time."""
    start = 0
    while start < len(text):
        cut = SPACE.search(text, start + TEXT_BLOCK_BYTES)
        end = cut.start() if cut else len(text)
        yield text[start:end].lower().split()
        start = end


def fingerprint_of(text: bytes | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a UTF-8 text; zero if it has no words."""
    votes, shingles, rest = np.zeros(BITS, np.int64), 0, []
    for block in _word_blocks(text or b""):
        words = rest + block
        found = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in found], ">u8")
        if len(hashes):
            votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
            shingles += len(hashes)
        rest = words[-(shingle_words - 1):] if shingle_words > 1 else []
    if not shingles:
        if not rest:
            return 0
        return int(np.uint64(xxhash.xxh64_intdigest(b" ".join(rest), HASH_SEED)).astype(np.int64))
    return int(np.packbits(votes * 2 > shingles).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of each whole text as a signed 64-bit number; null counts as empty."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return of_texts(text.cast("binary"))


def _union(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Joins the groups of each pair; returns the pairs that joined two groups."""
    joined = []
    for i, j in zip(a.tolist(), b.tolist()):
        x, y = i, j
        while root[x] != x:
            root[x] = x = root[root[x]]
        while root[y] != y:
            root[y] = y = root[root[y]]
        if x != y:
            root[max(x, y)] = min(x, y)
            joined.append((i, j))
    return joined


def close_pairs(values: np.ndarray, sizes: np.ndarray, radius: int) -> np.ndarray:
    """Row pairs that connect whatever lies within ``radius`` bits inside each bucket.

    ``values`` holds buckets of the given ``sizes`` one after another, largest
    first.  Bit planes are kept vertically, a bit for each row.  Rows are compared with
    those ``gap`` rows on, for all rows and buckets at once: an exclusive or
    of a plane with itself moved by ``gap`` gives a bit of every difference,
    and carry-save counters add these up.  A gap is given up as soon as every
    distance is past the radius.  Of the close pairs only those that connect
    something new are returned, fewer than there are rows.
    """
    rows = len(values)
    ends = np.repeat(np.cumsum(sizes), sizes)
    planes = np.unpackbits(values.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).T
    # Planes moved by 0 to 7 rows; any other gap is one of these from a later byte on.
    moved = [np.packbits(np.pad(planes[:, s:], ((0, 0), (0, s + 8))), axis=1) for s in range(8)]
    root, links = np.arange(rows), []
    for gap in range(1, int(sizes[0]) if len(sizes) else 0):
        lanes = int(sizes[sizes > gap].sum())
        width = (lanes + 7) // 8
        shifted = np.zeros((BITS, width), np.uint8)
        later = moved[gap % 8][:, gap // 8 : gap // 8 + width]
        shifted[:, : later.shape[1]] = later
        counters = [np.zeros(width, np.uint8) for _ in range(radius.bit_length())]
        apart = np.ones(width * 8, bool)  # rows whose partner lies in another bucket, and padding
        apart[:lanes] = np.arange(gap, gap + lanes) >= ends[:lanes]
        past = np.packbits(apart)
        for plane in range(BITS):
            carry = moved[0][plane, :width] ^ shifted[plane]
            for k, counter in enumerate(counters):
                counters[k], carry = counter ^ carry, counter & carry
            past |= carry
            if plane % 8 == 7 and (past == 255).all():
                break
        else:
            distance = sum(np.unpackbits(c).astype(np.int64) << k for k, c in enumerate(counters))
            close = np.flatnonzero((np.unpackbits(past) == 0) & (distance <= radius))
            links += _union(root, close, close + gap)
    return np.array(links, np.int64).reshape(-1, 2)


def _compare(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links among rows sorted by bucket; a bucket that a batch cuts goes on with the next."""
    rest = None
    for batch in itertools.chain(batches, [None]):
        if batch is None:
            rows, rest = rest, None
        else:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if rows is None or rows.empty:
            continue
        keys = rows[["part", "key", "low", "high"]].to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        if batch is not None:
            rest, rows, starts = rows.iloc[starts[-1]:], rows.iloc[: starts[-1]], starts[:-1]
        if len(starts):
            sizes = np.diff(np.r_[starts, len(rows)])
            largest_first = np.argsort(-sizes, kind="stable")
            sizes = sizes[largest_first]
            offsets = np.repeat(starts[largest_first] - np.r_[0, np.cumsum(sizes)[:-1]], sizes)
            values = rows["value"].to_numpy()[np.arange(len(rows)) + offsets]
            links = close_pairs(values, sizes, radius)
            yield pd.DataFrame({"a": values[links[:, 0]], "b": values[links[:, 1]]})


def close_fingerprints(values: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all of the distinct fingerprints ``value`` within ``radius`` bits.

    The 64 bits are cut into ``radius + 2`` parts.  Two fingerprints that
    differ in ``radius`` bits at most agree in two whole parts at least, so
    they meet in the bucket of some pair of parts, and comparing each bucket
    inside finds every link.  Buckets of more than ``BLOCK`` fingerprints are
    compared block by block, each pair of blocks on its own.
    """
    edges = [round(i * BITS / (radius + 2)) for i in range(radius + 3)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in itertools.pairwise(edges)]
    kept = [x | y for x, y in itertools.combinations(masks, 2)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in kept]
    dealt = values.select(
        "value",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("part"), F.col("value").bitwiseAND(F.lit(m)).alias("key"))
            for i, m in enumerate(signed)
        ])).alias("bucket"),
    ).select("value", "bucket.*")
    sizes = dealt.groupBy("part", "key").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    blocks = F.ceil(F.col("rows") / BLOCK)
    placed = dealt.join(sizes, ["part", "key"]).select(
        "part", "key", "value",
        F.pmod(F.xxhash64("value"), blocks).alias("own"),
        F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"),
    )
    buckets = placed.select(
        "part", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "value"
    )
    at = ["part", "key", "low", "high"]
    return (
        buckets.repartition(*at).sortWithinPartitions(*at)
        .mapInPandas(lambda batches: _compare(batches, radius), "a long, b long").distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """``id_col``, ``fingerprint`` (hex) and ``component_id`` of every document.

    Documents link if their fingerprints differ in ``radius`` bits at most.
    ``component_id`` is the smallest id that links reach, the document's own
    included.  Exact copies share a fingerprint and are compared as one.
    Texts without words, nulls too, have fingerprint zero and link to each
    other.  Repeated ids keep a row each; rows without an id get the group's
    smallest id, which is null if the group has none.
    """
    prints = materialize(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("value")))
    firsts = prints.groupBy("value").agg(F.min("id").alias("first"))
    linked = connected_components(close_fingerprints(firsts.select("value"), radius))
    grouped = firsts.join(linked, firsts["value"] == linked["node"], "left").select(
        "value", "first", F.coalesce("component", "value").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    of_value = grouped.join(smallest, "component").select("value", "component_id")
    return prints.join(of_value, "value").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: shingles of three words, at most three bits apart."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=3, radius=3)


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """The documents without near-duplicates: of each group, the one with the smallest ``doc_id`` stays.

    Rows that repeat an id count as one document.  Rows without an id can't be
    told apart by it and are kept as they are.
    """
    named = docs.where(F.col("doc_id").isNotNull())
    groups = near_duplicate_groups(named, shingle_words=shingle_words, radius=radius)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = named.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(docs.columns).unionByName(docs.where(F.col("doc_id").isNull()))
