"""Benchmark passages in training documents, found with suffix arrays.

Each shard of documents gets a sorted array of its word suffixes.  Every
suffix of every benchmark item is looked up in it by binary search, which
gives the places where its next words occur verbatim.  Places that follow one
another are one longer match.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.common import free_name
from reelrank.sources.sinks import materialize
from reelrank.sources.tables import read_table

WINDOW = 10
#: Words of benchmark text that one broadcast index holds.
INDEX_WORDS = 500_000
#: Bytes of text that one suffix array covers, if a single document isn't longer.
SHARD_BYTES = 8 << 20
#: Lower-cases ASCII letters; all other ASCII characters but digits part words.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
#: The same characters as a pattern.
PARTING = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

MATCHES = "array<struct<item:string,start:int,words:int>>"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def _suffixes(ids: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """The next ``depth`` word ids from each start on, as byte strings that sort like the ids."""
    padded = np.r_[ids, np.zeros(depth, ids.dtype)]
    columns = np.column_stack([padded[starts + k] for k in range(depth)]).astype(">u4")
    return np.ascontiguousarray(columns).view(f"S{4 * depth}").ravel()


class BenchmarkIndex:
    """Every suffix of the items that starts a window, ready to be looked up in a shard."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.window, self.items, self.vocabulary = window, [], {}
        first, upper, owner, offset, length = [], [], [], [], []
        for item, text in items:
            words = words_of(text)
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
            size = min(window, len(ids))
            for at in range(len(ids) - size + 1 if ids else 0):
                rest = window - size
                first.append(ids[at : at + size] + [0] * rest)
                upper.append(ids[at : at + size] + [0xFFFFFFFF] * rest)
                owner.append(len(self.items))
                offset.append(at)
                length.append(size)
            self.items.append(item)
        as_keys = lambda rows: np.array(rows, ">u4").reshape(-1, window).view(f"S{4 * window}").ravel()
        self.first, self.upper = as_keys(first), as_keys(upper)
        self.owner, self.offset, self.length = (np.array(x, np.int64) for x in (owner, offset, length))
        self.shortest = int(self.length.min()) if length else 0

    def find(self, texts: list[bytes | None]) -> tuple[list[int], dict[int, list[tuple[str, int, int]]]]:
        """Word counts of a shard's texts, and ``(item, start, words)`` of each text's longest verbatim matches."""
        sizes, parts, get = [], [], self.vocabulary.get
        for text in texts:
            words = words_of(text)
            sizes.append(len(words))
            parts.append(np.fromiter(map(get, words, repeat(0)), np.uint32, len(words)))
            parts.append(np.zeros(1, np.uint32))  # no match runs from one text into the next
        if not self.shortest or not sum(sizes):
            return sizes, {}
        ids = np.concatenate(parts)
        # A suffix can match only if as many known words follow as the shortest window has.
        gaps = np.flatnonzero(ids == 0)
        run = gaps[np.searchsorted(gaps, np.arange(len(ids)))] - np.arange(len(ids))
        starts = np.flatnonzero(run >= self.shortest)
        keys = _suffixes(ids, starts, self.window)
        order = np.argsort(keys, kind="stable")
        keys, starts = keys[order], starts[order]
        low, high = np.searchsorted(keys, self.first, "left"), np.searchsorted(keys, self.upper, "right")
        count = np.maximum(high - low, 0)
        which = np.repeat(np.arange(len(count)), count)
        if not len(which):
            return sizes, {}
        place = starts[np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + low[which]]
        # Windows of an item that follow each other at the same distance in the text are one match.
        owner, shift = self.owner[which], place - self.offset[which]
        order = np.lexsort((place, shift, owner))
        which, place, owner, shift = which[order], place[order], owner[order], shift[order]
        new = np.r_[True, (owner[1:] != owner[:-1]) | (shift[1:] != shift[:-1]) | (place[1:] != place[:-1] + 1)]
        begin = np.flatnonzero(new)
        last = np.r_[begin[1:], len(place)] - 1
        offsets = np.cumsum(np.r_[0, np.array(sizes) + 1])
        text_of = np.searchsorted(offsets, place[begin], "right") - 1
        found: dict[int, list[tuple[str, int, int]]] = defaultdict(list)
        for text, item, start, words in zip(
            text_of.tolist(), owner[begin].tolist(), (place[begin] - offsets[text_of]).tolist(),
            (place[last] + self.length[which[last]] - place[begin]).tolist(),
        ):
            found[text].append((self.items[item], start, words))
        return sizes, found


def _shards(texts: pd.Series) -> list[list[bytes | None]]:
    shards, size = [[]], 0
    for text in texts:
        size += len(text or b"")
        if size > SHARD_BYTES and shards[-1]:
            shards.append([])
            size = len(text or b"")
        shards[-1].append(text)
    return shards


def _matches(text: Column, index) -> Column:
    """Word count and matches of each whole text with the broadcast ``index``."""

    @F.pandas_udf(f"n_words long, matches {MATCHES}")
    def of_texts(texts: pd.Series) -> pd.DataFrame:
        sizes, matches = [], []
        for shard in _shards(texts):
            counted, found = index.value.find(shard)
            sizes += counted
            matches += [
                [{"item": i, "start": s, "words": w} for i, s, w in sorted(found.get(k, ()), key=lambda m: (m[1], -m[2], m[0]))]
                for k in range(len(shard))
            ]
        return pd.DataFrame({"n_words": sizes, "matches": matches})

    return of_texts(text.cast("binary"))


def with_matches(docs: DataFrame, benchmark: DataFrame, name: str, window: int = WINDOW) -> DataFrame:
    """Adds the column ``name``: each text's ``n_words`` and its ``matches`` with benchmark items.

    A match names the item, the first word's place and the number of words that agree.  It
    has ``window`` words at least, or is the whole of an item that has fewer.  Items without an id
    or words match nothing.  The benchmark is looked up in blocks of about ``INDEX_WORDS``
    words, of which there is usually one.  Between blocks the result so far is
    written, so that only one block at a time is in memory.
    """
    items = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull())
    items = items.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    total = items.agg(F.sum(F.size(F.split(F.col("text").cast("string"), PARTING)))).first()[0] or 0
    blocks = max(1, -(-int(total) // INDEX_WORDS))
    result = docs
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        index = docs.sparkSession.sparkContext.broadcast(
            BenchmarkIndex(sorted((r["item"], bytes(r["text"])) for r in rows), window)
        )
        found = _matches(F.col("text"), index)
        if block:
            seen = F.col(name)
            more = free_name(result, "more")
            result = result.withColumn(more, found).withColumn(
                name, F.struct(seen["n_words"].alias("n_words"), F.concat(seen["matches"], F.col(more)["matches"]).alias("matches"))
            ).drop(more)
        else:
            result = result.withColumn(name, found)
        if block < blocks - 1:
            result = materialize(result)
    return result


def _covered_words(matches: Column) -> Column:
    """Words that lie in any match, each counted once."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("a"), (m["start"] + m["words"]).alias("b"))))
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end"))
    return F.aggregate(
        spans, start,
        lambda so_far, s: F.struct(
            (so_far["words"] + F.greatest(F.lit(0), s["b"] - F.greatest(s["a"], so_far["end"]))).cast("long").alias("words"),
            F.greatest(so_far["end"], s["b"]).alias("end"),
        ),
        lambda so_far: so_far["words"],
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and which items they come from.

    ``items_sha256`` is the digest of the items' ids, sorted as text and joined by commas.
    ``longest_words`` is the length of the longest verbatim match and
    ``longest_item`` its item.  Null and empty texts have no words and no matches.
    """
    found = with_matches(docs.select("doc_id", "text"), benchmark, "found", window).select("doc_id", "found.*")
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"])))
    longest = F.array_max(F.transform("matches", lambda m: F.struct(m["words"].alias("words"), m["item"].alias("item"))))
    return found.select(
        "doc_id", "n_words",
        _covered_words(F.col("matches")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
        F.coalesce(longest["words"], F.lit(0)).alias("longest_words"),
        longest["item"].alias("longest_item"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all ``documents``."""
    return contamination_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    name = free_name(docs, "found")
    return with_matches(docs, benchmark, name, window).where(F.size(F.col(name)["matches"]) == 0).select(docs.columns)
