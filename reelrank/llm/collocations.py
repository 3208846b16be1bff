"""Phrases that occur more often than their parts suggest, by dynamic itemset counting.

Documents are dealt into shards, which are scanned in turn, again and again.  A
word is counted from the start, a longer phrase from the moment on when both the
phrase without its last word and the one without its first have reached the
threshold; each is counted for exactly one cycle of shards.  So phrases of all
lengths are counted in the same scans, and no phrase with a rare part is counted.

Tasks know what has reached the threshold from a table of fixed size, filed by a
hash.  Two phrases in one cell can only start a count that isn't needed; what is
counted is counted over all shards, so results are exact.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.sources.sinks import shared_root
from reelrank.sources.tables import read_table

MIN_COUNT = 100
MAX_WORDS = 5
SHARDS = 4
TOP = 2000
CELL_BITS = 24
NEVER = 255
#: Bytes of text whose phrases are tallied together, and what ends a phrase.
SLICE_BYTES = 1 << 23
BREAKS = r"[.,;:!?\x0A-\x0D]+"

COUNTS_SCHEMA = "lang string, phrase string, words int, cell int, start int, count long"
STATE_SCHEMA = f"{COUNTS_SCHEMA}, reached int"


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // SLICE_BYTES
    ends = [*(np.flatnonzero(np.diff(part)) + 1), len(texts)]
    for start, end in zip([0, *ends], ends):
        yield texts.slice(start, end - start)


def word_codes(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of some texts, and all their words in order as places in that list, -1 where a phrase ends."""
    ended = pc.binary_join_element_wise(texts, pa.scalar("."), "")
    spaced = pc.replace_substring_regex(pc.ascii_lower(ended), pattern=BREAKS, replacement=" . ")
    coded = pc.ascii_split_whitespace(spaced).flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).copy()
    # White space at the ends of a text leaves empty strings.
    codes[np.isin(codes, [pc.index(coded.dictionary, end).as_py() for end in (".", "")])] = -1
    return coded.dictionary, codes


class PhraseCounter:
    """Counts, in one step, the phrases of some texts that are due."""

    def __init__(self, step: int, shards: int, max_words: int, cells: np.ndarray, since: np.ndarray):
        self.step, self.shards, self.max_words = step, shards, max_words
        self.since = np.full(1 << CELL_BITS, NEVER, np.uint8)
        self.since[cells] = since

    def cell(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - CELL_BITS)).astype(np.int32)

    def count(self, lang: str, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        """Rows of ``COUNTS_SCHEMA``; the number of all words is that of the phrase without words."""
        words, codes = word_codes(texts)
        seed = pd.util.hash_array(np.array([lang], object))[0]
        word_hashes = pd.util.hash_array(words.to_numpy(zero_copy_only=False)) ^ seed
        inside = codes >= 0
        hashes = np.where(inside, word_hashes[codes], 0)
        first = hashes.copy()
        # Of the phrase of the current length at each place: when its count starts, and when longer ones may.
        start = np.where(inside, 0, NEVER).astype(np.uint8)
        if self.step < self.shards:
            yield self.rows(lang, [""], 0, [0], [0], [int(inside.sum())])
            yield from self.tally(lang, words, codes, np.flatnonzero(inside), 1, hashes, start)
        for length in range(2, self.max_words + 1):
            reached = np.full(len(codes), NEVER, np.uint8)
            known = np.flatnonzero(start != NEVER)
            reached[known] = np.maximum(start[known], self.since[self.cell(hashes[known])])
            start = np.full(len(codes), NEVER, np.uint8)
            start[:-1] = np.maximum(reached[:-1], reached[1:])
            places = np.flatnonzero(start != NEVER)
            hashes[places] = hashes[places] * np.uint64(0x100000001B3) + first[places + length - 1]
            yield from self.tally(lang, words, codes, places[start[places] > self.step - self.shards], length, hashes, start)

    def tally(self, lang, words, codes, places, length, hashes, start) -> Iterator[pa.RecordBatch]:
        if not len(places):
            return
        group = codes[places].astype(np.int64)
        for i in range(1, length):
            group = pd.factorize(group * len(words) + codes[places + i])[0]
        group, distinct = pd.factorize(group)
        example = np.empty(len(distinct), np.int64)
        example[group] = places
        parts = [words.take(pa.array(codes[example + i])) for i in range(length)]
        phrases = pc.binary_join_element_wise(*parts, " ")
        yield self.rows(lang, phrases, length, self.cell(hashes[example]), start[example], np.bincount(group))

    @staticmethod
    def rows(lang, phrases, length, cells, start, counts) -> pa.RecordBatch:
        n = len(phrases)
        columns = [
            pa.array([lang] * n, pa.string()), pa.array(phrases, pa.string()) if isinstance(phrases, list) else phrases,
            pa.array(np.full(n, length, np.int32)), pa.array(np.asarray(cells, np.int32)),
            pa.array(np.asarray(start, np.int32)), pa.array(np.asarray(counts, np.int64)),
        ]
        return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words", "cell", "start", "count"])


def _scan(shard: DataFrame, step: int, shards: int, max_words: int, cells: np.ndarray, since: np.ndarray) -> DataFrame:
    """Counts of one step over one shard, still apart for each slice of text."""

    def of_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(step, shards, max_words, cells, since)
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                for texts in _slices(batch.filter(pc.equal(batch["lang"], lang))["text"]):
                    yield from counter.count(lang, texts)

    return shard.select("lang", "text").mapInArrow(of_tasks, COUNTS_SCHEMA)


def frequent_phrases(
    docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, shards: int = SHARDS
) -> DataFrame:
    """``(lang, phrase, words, count)``: the phrases of 1 to ``max_words`` words that occur ``min_count`` times or more.

    ``docs`` has ``text`` and ``lang``; null texts are empty, and a null language is ``und``.  Each language is
    counted apart.  A phrase without words counts all words of its language.  The steps' tables stay in the shared folder.
    """
    spark = docs.sparkSession
    folder = f"{shared_root(spark)}/phrases/{uuid.uuid4().hex}"
    dealt = docs.where(F.col("text").isNotNull()).select(
        F.coalesce("lang", F.lit("und")).alias("lang"), "text", F.pmod(F.monotonically_increasing_id(), F.lit(shards)).alias("shard")
    )
    dealt.write.partitionBy("shard").parquet(f"{folder}/texts")
    texts = spark.read.schema("lang string, text string, shard int").parquet(f"{folder}/texts")
    state = spark.createDataFrame([], STATE_SCHEMA)
    cells, since = np.zeros(0, np.int32), np.zeros(0, np.uint8)
    step, last = 0, shards
    while step < last:
        counted = _scan(texts.where(F.col("shard") == step % shards), step, shards, max_words, cells, since)
        total = state.unionByName(counted, allowMissingColumns=True).groupBy("lang", "phrase").agg(
            *[F.min(c).alias(c) for c in ("words", "cell", "start")], F.sum("count").alias("count"), F.min("reached").alias("reached")
        )
        enough = (F.col("words") > 0) & (F.col("count") >= min_count)
        due = F.col("start") + shards > step + 1
        kept = total.withColumn("reached", F.coalesce("reached", F.when(enough, F.lit(step)))).where(enough | due | (F.col("words") == 0))
        kept.write.parquet(f"{folder}/counts/{step}")
        state = spark.read.schema(STATE_SCHEMA).parquet(f"{folder}/counts/{step}")
        # At most one row a cell comes to the driver, so their number has a bound.
        new = state.where((F.col("reached") == step) & (F.col("words") < max_words)).select("cell").distinct().toPandas()["cell"].to_numpy(np.int32)
        new = np.setdiff1d(new, cells)
        step += 1
        cells, since = np.append(cells, new), np.append(since, np.full(len(new), step, np.uint8))
        last = max(last, step + shards if len(new) else 0)
    return state.select("lang", "phrase", "words", "count")


def score_collocations(phrases: DataFrame, top: int = TOP, absorbed_percent: int = 100) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of each language.

    ``phrases`` is what ``frequent_phrases`` gives.  A phrase of ``a`` occurrences is cut in two where the parts, with ``l`` and ``r``, explain
    it best; its score is ``1000 * a * n / (l * r)``, rounded down, with ``n`` words in all.  It is left
    out if a longer phrase that contains it has at least ``absorbed_percent`` of its occurrences.
    """
    split = F.split("phrase", " ")
    join = lambda start, length: F.array_join(F.slice(split, start, length), " ")
    found = phrases.where("words > 1")
    inner = F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("words") - 1),
        lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: join(at, size)),
    ))
    longest = found.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("count").alias("longer"))
    longest = longest.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    whole = found.join(longest, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("count") * absorbed_percent)
    )
    cuts = whole.select("lang", "phrase", "words", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("*", join(1, F.col("cut")).alias("left"), join(F.col("cut") + 1, F.col("words")).alias("right"))
    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    words = phrases.where("words = 0").select("lang", F.col("count").alias("n"))
    known = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(words, "lang")
    score = F.expr("(1000BD * cast(a AS decimal(17)) * cast(n AS decimal(17))) div (cast(l AS decimal(19)) * cast(r AS decimal(19)))")
    best = known.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score").withColumn("place", F.row_number().over(order))
    return ranked.where(F.col("place") <= top).select("lang", F.col("place").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-scored phrases of each language in ``documents``."""
    return score_collocations(frequent_phrases(read_table(spark, data_dir, "documents")))
