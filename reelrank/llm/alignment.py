"""Which tokens of two tokenizers stand for the same bytes, and how often over a whole corpus.

Both tokenizers cut a text into runs of bytes.  Where both end a token, a group
of tokens ends.  Most groups hold one token of each, so the ends of both are
compared at a fixed shift over stretches of growing length; where these differ,
the group is put together token by token, and the shift changes.
"""

from __future__ import annotations

import functools
import hashlib
import math
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.encoders import ByteLevelEncoder, PieceEncoder
from reelrank.sources.sinks import shared_root
from reelrank.sources.tables import read_table

#: Characters of text that are aligned together.
SLICE_CHARS = 1 << 20
#: Groups with more links than this are counted by distinct tokens instead of listing every link.
MANY_LINKS = 4096
#: Counts of token pairs that are broadcast at a time.
BLOCK_PAIRS = 2_000_000


def inner_tokens(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Places in ``a`` and in ``b``, two rising lists with the same last value, whose value isn't in the other."""
    inner_a, inner_b, i, j = [], [], 0, 0
    while i < len(a) and j < len(b):
        stretch = 1
        while a[i : i + stretch] == b[j : j + stretch] and i < len(a):
            i, j, stretch = i + stretch, j + stretch, 2 * stretch
        while stretch > 1:
            stretch //= 2
            if a[i : i + stretch] == b[j : j + stretch]:
                i, j = i + stretch, j + stretch
        while i < len(a) and j < len(b) and a[i] != b[j]:
            if a[i] < b[j]:
                inner_a.append(i)
                i += 1
            else:
                inner_b.append(j)
                j += 1
    return inner_a, inner_b


def _crossed(group_a, a, times_a, group_b, b, times_b) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every token of ``a`` with every one of ``b`` in its group: group, both ids, and the product of their times."""
    start, end = np.searchsorted(group_b, group_a), np.searchsorted(group_b, group_a, side="right")
    partners = end - start
    left = np.repeat(np.arange(len(a)), partners)
    right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners) + start[left]
    return group_a[left], a[left], b[right], times_a[left] * times_b[right]


def _tallied(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    distinct, times = np.unique(np.stack([group, ids]), axis=1, return_counts=True)
    return distinct[0], distinct[1], times


class Aligner:
    """Aligns the tokens of texts by two encoders."""

    def __init__(self, definition: str, model: bytes):
        self.encoders = (ByteLevelEncoder(definition), PieceEncoder(model))
        self.lengths = [np.array([len(t) for t in e.tokens]) for e in self.encoders]
        # What an id adds to the written groups, inside its side of the group and at its end.
        self.written = [
            np.array([f"{i}{mark}" for mark in f",{end}" for i in range(len(e.tokens))], object) for e, end in zip(self.encoders, "|;")
        ]

    def encoded(self, text: str | None) -> tuple[list[int], list[int]]:
        """Both lists of ids, or two empty ones unless both give back a space and the text."""
        if not text:
            return [], []
        a, b = self.encoders[0].encode(f" {text}"), self.encoders[1].encode(text)
        whole = f" {text}".encode()
        same = all(b"".join(map(e.tokens.__getitem__, ids)) == whole for e, ids in zip(self.encoders, (a, b)))
        return (a, b) if same else ([], [])

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """Columns ``n_a, n_b, n_groups, n_links, groups_sha256, links`` for some texts, aligned in one go."""
        pairs = [self.encoded(t) for t in texts]
        ids = [np.array([i for p in pairs for i in p[side]], np.int64) for side in (0, 1)]
        sizes = [np.array([len(p[side]) for p in pairs], np.int64) for side in (0, 1)]
        ends = [np.cumsum(lengths[i]) for lengths, i in zip(self.lengths, ids)]
        last = [np.ones(len(i), bool) for i in ids]
        for mask, inner in zip(last, inner_tokens(ends[0].tolist(), ends[1].tolist())):
            mask[inner] = False
        group = [np.cumsum(mask) - mask for mask in last]
        groups = int(last[0].sum())
        owner = np.repeat(np.arange(len(texts)), sizes[0])[last[0]]
        members = [np.bincount(g, minlength=groups) for g in group]
        links = members[0] * members[1]
        per_text = lambda values: np.bincount(owner, values, len(texts)).astype(np.int64)
        return [
            pa.array(sizes[0]), pa.array(sizes[1]), pa.array(per_text(None)), pa.array(per_text(links)),
            pa.array(self.digests(ids, last, group, members, sizes)), self.linked_pairs(len(texts), ids, group, links, owner),
        ]

    def digests(self, ids, last, group, members, sizes) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        before = [np.cumsum(m) - m for m in members]
        place = [np.arange(len(ids[0])) + before[1][group[0]], np.arange(len(ids[1])) + (before[0] + members[0])[group[1]]]
        parts = np.empty(len(ids[0]) + len(ids[1]), object)
        for written, i, at, mask in zip(self.written, ids, place, last):
            parts[at] = written[i + mask * (len(written) // 2)]
        parts, result, start = parts.tolist(), [], 0
        for size in (sizes[0] + sizes[1]).tolist():
            text = "".join(parts[start : start + size])
            result.append(hashlib.sha256(text[:-1].encode()).hexdigest() if size else "")
            start += size
        return result

    def linked_pairs(self, texts: int, ids, group, links, owner) -> pa.Array:
        """For each text its distinct linked pairs, and how many links each has."""
        many = links > MANY_LINKS
        plain = [~many[g] for g in group]
        sides = [(g[p], i[p], np.ones(int(p.sum()), np.int64)) for g, i, p in zip(group, ids, plain)]
        found = [_crossed(*sides[0], *sides[1])]
        if many.any():
            found.append(_crossed(*_tallied(group[0][~plain[0]], ids[0][~plain[0]]), *_tallied(group[1][~plain[1]], ids[1][~plain[1]])))
        at, a, b, times = (np.concatenate(c) for c in zip(*found))
        width_b = len(self.encoders[1].tokens)
        width = len(self.encoders[0].tokens) * width_b
        codes = owner[at] * width + a * width_b + b
        order = np.argsort(codes)
        codes = codes[order]
        first = np.flatnonzero(np.diff(codes, prepend=-1))
        times = np.add.reduceat(times[order], first) if len(first) else times
        codes = codes[first]
        offsets = np.searchsorted(codes, np.arange(texts + 1) * width)
        pair = codes % width
        values = pa.StructArray.from_arrays([pa.array((pair // width_b).astype(np.int32)), pa.array((pair % width_b).astype(np.int32)), pa.array(times)], ["a", "b", "times"])
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)


@functools.lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


ALIGNED_SCHEMA = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<struct<a: int, b: int, times: long>>"


def aligned_tokens(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """Per document: ``doc_id``, numbers of tokens, groups and links, a digest of the groups, and its linked pairs of ids.

    Both files are read here and travel with the code.
    """
    with open(tokenizer_file, encoding="utf-8") as text, open(model_file, "rb") as binary:
        definition, model = text.read(), binary.read()

    def of_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(definition, model)
        for batch in batches:
            size = np.cumsum(pc.utf8_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False)) // SLICE_CHARS
            ends = [*(np.flatnonzero(np.diff(size)) + 1).tolist(), batch.num_rows]
            for start, end in zip([0, *ends], ends):
                part = batch.slice(start, end - start)
                columns = aligner.align(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *(c.split()[0] for c in ALIGNED_SCHEMA.split(", ")[:6])]
    return docs.select("doc_id", "text").mapInArrow(of_tasks, f"doc_id {kind}, {ALIGNED_SCHEMA}")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(a, b, count, best)``: how many documents link two ids, and whether no partner of ``a`` has more."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("a")))


def align_tokenizers(docs: DataFrame, tokenizer_file: str, model_file: str, block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """Per document: how its tokens by two tokenizers align, and how common its links are in all documents.

    ``n_best`` counts the links that are the commonest of their first id, and ``count_sum`` adds up how many documents have
    each link.  Null and empty texts, and those that a tokenizer doesn't give back byte by byte, have no tokens.
    Texts are encoded once; what they link is written to the shared folder.  Pair counts are broadcast in
    blocks of about ``block_pairs``, so neither their number nor a pair that most documents have matters.
    """
    spark = docs.sparkSession
    folder = f"{shared_root(spark)}/alignment/{uuid.uuid4().hex}"
    aligned_tokens(docs, tokenizer_file, model_file).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/links")
    aligned = spark.read.parquet(f"{folder}/links")
    pair_counts(aligned).write.parquet(f"{folder}/pairs")
    counts = spark.read.parquet(f"{folder}/pairs")
    links = aligned.select("row", F.explode("links").alias("link")).select("row", "link.*")
    blocks = max(1, math.ceil(counts.count() / block_pairs))
    sums = None
    for block in range(blocks):
        some = F.broadcast(counts.where(F.pmod(F.xxhash64("a", "b"), F.lit(blocks)) == block))
        part = links.join(some, ["a", "b"]).groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")
        )
        sums = part if sums is None else sums.unionByName(part)
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    zero = F.lit(0).cast("long")
    return aligned.drop("links").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256",
    )


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of all ``documents`` by ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` align.

    Their folder is ``tokenizer_dir``, or what the environment variable TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_tokenizers(read_table(spark, data_dir, "documents"), *files)
