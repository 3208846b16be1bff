"""Token counts of whole texts, without building lists of token ids.

A byte-level tokenizer first cuts a text into pre-tokens and then each of
these into pieces, whatever stands around it.  So a task counts the pieces of
each distinct pre-token once and sums these counts over the pre-tokens of
every document, weighted by how often each occurs.
"""

from __future__ import annotations

import functools
import os
from collections import Counter

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.common import release_memory
from reelrank.llm.encoders import ByteLevelEncoder, pre_tokens
from reelrank.sources.tables import read_table

CONTEXT_TOKENS = 1024
#: Characters of text whose pre-tokens are tallied at a time, and characters of pre-tokens to remember.
SLICE_CHARS = 1 << 20
REMEMBERED_CHARS = 1 << 21


class PieceCounter:
    """Counts the tokens of texts; remembers the number of pieces of the pre-tokens it has met."""

    def __init__(self, encoder: ByteLevelEncoder):
        self.encoder = encoder
        special = encoder.special
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.pieces: dict[str, int] = {}
        self.remembered = 0

    def count(self, texts: list[str]) -> list[int]:
        """Token counts of texts that hold no special string."""
        tallies = [Counter(pre_tokens(t)) for t in texts]
        if self.remembered > REMEMBERED_CHARS:
            self.pieces, self.remembered = {}, 0
        pieces = self.pieces
        for pre_token in set().union(*tallies).difference(pieces):
            pieces[pre_token] = len(self.encoder.encode(pre_token))
            self.remembered += len(pre_token)
        return [sum(pieces[p] * n for p, n in tally.items()) for tally in tallies]

    def count_all(self, texts: list[str | None]) -> list[int]:
        """Token counts of any texts; a special string is one token, and what stands around it is counted apart."""
        parts, owner, totals = [], [], [0] * len(texts)
        for i, text in enumerate(texts):
            if text and self.special and self.special.search(text):
                totals[i] += len(self.special.findall(text))
                pieces = self.special.split(text)
            else:
                pieces = [text] if text else []
            parts += pieces
            owner += [i] * len(pieces)
        at = 0
        while at < len(parts):
            end, size = at, 0
            while end < len(parts) and (end == at or size + len(parts[end]) <= SLICE_CHARS):
                size += len(parts[end])
                end += 1
            for i, n in zip(owner[at:end], self.count(parts[at:end])):
                totals[i] += n
            at = end
        return totals


@functools.lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> ByteLevelEncoder:
    """One for each Python worker; what is learned from texts is forgotten after each batch."""
    return ByteLevelEncoder(tokenizer_json)


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Number of tokens of each whole text by the byte-level tokenizer in ``tokenizer_file``; null counts as empty.

    The file is read here and travels with the code, a megabyte or two, so executors need no copy.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        counts = PieceCounter(_encoder(definition)).count_all(texts.tolist())
        release_memory()
        return pd.Series(counts, dtype="int64")

    return of_texts(text)


def with_token_counts(docs: DataFrame, tokenizer_file: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and whether these exceed ``limit``."""
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text").cast("long"), F.lit(0).cast("long")).alias("n_bytes"),
        token_count(F.col("text"), tokenizer_file).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all ``documents`` by the tokenizer ``byte_bpe_50k.json``.

    Its folder is ``tokenizer_dir``, or what the environment variable TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return with_token_counts(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
