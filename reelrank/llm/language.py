"""Language identification with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones.  A letter and its two
neighbours become one vector: theirs are shifted by their place and multiplied.
The sum over a text is its profile, the sum over all texts of a language is that
language's prototype, and a text belongs to the prototype at the smallest angle.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.common import remainder
from reelrank.sources.tables import read_table

HELD_OUT_FOLDS = 5
UNKNOWN = "und"
DIMENSIONS = 1024
#: Characters, and texts or parts of them, whose n-grams are looked up together.
SLICE_CHARS, SLICE_PARTS = 1 << 20, 256
CODE_BITS = 21


@functools.cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def letter_vectors(codes: np.ndarray) -> np.ndarray:
    """One row of ``DIMENSIONS`` random signs for each code point, the same on every machine (SplitMix64)."""
    seeds = codes.astype(np.uint64)[:, None] * np.uint64(DIMENSIONS) + np.arange(DIMENSIONS // 64, dtype=np.uint64)
    bits = (seeds + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    bits ^= bits >> np.uint64(31)
    return np.unpackbits(bits.astype("<u8").view(np.uint8), axis=1).astype(np.int8) * 2 - 1


def _bundle(parts: list[str]) -> np.ndarray:
    """The profile of each part: a vector for every letter but the part's first and last character."""
    arrays = [np.frombuffer(p.encode("utf-32-le", "surrogatepass"), "<u4") for p in parts]
    owner = np.repeat(np.arange(len(parts)), [len(a) for a in arrays])
    code = np.concatenate(arrays).astype(np.int64)
    code[~_letters()[code]] = 0
    inner = (code[1:-1] > 0) & (owner[:-2] == owner[2:])
    grams = ((code[:-2] << 2 * CODE_BITS) | (code[1:-1] << CODE_BITS) | code[2:])[inner]
    place, distinct = pd.factorize(grams)
    mask = (1 << CODE_BITS) - 1
    used, index = np.unique([distinct >> 2 * CODE_BITS, (distinct >> CODE_BITS) & mask, distinct & mask], return_inverse=True)
    before, middle, after = index.reshape(3, len(distinct))
    vectors = letter_vectors(used)
    bound = np.roll(vectors, 2, 1)[before] * np.roll(vectors, 1, 1)[middle] * vectors[after]
    cells = owner[1:-1][inner] * len(distinct) + place
    counts = np.bincount(cells, minlength=len(parts) * len(distinct)).reshape(len(parts), -1)
    return counts.astype(np.float32) @ bound.astype(np.float32)


def profiles(texts: list[str | None]) -> np.ndarray:
    """One profile a text, over its whole length; zeros for null and for texts without a letter."""
    total = np.zeros((len(texts), DIMENSIONS), np.float32)
    owner, parts, size = [], [], 0
    for i, text in enumerate(texts):
        padded = f" {text.lower()} " if text else ""
        for start in range(0, max(len(padded) - 2, 0), SLICE_CHARS):
            owner.append(i)
            parts.append(padded[start : start + SLICE_CHARS + 2])
            size += len(parts[-1])
            if size >= SLICE_CHARS or len(parts) == SLICE_PARTS:
                np.add.at(total, owner, _bundle(parts))
                owner, parts, size = [], [], 0
    if parts:
        np.add.at(total, owner, _bundle(parts))
    return total


def language_prototypes(docs: DataFrame) -> dict[str, np.ndarray]:
    """Sum of the profiles of all ``text`` of each non-null ``lang``.

    Tasks send one vector a language, which Spark adds up; languages are few.
    """

    def of_tasks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            found = profiles(batch["text"].tolist())
            for lang, rows in batch.groupby("lang").indices.items():
                sums[lang] = sums.get(lang, 0) + found[rows].sum(0, dtype=np.float64)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "total": [v.tolist() for v in sums.values()]})

    parts = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang").mapInPandas(of_tasks, "lang string, total array<double>")
    summed = parts.select("lang", F.posexplode("total")).groupBy("lang", "pos").agg(F.sum("col").alias("total"))
    rows = summed.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias("total")).collect()
    return {r["lang"]: np.array(r["total"]) for r in sorted(rows, key=lambda r: r["lang"]) if any(r["total"])}


def predict_language(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """``struct<lang, score>``: the language whose prototype has the greatest cosine with the text, and that cosine.

    A negative cosine gives score 0, and a tie goes to the first language by name.  Null texts, texts without a
    letter, and all texts where there are no prototypes give ``und`` with score 0.
    """
    names = np.array([*prototypes, UNKNOWN], dtype=object)
    axes = np.array([v / np.linalg.norm(v) for v in prototypes.values()], np.float32).reshape(-1, DIMENSIONS)

    @F.pandas_udf("lang string, score double")
    def of_texts(texts: pd.Series) -> pd.DataFrame:
        found = profiles(texts.tolist())
        length = np.linalg.norm(found, axis=1)
        cosine = found @ axes.T / np.maximum(length, 1)[:, None]
        known = (length > 0) & (len(axes) > 0)
        best = np.where(known, cosine.argmax(1) if len(axes) else 0, len(axes))
        score = np.where(known, cosine.max(1, initial=0), 0).clip(0, 1)
        return pd.DataFrame({"lang": names[best], "score": score.astype(np.float64)})

    return of_texts(text)


def identify_languages(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.

    Prototypes come from all documents with a language but the held-out ones, one fold in five by a hash of the id.
    """
    fold = remainder("doc_id", HELD_OUT_FOLDS)
    prototypes = language_prototypes(docs.where(fold != 0))
    found = docs.select(
        "doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), predict_language(F.col("text"), prototypes).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all ``documents``, learned from those that name theirs."""
    return identify_languages(read_table(spark, data_dir, "documents"))
