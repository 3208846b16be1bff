"""TF-IDF term weights of corpus descriptions, as a postings table.

The sparse document-term matrix is the table ``(row_id, term, weight)``.
Tokenising and n-gram building are array expressions evaluated where the
rows already are; the only shuffles are by ``(row_id, term)`` for counts
(after map-side partial counting), by term for document frequency, and by
``row_id`` for the unit-length scaling.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.text import TOKEN_PATTERN, remove_stop_words, unigrams_and_bigrams, word_tokens


def description_tokens(
    corpus: DataFrame, stop_words: Iterable[str] | None = None, pattern: str = TOKEN_PATTERN
) -> DataFrame:
    """``(row_id, tokens)``: lower-case word tokens without stop words, in text order."""
    return corpus.select(
        "row_id", remove_stop_words(word_tokens("description", pattern), stop_words).alias("tokens")
    )


def term_counts(tokens: DataFrame) -> DataFrame:
    """``(row_id, term, count)`` for every unigram and bigram of each row."""
    return (
        tokens.select("row_id", F.explode(unigrams_and_bigrams("tokens")).alias("term"))
        .groupBy("row_id", "term")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def document_count(corpus: DataFrame) -> Column:
    """Number of corpus rows, empty and repeated ones included, as a scalar."""
    return corpus.agg(F.count(F.lit(1))).scalar()


def term_idf(counts: DataFrame, documents: Column) -> DataFrame:
    """``(term, df, idf)`` with the smoothed ``idf = ln((1+N)/(1+df)) + 1``."""
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return df.select(
        "term", "df", (F.log((F.lit(1) + documents) / (F.lit(1) + F.col("df"))) + F.lit(1)).alias("idf")
    )


def tfidf_vectors(counts: DataFrame, idf: DataFrame) -> DataFrame:
    """``(row_id, term, weight, df)``: count * idf scaled to unit length per row.

    The term's document frequency ``df`` tells joins on the term how many rows to expect.
    """
    # A merge join: Spark takes the vocabulary for smaller than it is, and would send all of it through the driver.
    raw = counts.join(idf.select("term", "df", "idf").hint("merge"), "term").select(
        "row_id", "term", (F.col("count") * F.col("idf")).alias("w"), "df"
    )
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("row_id")))
    return raw.select("row_id", "term", (F.col("w") / norm).alias("weight"), "df")


def corpus_postings(corpus: DataFrame, stop_words: Iterable[str] | None = None) -> DataFrame:
    """The full chain: corpus descriptions to unit-length TF-IDF postings."""
    counts = term_counts(description_tokens(corpus, stop_words))
    return tfidf_vectors(counts, term_idf(counts, document_count(corpus)))
