"""Quality classifier: a generalised additive model with pairwise interactions.

Each text becomes a few numbers about its shape: how long its words are, how
much of it is capitals, symbols or repeats.  Boosted shallow trees, one number
or pair of numbers at a time in turn, leave a lookup table for each, and a
score is the sum of one entry from every table.
"""

from __future__ import annotations

import itertools
import operator
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.common import labelled_sample, remainder
from reelrank.sources.tables import read_table

HELD_OUT_FOLDS = 4
HELD_OUT_FOLD = 2
ACCEPT = 0.7

MAX_LABELLED = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 10
#: Words of a stretch within which repeats count as near.
NEARBY = 100

FEATURES = (
    "log_bytes", "log_words", "word_length", "capitals", "digits", "stops", "shouts", "symbols", "bars",
    "line_words", "repeated_next", "distinct_nearby", "bare_marks", "repeated_lines",
)
LETTERS = re.compile(rb"[0-9A-Za-z\x80-\xff]")
CAPITALS, DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
STOPS, SHOUTS, BARS = b".,;:", b"!?", b"|"
SYMBOLS = b"#$%&*+/<=>@\\^_`{}~[]"


def shape(text: bytes | None) -> list[float]:
    """The numbers of ``FEATURES`` for one UTF-8 text; null counts as empty."""
    text = text or b""
    size = len(text)
    words = text.split()
    lines = text.count(b"\n") + 1
    count = max(len(words), 1)
    share = lambda chars: (size - len(text.translate(None, chars))) / max(size, 1)
    kinds = set(words)
    return [
        np.log1p(size), np.log1p(len(words)), size / count, share(CAPITALS), share(DIGITS), share(STOPS), share(SHOUTS),
        share(SYMBOLS), share(BARS), np.log1p(count / lines),
        sum(map(operator.eq, words, itertools.islice(words, 1, None))) / count,
        sum(len(set(words[i : i + NEARBY])) for i in range(0, len(words), NEARBY)) / count,
        sum(1 for w in kinds if len(w) < 4 and not LETTERS.search(w)) / max(len(kinds), 1),
        1 - len(set(text.split(b"\n"))) / lines,
    ]


def shapes(text: Column) -> Column:
    """Array of ``FEATURES`` of each whole text."""

    @F.pandas_udf("array<double>")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([shape(t) for t in texts], dtype=object)

    return of_texts(text.cast("binary"))


def _best_split(slope: np.ndarray, weight: np.ndarray, least: float) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins; place 0 if none helps."""
    left_s, left_w = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    right_s, right_w = slope.sum() - left_s, weight.sum() - left_w
    gain = left_s**2 / (left_w + 1) + right_s**2 / (right_w + 1) - slope.sum() ** 2 / (weight.sum() + 1)
    gain = np.where((left_w >= least) & (right_w >= least), gain, 0.0)
    at = int(np.argmax(gain)) if len(gain) else 0
    return (float(gain[at]), at + 1) if len(gain) and gain[at] > 1e-9 else (0.0, 0)


def _shallow_tree(slope: np.ndarray, weight: np.ndarray, leaves: int = 3, least: float = 0.5) -> np.ndarray:
    """A tree of a few leaves over one feature's bins, as a step for each bin."""
    parts = [(0, len(slope))]
    while len(parts) < leaves:
        gain, at, part = max(
            ((*_best_split(slope[a:b], weight[a:b], least), (a, b)) for a, b in parts), key=lambda x: x[0]
        )
        if not at:
            break
        parts.remove(part)
        parts += [(part[0], part[0] + at), (part[0] + at, part[1])]
    step = np.zeros(len(slope))
    for a, b in parts:
        step[a:b] = -slope[a:b].sum() / (weight[a:b].sum() + 1)
    return step


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree over a grid of two features: one cut of the first, then one of the second on each side."""
    gain, at = _best_split(slope.sum(1), weight.sum(1), 0.5)
    step = np.zeros_like(slope)
    for rows in (slice(0, at), slice(at, None)) if at else (slice(None),):
        s, w = slope[rows].sum(0), weight[rows].sum(0)
        more, cut = _best_split(s, w, 0.5)
        gain += more
        for cols in (slice(0, cut), slice(cut, None)) if cut else (slice(None),):
            step[rows, cols] = -s[cols].sum() / (w[cols].sum() + 1)
    return gain, step


class QualityModel:
    """Lookup tables over binned features, and over pairs of them."""

    def __init__(self, cuts: list[np.ndarray], bias: float):
        self.cuts, self.bias = cuts, bias
        self.tables = [np.zeros(len(c) + 1) for c in cuts]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(c, features[:, i], side="right") for i, c in enumerate(self.cuts)])

    def coarse(self, bins: np.ndarray, feature: int) -> np.ndarray:
        return bins[:, feature] * PAIR_BINS // (len(self.cuts[feature]) + 1)

    def margin(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.bias)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for (i, j), table in self.pairs.items():
            total += table[self.coarse(bins, i), self.coarse(bins, j)]
        return total

    def predict(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(self.bins(features)), -30, 30)))

    def score(self, text: Column) -> Column:
        """Probability that each whole text is of good quality."""

        @F.pandas_udf("double")
        def of_texts(texts: pd.Series) -> pd.Series:
            found = np.array([shape(t) for t in texts], float).reshape(-1, len(FEATURES))
            return pd.Series(self.predict(found), dtype="float64")

        return of_texts(text.cast("binary"))


def fit_tables(features: np.ndarray, good: np.ndarray, rounds: int = 120, pair_rounds: int = 40, rate: float = 0.2) -> QualityModel:
    """Boosts the features in turn, then the pairs that explain most of what is left."""
    cuts = [np.unique(np.quantile(features[:, i], np.linspace(0, 1, BINS + 1)[1:-1])) for i in range(features.shape[1])]
    rate_good = np.clip(good.mean(), 1e-3, 1 - 1e-3)
    model = QualityModel(cuts, float(np.log(rate_good / (1 - rate_good))))
    bins = model.bins(features)
    total = model.margin(bins)

    def pull() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        return p - good, p * (1 - p)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            slope, weight = pull()
            step = rate * _shallow_tree(
                np.bincount(bins[:, i], slope, len(table)), np.bincount(bins[:, i], weight, len(table))
            )
            table += step
            total += step[bins[:, i]]

    def grid(pair: tuple[int, int], values: np.ndarray) -> np.ndarray:
        cell = model.coarse(bins, pair[0]) * PAIR_BINS + model.coarse(bins, pair[1])
        return np.bincount(cell, values, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS)

    slope, weight = pull()
    gains = {p: _pair_tree(grid(p, slope), grid(p, weight))[0] for p in itertools.combinations(range(len(cuts)), 2)}
    chosen = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    model.pairs = {p: np.zeros((PAIR_BINS, PAIR_BINS)) for p in chosen}
    for _ in range(pair_rounds):
        for pair, table in model.pairs.items():
            slope, weight = pull()
            step = rate * _pair_tree(grid(pair, slope), grid(pair, weight))[1]
            table += step
            total += step[model.coarse(bins, pair[0]), model.coarse(bins, pair[1])]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fits the tables on about ``max_labelled`` rows of ``labels`` (``doc_id``, ``quality``).

    Only numbers about the sample's texts reach the driver.  Without usable labels every text scores near one.
    """
    sample = labelled_sample(docs, labels, "quality", max_labelled)
    rows = sample.select("label", shapes(F.col("text")).alias("shape")).toPandas()
    if rows.empty:
        return QualityModel([np.zeros(0)] * len(FEATURES), 5.0)
    return fit_tables(np.array(rows["shape"].tolist(), float), rows["label"].to_numpy(float))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    Labels of held-out ids, one fold in four, take no part in fitting.
    """
    fold = remainder("doc_id", HELD_OUT_FOLDS)
    model = fit_quality(docs, labels.where(fold != HELD_OUT_FOLD))
    return docs.select(
        "doc_id", F.coalesce(fold == HELD_OUT_FOLD, F.lit(False)).alias("held_out"), model.score(F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all ``documents``, learned from the marked ones in ``labels``."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def drop_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with all their columns."""
    model = fit_quality(docs, labels.where(remainder("doc_id", HELD_OUT_FOLDS) != HELD_OUT_FOLD))
    return docs.where(model.score(F.col("text")) >= ACCEPT)
