"""Toxicity filter by weak supervision.

Many weak voters look at a document: words and word beginnings that marked
toxic documents hold.  A generative model estimates how reliable each voter is
and which voters repeat each other, and turns their votes into a probability
for each document.  A linear classifier learns these probabilities and scores
the whole corpus.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.common import labelled_sample, release_memory, remainder
from reelrank.sources.sinks import materialize
from reelrank.sources.tables import read_table

WORD = re.compile(r"\w+")
STEM_LENGTHS = (4, 5, 6)
HELD_OUT_FOLDS = 5

MAX_LABELLED = 20_000
#: Toxic documents that a term is in at least before it may mark them.
LEAST_TOXIC = 3
TEXTS_AT_A_TIME = 200


def _distinct_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text's distinct words, and a hash that near copies of a text usually share.

    Word lists take many times the memory of their texts, so only some texts are cut up at a time.
    """
    for part in _parts(batches):
        found = [WORD.findall((t or "").lower()) for t in part["text"]]
        yield pd.DataFrame({
            "label": part["label"],
            "likeness": [min((zlib.crc32(" ".join(s).encode()) for s in zip(w, w[1:], w[2:])), default=0) if len(w) > 2
                         else zlib.crc32(" ".join(w).encode()) for w in found],
            "words": [list(set(w)) for w in found],
        })
    release_memory()


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_A_TIME):
            yield batch.iloc[start : start + TEXTS_AT_A_TIME]


def _terms(word: Column) -> Column:
    """The word itself and its beginnings, which end in ``*``."""
    stems = [F.when(F.length(word) >= n, F.concat(F.substring(word, 1, n), F.lit("*"))) for n in STEM_LENGTHS]
    return F.array_compact(F.array(word, *stems))


def _voters(words: DataFrame, toxic: int, clean: int) -> list[str]:
    """All terms that mark toxic documents more often than chance allows.

    Chance is judged by how many terms there are of about the same frequency: were they all
    spread evenly, less than one in two of them in total would look as one-sided as this one.
    At least nine in ten of a voter's documents are toxic.
    """
    terms = words.select("label", F.explode(F.array_distinct(F.flatten(F.transform("words", _terms)))).alias("term"))
    counts = materialize(
        terms.groupBy("term").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean"))
        .where(F.col("toxic") >= LEAST_TOXIC).withColumn("total", F.col("toxic") + F.col("clean"))
    )
    sizes = counts.groupBy("total").count().toPandas().sort_values("total")
    if sizes.empty:
        return []
    totals, up_to = sizes["total"].to_numpy(), np.r_[0, np.cumsum(sizes["count"].to_numpy())]
    sizes["alike"] = up_to[np.searchsorted(totals, 2 * totals, "right")] - up_to[:-1]
    alike = words.sparkSession.createDataFrame(sizes[["total", "alike"]])
    base = float(np.log(max(toxic, 1) / max(toxic + clean, 1)))
    by_chance = F.log("alike") + F.col("toxic") * base + F.col("clean") * float(np.log(2))
    good = counts.join(F.broadcast(alike), "total").where((by_chance < float(np.log(0.5))) & (F.col("toxic") >= 9 * F.col("clean")))
    return [r["term"] for r in good.select("toxic", "term").orderBy(F.desc("toxic"), "term").collect()]


class VoteFinder:
    """Finds which voters, whole words or beginnings marked ``*``, speak up in a text."""

    def __init__(self, voters: list[str]):
        self.words = {v: i for i, v in enumerate(voters) if not v.endswith("*")}
        self.stems = {v[:-1]: i for i, v in enumerate(voters) if v.endswith("*")}
        self.openings = {v.rstrip("*")[:4] for v in voters}

    def of_words(self, words) -> set[int]:
        votes: set[int] = set()
        for word in words:
            if word[:4] in self.openings:
                votes.update(i for i in (self.words.get(word), *(self.stems.get(word[:n]) for n in STEM_LENGTHS if len(word) >= n)) if i is not None)
        return votes

    def of_text(self, text: str | None) -> set[int]:
        return self.of_words(set(WORD.findall((text or "").lower())))


class Votes:
    """Which voters spoke up on which documents: a matrix of zeros and ones that stores the ones alone."""

    def __init__(self, documents: np.ndarray, voters: np.ndarray, shape: tuple[int, int]):
        order = np.lexsort((voters, documents))
        self.documents, self.voters, self.shape = documents[order], voters[order], shape
        self.starts = np.searchsorted(self.documents, np.arange(shape[0] + 1))
        self.by_voter = np.argsort(self.voters, kind="stable")
        self.voter_starts = np.searchsorted(self.voters[self.by_voter], np.arange(shape[1] + 1))

    def by_document(self, of_voters: np.ndarray) -> np.ndarray:
        """Each document's sum of a number for every voter that spoke up."""
        return np.bincount(self.documents, of_voters[self.voters], self.shape[0])

    def by_voters(self, of_documents: np.ndarray) -> np.ndarray:
        """Each voter's sum of a number for every document that it spoke up on."""
        return np.bincount(self.voters, of_documents[self.documents], self.shape[1])

    def together(self, voter: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and voters of all votes on the documents that ``voter`` spoke up on."""
        own = self.documents[self.by_voter[self.voter_starts[voter] : self.voter_starts[voter + 1]]]
        lengths = self.starts[own + 1] - self.starts[own]
        places = np.arange(lengths.sum()) + np.repeat(self.starts[own] - np.cumsum(lengths) + lengths, lengths)
        return self.documents[places], self.voters[places]

    def joined_by(self, parent: np.ndarray) -> np.ndarray:
        """For each vote, whether the voter's parent spoke up on the document too."""
        keys = self.documents * self.shape[1] + self.voters
        wanted = self.documents * self.shape[1] + parent[self.voters]
        found = keys[np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))] == wanted
        return found & (parent[self.voters] >= 0)


def _dependency_tree(votes: Votes, toxic: np.ndarray) -> np.ndarray:
    """Each voter's parent, or -1: the tree that holds the strongest correlations left within the classes."""
    n = votes.shape[1]
    classes = [(weight, weight.sum() + 1.0, votes.by_voters(weight)) for weight in (toxic, 1 - toxic)]

    def strength(voter: int) -> np.ndarray:
        documents, voters = votes.together(voter)
        found = np.zeros(n)
        for weight, total, single in classes:
            both = np.bincount(voters, weight[documents], n)
            own = single[voter]
            for joint, left, right in (
                (both, own, single), (own - both, own, total - single),
                (single - both, total - own, single), (total - own - single + both, total - own, total - single),
            ):
                joint = np.maximum(joint, 0) + 1e-6
                found += joint * np.log(joint * total / ((left + 1e-6) * (right + 1e-6)))
        return found

    parent, best = np.full(n, -1), np.full(n, 0.0)
    outside = np.ones(n, bool)
    now = 0
    for _ in range(n):
        outside[now] = False
        near = strength(now)
        better = outside & (near > best)
        parent[better], best[better] = now, near[better]
        if outside.any():
            now = int(np.argmax(np.where(outside, best, -np.inf)))
    return parent


def posterior_labels(votes: np.ndarray | Votes, marked: np.ndarray, steps: int = 10) -> np.ndarray:
    """Probability that each document is toxic, under a generative model of its votes.

    Every voter depends on the hidden label and on the voter it repeats most,
    so that ten voters with one opinion don't count ten times.  The marks of
    human labellers are one more voter, whose accuracy is estimated like the
    others'.  Expectation and maximisation take turns.
    """
    if not isinstance(votes, Votes):
        votes = Votes(*np.nonzero(votes), votes.shape)
    toxic = np.where(marked == 1, 0.95, 0.05)
    for _ in range(steps):
        parent = _dependency_tree(votes, toxic)
        has_parent = parent >= 0
        joined = votes.joined_by(parent)
        prior = np.clip(toxic.mean(), 1e-4, 1 - 1e-4)
        odds = np.full(len(marked), np.log(prior / (1 - prior)))
        for weight, sign in ((toxic, 1), (1 - toxic, -1)):
            total, single = weight.sum(), votes.by_voters(weight)
            both = np.bincount(votes.voters, weight[votes.documents] * joined, votes.shape[1])
            parents = np.where(has_parent, single[parent], 0.0)
            alone = (single - both + 0.1) / (total - parents + 1.0)
            after = (both + 0.1) / (parents + 1.0)
            # All voters are silent at first; then come those that spoke up, and those whose parents did.
            silent = np.log(1 - after) - np.log(1 - alone)
            of_parents = np.bincount(parent[has_parent], silent[has_parent], votes.shape[1])
            spoke = np.where(joined, (np.log(after) - np.log(1 - after))[votes.voters], (np.log(alone) - np.log(1 - alone))[votes.voters])
            says = (weight[marked == 1].sum() + 0.1) / (total + 1.0)
            odds += sign * (
                np.log(1 - alone).sum() + votes.by_document(of_parents) + np.bincount(votes.documents, spoke, len(marked))
                + np.where(marked == 1, np.log(says), np.log(1 - says))
            )
        toxic = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return toxic


def _solve(times: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solves a symmetric positive system by conjugate gradients; ``times`` multiplies by its matrix."""
    found, rest = np.zeros_like(right), right.copy()
    scaled = rest / diagonal
    way, size = scaled, rest @ scaled
    enough = 1e-16 * size
    for _ in range(10 * len(right)):
        if size <= enough:
            break
        turned = times(way)
        step = size / (way @ turned)
        found, rest = found + step * way, rest - step * turned
        scaled = rest / diagonal
        size, before = rest @ scaled, size
        way = scaled + size / before * way
    return found


def fit_linear(votes: Votes, target: np.ndarray, penalty: float = 0.3, steps: int = 25) -> tuple[float, np.ndarray]:
    """Bias and weights of a logistic regression on probabilities, by Newton's method."""
    weights = np.zeros(votes.shape[1] + 1)
    ridge = np.r_[1e-6, np.full(votes.shape[1], penalty)]
    forward = lambda w: w[0] + votes.by_document(w[1:])
    back = lambda d: np.r_[d.sum(), votes.by_voters(d)]
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(forward(weights), -30, 30)))
        curve = np.maximum(p * (1 - p), 1e-6)
        step = _solve(lambda w: back(curve * forward(w)) + ridge * w, back(curve) + ridge, back(p - target) + ridge * weights)
        weights -= step * min(1.0, 3.0 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-9:
            break
    return float(weights[0]), weights[1:]


class ToxicityModel:
    """A linear model over the voters; small, so that tasks get it with their code."""

    def __init__(self, voters: list[str], bias: float, weights: np.ndarray):
        self.finder, self.bias, self.weights = VoteFinder(voters), bias, np.asarray(weights, float)

    def score_text(self, text: str | None) -> float:
        votes = sorted(self.finder.of_text(text))
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[votes].sum(), -30, 30))))

    def score(self, text: Column) -> Column:
        """Probability that each whole text is toxic; null and empty texts get the score of no votes."""

        @F.pandas_udf("double")
        def of_texts(texts: pd.Series) -> pd.Series:
            return pd.Series([self.score_text(t) for t in texts], dtype="float64")

        return of_texts(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fits voters, label model and classifier on about ``max_labelled`` rows of ``labels`` (``doc_id``, ``toxic``).

    Near copies count once, so that a passage copied many times doesn't turn its words
    into voters.  Without usable labels, or without toxic ones, every text scores near zero.
    """
    sample = labelled_sample(docs, labels, "toxic", max_labelled)
    words = materialize(
        sample.mapInPandas(_distinct_words, "label int, likeness long, words array<string>")
        .dropDuplicates(["label", "likeness"])
    )
    sizes = {r["label"]: r["n"] for r in words.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    voters = _voters(words, toxic, clean)
    if not voters:
        return ToxicityModel([], -5.0, np.zeros(0))
    finder = VoteFinder(voters)

    def votes_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _parts(batches):
            yield pd.DataFrame({"label": part["label"], "votes": [sorted(finder.of_words(w)) for w in part["words"]]})
        release_memory()

    cast = words.select("label", "words").mapInPandas(votes_of, "label int, votes array<int>").toPandas()
    spoken = [np.asarray(said, np.int64) for said in cast["votes"]]
    votes = Votes(np.repeat(np.arange(len(cast)), [len(said) for said in spoken]), np.concatenate(spoken), (len(cast), len(voters)))
    target = posterior_labels(votes, cast["label"].to_numpy())
    return ToxicityModel(voters, *fit_linear(votes, target))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    Labels of held-out ids, one fold in five, take no part in fitting, so that
    results on these rows tell how well the filter does on new text.
    """
    fold = remainder("doc_id", HELD_OUT_FOLDS)
    model = fit_toxicity(docs, labels.where(fold != 0))
    return docs.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from the marked ones in ``labels``."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the filter doesn't reject, with all their columns."""
    model = fit_toxicity(docs, labels.where(remainder("doc_id", HELD_OUT_FOLDS) != 0))
    return docs.where(model.score(F.col("text")) < 0.5)
