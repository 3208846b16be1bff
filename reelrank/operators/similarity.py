"""Title search, seed resolution and cosine neighbours over the postings table.

Cosine similarity is computed from the term weights of seeds and corpus, block by
block.  Only seeds are scored, never the corpus-by-corpus matrix,
unless a job asks for every pair explicitly.  Zero scores are left out and
supplied by filling up short lists with the lowest row ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.parsing import truncate_to_long
from reelrank.functions.scoring import weighted_rating
from reelrank.operators.ranking import top_k_per_group
from reelrank.operators.requests import distinct_requests
from reelrank.operators.title_index import TitleIndex, index_titles
from reelrank.operators.vector_blocks import block_scores, row_vectors
from reelrank.sources.sinks import materialize

# Patterns are Java regular expressions, matched case-insensitively with
# Unicode case folding and Unicode character classes.
REGEX_FLAGS = "(?iU)"

# Of a common term, or of the corpus, a task gets about so many rows at once.
TERM_BLOCK_ROWS = 20_000


def neighbour_order():
    return (F.col("score").desc(), F.col("row_id").asc())


def rerank_order():
    return (F.col("weighted_rating").desc_nulls_last(), F.col("row_id").asc())


def flagged_pattern(pattern: Column | str) -> Column:
    p = F.col(pattern) if isinstance(pattern, str) else pattern
    return F.concat(F.lit(REGEX_FLAGS), p)


def is_valid_pattern(pattern: Column | str) -> Column:
    """True when the pattern compiles, checked by the same JVM regex engine that matches."""
    compiled = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), flagged_pattern(pattern))
    p = F.col(pattern) if isinstance(pattern, str) else pattern
    return p.isNotNull() & compiled.isNotNull()


def classified_requests(requests: DataFrame) -> DataFrame:
    """Distinct title requests with their flagged regex and a validity flag."""
    return distinct_requests(requests).select(
        "request_id", "pattern",
        flagged_pattern("pattern").alias("regex"),
        is_valid_pattern("pattern").alias("valid"),
    )


def title_search_indexed(requests: DataFrame, index: TitleIndex) -> DataFrame:
    """The result of ``title_search``, from an index that may be stored and serve several calls."""
    reqs = classified_requests(requests).where("valid")
    return reqs.join(index.matches(reqs.select("pattern", "regex").distinct()), "regex").select("request_id", "row_id")


def title_search(requests: DataFrame, corpus: DataFrame) -> DataFrame:
    """``(request_id, row_id)`` for every valid request and title its pattern matches.

    Titles are indexed for this call, so that a pattern is tested only on those that have its rarest letters.
    """
    return title_search_indexed(requests, index_titles(corpus))


def resolve_seeds(requests: DataFrame, corpus: DataFrame, index: TitleIndex | None = None) -> DataFrame:
    """``(request_id, pattern, seed_row_id, seed_title)``: the first matching title per request.

    Without an ``index`` of the corpus titles one is made for this call.  The minimum is taken per distinct pattern (partial aggregation), so a
    pattern that matches every title costs one row per partition.
    """
    reqs = classified_requests(requests).where("valid")
    found = (index or index_titles(corpus)).matches(reqs.select("pattern", "regex").distinct())
    first = found.groupBy("regex").agg(F.min("row_id").alias("seed_row_id"))
    titles = corpus.select(F.col("row_id").alias("seed_row_id"), F.col("title").alias("seed_title"))
    return reqs.join(first, "regex").join(titles, "seed_row_id").select(
        "request_id", "pattern", "seed_row_id", "seed_title"
    )


def unmatched_requests(requests: DataFrame, seeds: DataFrame) -> DataFrame:
    """Requests without a seed, with the reason: null, invalid or no_match."""
    reqs = classified_requests(requests)
    missing = reqs.join(seeds.select("request_id"), "request_id", "left_anti")
    reason = (
        F.when(F.col("pattern").isNull(), F.lit("null"))
        .when(~F.col("valid"), F.lit("invalid"))
        .otherwise(F.lit("no_match"))
    )
    return missing.select("request_id", "pattern", reason.alias("reason"))


def title_lookup(requests: DataFrame, corpus: DataFrame) -> DataFrame:
    """``(request_id, row_id)`` where the title equals the request text exactly."""
    reqs = distinct_requests(requests).select("request_id", "pattern")
    return reqs.join(corpus.select("row_id", "title"), F.col("pattern") == F.col("title")).select(
        "request_id", "row_id"
    )


def meet_on_term(left: DataFrame, postings: DataFrame) -> DataFrame:
    """Joins ``left`` (with ``term`` and ``df``) to the postings of the same term.

    The rows of a common term are dealt into blocks of about ``TERM_BLOCK_ROWS`` by a hash of the row id, and
    ``left`` is copied to each, so no task gets all rows of a term that most descriptions hold.
    """
    blocks = F.ceil(F.col("df") / TERM_BLOCK_ROWS)
    placed = postings.select("row_id", "term", "weight", F.pmod(F.xxhash64("row_id"), blocks).alias("_block"))
    copied = left.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).drop("df")
    return copied.join(placed, ["term", "_block"])


def seed_scores(seed_ids: DataFrame, postings: DataFrame, best: int | None = None) -> DataFrame:
    """``(seed_row_id, row_id, score)`` for every row sharing a term with a seed.

    ``seed_ids`` holds distinct ``seed_row_id`` values.  The seed itself is
    included when it has terms.  With ``best`` only scores that may be among a seed's so many greatest are given.
    """
    vectors = materialize(row_vectors(postings))
    seeds = vectors.join(seed_ids.select(F.col("seed_row_id").alias("row_id")), "row_id", "left_semi")
    return block_scores(seeds, vectors, TERM_BLOCK_ROWS, best)


def all_pair_scores(postings: DataFrame, best: int | None = None) -> DataFrame:
    """``(row_a, row_b, score)`` for every ordered pair of rows sharing a term, and every row with itself.

    With ``best`` only scores that may be among the so many greatest of ``row_a`` are given.
    """
    vectors = materialize(row_vectors(postings))
    scores = block_scores(vectors, vectors, TERM_BLOCK_ROWS, best, mirrored=best is None)
    return scores.select(F.col("seed_row_id").alias("row_a"), F.col("row_id").alias("row_b"), "score")


def nearest_neighbours(
    seed_ids: DataFrame,
    scores: DataFrame,
    corpus: DataFrame,
    k: int = 30,
    exclude: str = "first",
) -> DataFrame:
    """``(seed_row_id, neighbour_rank, row_id, score)``: the k nearest rows per seed.

    Rows are ordered by cosine rounded to 9 places (zeros included), ties by
    row id.  ``exclude='first'`` drops position 1, whichever row it is;
    ``exclude='seed'`` drops the seed row itself.

    Only a seed's best positive scores are kept.  Where they don't fill its list, the lowest row ids
    (at most k + 2, a scalar subquery) follow at score 0.
    """
    if exclude not in ("first", "seed"):
        raise ValueError("exclude must be 'first' or 'seed'")
    rounded = scores.select("seed_row_id", "row_id", F.round("score", 9).alias("score")).where("score > 0")
    if exclude == "seed":
        rounded = rounded.where(F.col("row_id") != F.col("seed_row_id"))
    first, last = (2, k + 1) if exclude == "first" else (1, k)
    best = top_k_per_group(rounded, ["seed_row_id"], neighbour_order(), last, "_pos")
    # Lists sort by their fields in turn, so the greatest score comes first.
    best = best.groupBy("seed_row_id").agg(F.collect_list(F.struct((-F.col("score")).alias("negative"), "row_id")).alias("best"))
    lowest = corpus.select("row_id").orderBy("row_id").limit(last + 1).agg(F.collect_list("row_id")).scalar()
    known = F.coalesce("best", F.array().cast("array<struct<negative: double, row_id: bigint>>"))
    free = F.array_except("lowest", known["row_id"])
    if exclude == "seed":
        free = F.array_remove(free, F.col("seed_row_id"))
    padded = F.concat(known, F.transform(free, lambda i: F.struct(F.lit(0.0).alias("negative"), i.alias("row_id"))))
    kept = F.slice(F.array_sort(F.when(F.size(known) < last, padded).otherwise(known)), first, k)
    lists = seed_ids.select("seed_row_id").join(best, "seed_row_id", "left").withColumn("lowest", lowest)
    listed = lists.select("seed_row_id", F.posexplode(kept))
    return listed.select(
        "seed_row_id", (F.col("pos") + 1).alias("neighbour_rank"), F.col("col.row_id").alias("row_id"),
        (0 - F.col("col.negative")).alias("score"),
    )


def with_attributes(neighbours: DataFrame, corpus: DataFrame) -> DataFrame:
    attrs = corpus.select("row_id", "title", "vote_count", "vote_average", "year")
    return neighbours.join(attrs, "row_id")


def local_priors(quantile: float = 0.6) -> tuple[Column, Column]:
    """Aggregates over a seed's neighbours: 60th percentile of votes, mean of truncated ratings."""
    return F.percentile("vote_count", quantile), F.avg(truncate_to_long("vote_average"))


def neighbour_priors(neighbours: DataFrame) -> DataFrame:
    """``m_local`` and ``c_local``, the local priors of each seed."""
    votes, ratings = local_priors()
    return neighbours.groupBy("seed_row_id").agg(votes.alias("m_local"), ratings.alias("c_local"))


def rerank(
    neighbours: DataFrame,
    m: Column,
    c: Column,
    k: int = 10,
    priors: str = "global",
) -> DataFrame:
    """The k best neighbours per seed by weighted rating of truncated ratings.

    Neighbours need ``vote_count >= m_local`` and a rating.  With
    ``priors='global'`` the score uses the catalog's m and C; with
    ``priors='local'`` it uses the seed's own m_local and c_local.
    """
    if priors not in ("global", "local"):
        raise ValueError("priors must be 'global' or 'local'")
    own = Window.partitionBy("seed_row_id")
    votes, ratings = local_priors()
    kept = neighbours.withColumns({"m_local": votes.over(own), "c_local": ratings.over(own)}).where(
        (F.col("vote_count") >= F.col("m_local")) & F.col("vote_average").isNotNull()
    )
    t = truncate_to_long("vote_average")
    v = F.col("vote_count")
    if priors == "global":
        score = weighted_rating(v, t, m, c)
    else:
        score = weighted_rating(v, t, F.col("m_local"), F.col("c_local"))
    scored = kept.select(
        "seed_row_id", "row_id", "title", "vote_count", t.alias("vote_average"), "year",
        score.alias("weighted_rating"),
    )
    return top_k_per_group(scored, ["seed_row_id"], rerank_order(), k)


def approximate_neighbours(
    seed_ids: DataFrame, postings: DataFrame, k: int = 30, mass: float = 0.95, candidates: int = 60
) -> DataFrame:
    """``(seed_row_id, row_id, score)``: up to k positive neighbours per seed, found approximately.

    A seed first meets other rows only on its heaviest terms, those that make up the part ``mass`` of its
    squared length.  By Cauchy's inequality what is left out can add ``sqrt(1 - mass)`` to a cosine at
    most, and common terms, whose postings are longest, weigh least.  The best ``candidates`` by these
    partial sums then get their exact cosine.
    """
    seed_postings = postings.join(
        seed_ids.select(F.col("seed_row_id").alias("row_id")), "row_id", "left_semi"
    ).select(F.col("row_id").alias("seed_row_id"), "term", F.col("weight").alias("ws"), "df")
    heavier = Window.partitionBy("seed_row_id").orderBy(F.col("ws").desc(), "term").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.col("ws") * F.col("ws")).over(heavier), F.lit(0.0))
    partial = (
        meet_on_term(seed_postings.withColumn("_before", before).where(F.col("_before") < mass).drop("_before"), postings)
        .where(F.col("row_id") != F.col("seed_row_id"))
        .groupBy("seed_row_id", "row_id").agg(F.sum(F.col("ws") * F.col("weight")).alias("score"))
    )
    best = top_k_per_group(partial, ["seed_row_id"], neighbour_order(), candidates, "_r").select("seed_row_id", "row_id")
    exact = (
        best.join(postings.select("row_id", "term", "weight"), "row_id")
        .join(seed_postings, ["seed_row_id", "term"])
        .groupBy("seed_row_id", "row_id")
        .agg(F.sum(F.col("ws") * F.col("weight")).alias("score"))
    )
    return top_k_per_group(exact, ["seed_row_id"], neighbour_order(), k, "_r").select(
        "seed_row_id", "row_id", "score"
    )
