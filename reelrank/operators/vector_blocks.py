"""Inner products of sparse row vectors, block by block.

Joining the postings of a term gives one row for every product, which is far more than
there are pairs, let alone neighbours.  Here the vectors themselves are dealt into blocks, and each
task gets two blocks and multiplies them.  So only copies of the vectors are shuffled, and of the scores only those that are
asked for leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.sources.sinks import materialize

#: Scores that a task holds at once.
SCORES = 2_000_000
#: Into so many blocks each side is dealt at least, if these get some hundred rows.
LEAST_BLOCKS, LEAST_ROWS = 8, 500
#: Terms that so large a part of all pairs share are multiplied as a dense matrix, up to a number that bounds its size.
DENSE_SHARE, DENSE_TERMS = 0.005, 400
#: Scores are compared after rounding to so many places.
PLACES = 9


def row_vectors(postings: DataFrame) -> DataFrame:
    """``(row_id, terms, weights, own)``: one row per vector, with numbers for its terms and its squared length.

    Terms of a single row add to ``own`` only.
    """
    numbers = materialize(postings.where("df >= 2").select("term").distinct().withColumn("number", F.monotonically_increasing_id()))
    entry = F.when(F.col("number").isNotNull(), F.struct("number", "weight"))
    vectors = postings.select("row_id", "term", "weight").join(numbers, "term", "left").groupBy("row_id").agg(
        F.collect_list(entry).alias("entries"), F.sum(F.col("weight") * F.col("weight")).alias("own")
    )
    return vectors.select("row_id", F.col("entries.number").alias("terms"), F.col("entries.weight").alias("weights"), "own")


class _Vectors:
    """One side of a task, ordered by row id."""

    def __init__(self, table: pa.Table):
        table = table.take(pc.sort_indices(table["row_id"])).combine_chunks()
        self.ids, self.own = table["row_id"].to_numpy(), table["own"].to_numpy()
        self.row = np.repeat(np.arange(len(self.ids)), pc.list_value_length(table["terms"]).to_numpy())
        self.term, self.weight = (pc.list_flatten(table[c]).to_numpy() for c in ("terms", "weights"))

    def keep(self, terms: np.ndarray) -> None:
        """Leaves out all terms but these, and numbers them by their place among these."""
        at = np.searchsorted(terms, self.term)
        known = at < len(terms)
        known[known] = terms[at[known]] == self.term[known]
        self.row, self.term, self.weight = self.row[known], at[known], self.weight[known]


def _products(seeds: _Vectors, rows: _Vectors, scores_at_once: int) -> Iterator[tuple[int, np.ndarray]]:
    """The scores of some seeds at a time with all rows, each time with the number of the first seed."""
    terms = np.intersect1d(seeds.term, rows.term)
    seeds.keep(terms)
    rows.keep(terms)
    width, held = len(rows.ids), np.bincount(rows.term, minlength=len(terms))
    shared = np.bincount(seeds.term, minlength=len(terms)) * held
    common = np.argsort(-shared, kind="stable")[:DENSE_TERMS]
    common = common[shared[common] > DENSE_SHARE * len(seeds.ids) * width]
    column = np.full(len(terms), -1)
    column[common] = np.arange(len(common))

    dense = np.zeros((len(common), width))
    in_dense = column[rows.term] >= 0
    dense[column[rows.term[in_dense]], rows.row[in_dense]] = rows.weight[in_dense]
    by_term = np.flatnonzero(~in_dense)
    by_term = by_term[np.argsort(rows.term[by_term], kind="stable")]
    row, weight = rows.row[by_term], rows.weight[by_term]
    held[common] = 0
    start = np.cumsum(held) - held

    step = max(1, scores_at_once // width)
    for first in range(0, len(seeds.ids), step):
        height = min(step, len(seeds.ids) - first)
        some = slice(*np.searchsorted(seeds.row, (first, first + height)))
        seed, term, factor = seeds.row[some] - first, seeds.term[some], seeds.weight[some]
        left = np.zeros((height, len(common)))
        in_dense = column[term] >= 0
        left[seed[in_dense], column[term[in_dense]]] = factor[in_dense]
        scores = left @ dense
        seed, term, factor = seed[~in_dense], term[~in_dense], factor[~in_dense]
        up_to = np.cumsum(held[term])
        begin = 0
        while begin < len(term):
            done = up_to[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(up_to, done + scores_at_once, "right")))
            times = held[term[begin:end]]
            met = np.arange(times.sum()) + np.repeat(start[term[begin:end]] - (up_to[begin:end] - times - done), times)
            pair = np.repeat(seed[begin:end] * width, times) + row[met]
            scores += np.bincount(pair, np.repeat(factor[begin:end], times) * weight[met], minlength=scores.size).reshape(scores.shape)
            begin = end
        ids = seeds.ids[first : first + height]
        at = np.minimum(np.searchsorted(rows.ids, ids), width - 1)
        same = np.flatnonzero(rows.ids[at] == ids)
        scores[same, at[same]] = seeds.own[first + same]
        yield first, scores


def _best(scores: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the greatest positive scores of each line; of equal ones the first count."""
    least = 0.0
    if scores.shape[1] > best:
        least = np.partition(scores, -best, axis=1)[:, -best, None] - 2 * 10.0**-PLACES
    seed, row = np.nonzero((scores >= least) & (scores > 0))
    order = np.lexsort((row, -np.round(scores[seed, row], PLACES), seed))
    seed, row = seed[order], row[order]
    kept = np.arange(len(seed)) - np.searchsorted(seed, seed) < best
    return seed[kept], row[kept]


def block_scores(seeds: DataFrame, vectors: DataFrame, block_rows: int, best: int | None = None, mirrored: bool = False, cosine_from: float | None = None) -> DataFrame:
    """``(seed_row_id, row_id, score)``: the positive inner products of ``seeds`` with ``vectors``, both from ``row_vectors``.

    With ``cosine_from``, inner products below it are left out and the others divided by the lengths of both vectors.

    With ``best`` it holds at least each seed's so many greatest scores, rounded to 9 places, ties by row id; what else
    it holds is smaller.  ``mirrored`` is for seeds that are all vectors: each pair is scored once and given in both directions.
    """
    size = lambda df: -(-(n := df.count()) // max(1, min(block_rows, max(LEAST_ROWS, -(-n // LEAST_BLOCKS))))) or 1
    parts, blocks = size(seeds), size(vectors)
    tiles = vectors.sparkSession.range(parts * blocks).select(F.col("id").alias("_tile"), F.pmod("id", F.lit(blocks)).alias("_block"))
    dealt = lambda number: F.pmod(F.xxhash64("row_id"), F.lit(number).cast("long"))
    left = seeds.withColumn("_tile", F.explode(F.sequence(dealt(parts) * blocks, dealt(parts) * blocks + (blocks - 1)))).withColumn("_seed", F.lit(True))
    right = vectors.withColumn("_block", dealt(blocks)).join(F.broadcast(tiles), "_block").drop("_block").withColumn("_seed", F.lit(False))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        one, other = _Vectors(table.filter(table["_seed"])), _Vectors(table.filter(pc.invert(table["_seed"])))
        del table
        if not len(one.ids) or not len(other.ids):
            return
        for first, scores in _products(one, other, SCORES if best else SCORES // 4):
            if cosine_from is not None:
                scores[scores < cosine_from] = 0
                scores /= np.sqrt(one.own[first : first + len(scores), None] * other.own)
            if mirrored:
                scores[one.ids[first : first + len(scores), None] > other.ids] = 0
            seed, row = _best(scores, best) if best else np.nonzero(scores)
            a, b, score = one.ids[first + seed], other.ids[row], scores[seed, row]
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(score)], ["seed_row_id", "row_id", "score"])
            if mirrored:
                two = a != b
                yield pa.RecordBatch.from_arrays([pa.array(b[two]), pa.array(a[two]), pa.array(score[two])], ["seed_row_id", "row_id", "score"])

    # Twice as many partitions as tiles, so that few get several; beyond some hundred it evens out.
    dealt_tiles = left.unionByName(right).repartition(min(2 * parts * blocks, 400), "_tile")
    return dealt_tiles.groupBy("_tile").applyInArrow(multiply, "seed_row_id long, row_id long, score double")
