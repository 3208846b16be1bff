"""Approximate nearest neighbours of embeddings by multiprobe hashing.

Every table hashes a vector by a few random projections, cut into cells of one
width (p-stable hashing).  A query visits its own cell and the cells around it
that its neighbours most likely fell into.  The candidates that a visit meets
are scored exactly, and the best of all visits are the result.  Vectors are
hashed in bands of similar length, so that a few long ones don't push all others
together.  Every query meets the whole of a small band, and all vectors if its
visits find too few.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.sources.sinks import materialize
from reelrank.sources.tables import read_table

TABLES = 8
PROJECTIONS = 4
CELL_WIDTH = 1.5
PROBES = 16
#: Vectors or queries of one cell that are compared at a time.  Bands of no more vectors than this aren't hashed.
CELL_BLOCK = 4096
SEED = 20


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite, and isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


class Projections:
    """The random directions of all tables, the same on every executor.

    Largest inner product is turned into smallest distance: a component is added that fills
    every vector up to the greatest length in its band, and queries are scaled to it.
    """

    def __init__(self, dimensions: int):
        draw = np.random.default_rng(SEED)
        self.directions = draw.normal(size=(dimensions + 1, TABLES * PROJECTIONS))
        self.shifts = draw.uniform(0, CELL_WIDTH, TABLES * PROJECTIONS)
        self.steps = np.array(list(itertools.product((-1, 0, 1), repeat=PROJECTIONS)))

    def places(self, vectors: np.ndarray, longest: np.ndarray) -> np.ndarray:
        """Position in units of cells, by row, table and projection; ``longest`` is the length that each row is filled up to."""
        lengths = np.linalg.norm(vectors, axis=1)
        unit = vectors / longest[:, None]
        fill = np.sqrt(np.maximum(0, 1 - (lengths / longest) ** 2))
        spots = np.column_stack([unit, fill]) @ self.directions + self.shifts
        return (spots / CELL_WIDTH).reshape(len(vectors), TABLES, PROJECTIONS)

    @staticmethod
    def names(cells: np.ndarray) -> np.ndarray:
        """One number for each cell: 16 bits a projection."""
        return ((cells + 32768) << (16 * np.arange(PROJECTIONS))).sum(axis=-1)

    def own_cells(self, vectors: np.ndarray, longest: np.ndarray) -> np.ndarray:
        return self.names(np.floor(self.places(vectors, longest)).astype(np.int64))

    def probed_cells(self, vectors: np.ndarray) -> np.ndarray:
        """The ``PROBES`` likeliest cells in every table, likeliest first.

        A neighbour lies in a cell the more likely, the nearer the query is to the
        sides that it has to cross; the squared distances to these sides add up.
        """
        places = self.places(vectors, np.linalg.norm(vectors, axis=1))
        cells = np.floor(places).astype(np.int64)
        inside = (places - cells)[:, :, None, :]
        crossed = np.where(self.steps == 0, 0.0, np.where(self.steps < 0, inside, 1 - inside))
        order = np.argsort((crossed**2).sum(axis=-1), axis=-1, kind="stable")[:, :, :PROBES]
        return self.names(cells[:, :, None, :] + self.steps[order])


def _cells(rows: DataFrame, projections: Projections, probe: bool) -> DataFrame:
    """``id``, ``vector``, ``hash_table`` and ``cell``: one row for each cell that a vector lies in or a query visits.

    Vectors also have ``longest``, the greatest length in their band.
    """

    @F.pandas_udf("array<array<long>>")
    def of_vectors(vectors: pd.Series, longest: pd.Series) -> pd.Series:
        if vectors.empty:
            return pd.Series([], dtype=object)
        matrix = np.array(vectors.tolist(), float)
        cells = projections.probed_cells(matrix) if probe else projections.own_cells(matrix, longest.to_numpy(float))[:, :, None]
        return pd.Series([list(map(list, row)) for row in cells.tolist()])

    longest = F.lit(1.0) if probe else F.col("longest")
    by_table = rows.select("id", "vector", F.posexplode(of_vectors("vector", longest)).alias("hash_table", "cells"))
    return by_table.select("id", "vector", "hash_table", F.explode("cells").alias("cell"))


def _shared_cells(rows: DataFrame, size: int, probe: bool) -> DataFrame:
    """Like ``_cells``, with ``size`` vectors dealt into cells of a table of their own, all of which every query visits."""
    cells = max(1, -(-size // CELL_BLOCK))
    cell = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(cells - 1).cast("long"))) if probe else F.pmod(F.xxhash64("id"), F.lit(cells).cast("long"))
    return rows.select("id", "vector", F.lit(-1).alias("hash_table"), cell.alias("cell"))


def _best(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` rows with the largest inner product for each query, ties to the smaller id."""
    columns = ["query_id", "vec_id", "score"]
    if queries.empty or rows.empty:
        return pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})
    q, x = np.array(queries["vector"].tolist(), float), np.array(rows["vector"].tolist(), float)
    q_ids, x_ids = queries["id"].to_numpy(), rows["id"].to_numpy()
    rough = q @ x.T
    rough[q_ids[:, None] == x_ids[None, :]] = -np.inf
    least = np.partition(rough, -k, axis=1)[:, -k] if len(x) > k else np.full(len(q), -np.finfo(float).max)
    # The product of matrices may round equal vectors differently, so a margin is kept and scored anew.
    margin = 1e-9 * np.linalg.norm(q, axis=1) * np.linalg.norm(x, axis=1).max()
    a, b = np.nonzero(rough >= np.maximum(least - margin, -np.finfo(float).max)[:, None])
    scores = np.concatenate([(q[a[i : i + 65536]] * x[b[i : i + 65536]]).sum(axis=1) for i in range(0, len(a), 65536)] or [np.zeros(0)])
    order = np.lexsort((x_ids[b], -scores, a))
    a, b, scores = a[order], b[order], scores[order]
    rank = np.arange(len(a)) - np.searchsorted(a, a, "left")
    keep = rank < k
    return pd.DataFrame(dict(zip(columns, (q_ids[a[keep]], x_ids[b[keep]], scores[keep]))))


def _compare(stored: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """The ``k`` best vectors for each query among those in the cells that it visits."""
    at = ["hash_table", "cell"]
    blocks = lambda df, name: df.groupBy(*at).agg(F.ceil(F.count(F.lit(1)) / CELL_BLOCK).alias(name))
    grid = blocks(stored.drop("vector"), "row_blocks").join(blocks(visits.drop("vector"), "query_blocks"), at)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    stored = stored.join(grid, at).select(
        "id", "vector", *at, F.pmod(F.xxhash64("id"), "row_blocks").alias("row_block"), every("query_blocks").alias("query_block")
    )
    visits = visits.join(grid, at).select(
        "id", "vector", *at, every("row_blocks").alias("row_block"), F.pmod(F.xxhash64("id"), "query_blocks").alias("query_block")
    )
    pairs = [*at, "row_block", "query_block"]
    found = visits.groupBy(*pairs).cogroup(stored.groupBy(*pairs)).applyInPandas(
        lambda q, x: _best(q, x, k), "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` nearest found, or of all if there are fewer.

    Both inputs have ``id`` and ``vector``, of one length.  Nearness is the inner product; a query's own id isn't
    its neighbour.  Vectors that are null or zero, or hold nulls or numbers that aren't
    finite, take no part.  Repeated ids count once, by their largest score.  Cells that
    hold more than ``CELL_BLOCK`` rows or queries are compared block by block, each
    pair of blocks on its own.
    """
    as_numbers = lambda df: df.where(F.col("id").isNotNull() & usable(F.col("vector"))).select(
        F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector")
    )
    vectors, queries = as_numbers(vectors), as_numbers(queries)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    length = F.least(F.greatest(length, F.lit(1e-300)), F.lit(1e300))
    # Rounding puts vectors scaled to length one in the middle of a band, not on its edge.
    banded = vectors.withColumn("length", length).withColumn("band", F.round(F.log2("length")).cast("int"))
    bands = materialize(banded.groupBy("band").agg(
        F.count(F.lit(1)).alias("size"), F.max("length").alias("longest"), F.max(F.size("vector")).alias("dimensions")
    ))
    small = F.col("size") <= CELL_BLOCK
    total = bands.agg(F.max("dimensions").alias("dimensions"), F.sum("size").alias("all"), F.sum(F.when(small, F.col("size"))).alias("small")).first()
    size, unhashed = total["all"] or 0, total["small"] or 0
    if unhashed == size:
        return _compare(_shared_cells(vectors, size, False), _shared_cells(queries, size, True), k)
    projections = Projections(total["dimensions"])
    banded = banded.join(F.broadcast(bands.select("band", "size", "longest")), "band")
    stored, visits = _cells(banded.where(~small), projections, False), _cells(queries, projections, True)
    if unhashed:
        stored = stored.unionByName(_shared_cells(banded.where(small), unhashed, False))
        visits = visits.unionByName(_shared_cells(queries, unhashed, True))
    found = materialize(_compare(stored, visits, k))
    served = found.where(F.col("rank") == min(k, size - 1)).select(F.col("query_id").alias("id"))
    short = queries.join(served, "id", "left_anti")
    if short.isEmpty():
        return found
    others = found.join(served.withColumnRenamed("id", "query_id"), "query_id", "left_semi")
    return others.unionByName(_compare(_shared_cells(vectors, size, False), _shared_cells(short, size, True), k))


def embedding_neighbours(spark: SparkSession, data_dir: str, k: int = 20, every: int = 20) -> DataFrame:
    """The ``k`` nearest ``embeddings`` of each one whose id ``every`` divides."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where(F.col("id") % every == 0), k)
