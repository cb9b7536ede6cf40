"""Exact top-k search by inner product over a pivot-distance index.

Vectors get one more component that makes them all equally long; among such vectors the largest
inner product belongs to the nearest one, so distances can bound it.  The index keys every vector
by its nearest pivot and its distance from that pivot, and stores them in that order, in shards of
annuli: runs of vectors at about the same distance.  By the triangle inequality, a block of queries needs
only the shards within reach of it around some pivot; small tables of ranges tell which.  A query visits
a shard's annuli in the order of their least possible distance, and stops when none left can reach its
k-th best score.

Pivots come from a bounded sample of the vectors; every vector is indexed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdsight.llm.shared import materialize

SAMPLE = 2000
PIVOTS = 64
ANNULUS = 256
SHARD = 8192
QUERIES = 512
ROWS = "pivots array<int>, distances array<double>, ids array<long>, vectors array<double>"


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20,
                       id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """For each query its k highest scores: query_id, rank (from 1), id, score; ties go to the smaller id.

    Both tables hold an integer id and a vector of whole numbers.  A query meets every vector but
    those of its own id; with fewer than k, all are returned.  Rows with a null id, vector or
    component, or with another number of components than most vectors, take no part.  Scores are exact
    while they stay within 2 ** 53.
    """
    table, asked = (df.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & ~F.exists(vector_col, F.isnull))
                    .select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")) for df in (vectors, queries))
    table = materialize(table, "vectors")
    widths = table.groupBy(F.size("vector").alias("width")).count().where("width > 0")
    usual = widths.agg(F.max(F.struct("count", "width"))["width"]).first()[0] or -1
    table, asked = (df.where(F.size("vector") == usual) for df in (table, asked))
    sample = table.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    if not sample:
        return table.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias(id_col), F.col("id").alias("score"))
    length = table.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()[0]
    space = PivotSpace(np.array([r.id for r in sample]), np.array([r.vector for r in sample]), length)

    keyed = table.mapInArrow(lambda b: _key(b, space), "pivot int, distance double, id long, vector array<double>")
    shards = materialize(keyed.repartitionByRange("pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id")
                         .mapInArrow(lambda b: _shards(b, SHARD), ROWS).withColumn("shard", F.monotonically_increasing_id()), "index")
    blocks = materialize(asked.mapInArrow(lambda b: _key(b, space), "pivot int, distance double, id long, vector array<double>")
                         .repartitionByRange("pivot", "id").sortWithinPartitions("pivot", "id")
                         .mapInArrow(lambda b: _shards(b, QUERIES), ROWS).select(
                             F.monotonically_increasing_id().alias("block"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors")), "queries")
    reach = blocks.mapInArrow(lambda b: _reach(b, space, k), "block long, pivot int, least double, most double")
    ranges = shards.select("shard", F.explode(F.arrays_zip("pivots", "distances")).alias("x")).groupBy("shard", F.col("x.pivots").alias("pivot")) \
        .agg(F.min("x.distances").alias("nearest"), F.max("x.distances").alias("farthest"))
    pairs = materialize(ranges.join(reach, "pivot").where("nearest <= most and farthest >= least").select("shard", "block").distinct(), "pairs")
    best = shards.join(blocks.join(pairs, "block").hint("shuffle_hash"), "shard").select(  # a shard moves once, however many blocks need it
        "q_ids", "q_vectors", "pivots", "distances", "ids", "vectors").mapInArrow(lambda b: _search(b, space, k), "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


class PivotSpace:
    """The sample of the vectors, its pivots, and distances from them."""

    def __init__(self, ids: np.ndarray, sample: np.ndarray, longest: float) -> None:
        self.ids, self.sample, self.longest = ids, sample, longest
        self.pivots = self.lengthened(sample[:PIVOTS])

    def lengthened(self, vectors: np.ndarray) -> np.ndarray:
        missing = np.maximum(self.longest - np.einsum("ij,ij->i", vectors, vectors), 0)
        return np.column_stack([vectors, np.sqrt(missing)])

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """From each lengthened vector to each pivot."""
        squares = (vectors ** 2).sum(1)[:, None] + (self.pivots ** 2).sum(1) - 2 * vectors @ self.pivots.T
        return np.sqrt(np.maximum(squares, 0))

    def to_pivots(self, queries: np.ndarray) -> np.ndarray:
        return self.distances(np.column_stack([queries, np.zeros(len(queries))]))

    def floors(self, ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """The k-th best score of each query within the sample, which its k-th best of all cannot fall below."""
        known = queries @ self.sample.T
        known[ids[:, None] == self.ids] = -np.inf
        return np.sort(known, 1)[:, -k] if known.shape[1] >= k else np.full(len(queries), -np.inf)


def _matrix(column: pa.ListArray, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _key(batches: Iterator[pa.RecordBatch], space: PivotSpace) -> Iterator[pa.RecordBatch]:
    """Each vector with its nearest pivot and the distance from it."""
    for batch in batches:
        if batch.num_rows:
            away = space.distances(space.lengthened(_matrix(batch.column(1), batch.num_rows)))
            near = away.argmin(1)
            yield pa.RecordBatch.from_arrays([pa.array(near.astype(np.int32)), pa.array(away.min(1)), *batch.columns],
                                             ["pivot", "distance", "id", "vector"])


def _shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Up to size consecutive rows of a sorted partition in one row."""
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            some = batch.slice(start, size)
            columns = [some.column(0), some.column(1), some.column(2), some.column(3).flatten()]
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns],
                                             ["pivots", "distances", "ids", "vectors"])


def _reach(batches: Iterator[pa.RecordBatch], space: PivotSpace, k: int) -> Iterator[pa.RecordBatch]:
    """For each block of queries and each pivot, between which distances from it a better vector can lie."""
    for batch in batches:
        for block, ids, flat in zip(batch.column(0), batch.column(1), batch.column(2)):
            ids = ids.values.to_numpy(zero_copy_only=False)
            queries = flat.values.to_numpy(zero_copy_only=False).reshape(len(ids), -1)
            square = (queries ** 2).sum(1) + space.longest
            away = np.sqrt(np.maximum(square * (1 + 1e-6) + 1e-6 - 2 * space.floors(ids, queries, k), 0))[:, None]
            to_pivot = space.to_pivots(queries)
            least, most = (to_pivot - away).min(0), (to_pivot + away).max(0)
            yield pa.RecordBatch.from_arrays([pa.array([block.as_py()] * len(least)), pa.array(np.arange(len(least), dtype=np.int32)), pa.array(least), pa.array(most)],
                                             ["block", "pivot", "least", "most"])


def _search(batches: Iterator[pa.RecordBatch], space: PivotSpace, k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            q_ids, q_flat, pivots, distances, ids, flat = (c[row].values.to_numpy(zero_copy_only=False) for c in batch.columns)
            found = _visit(q_ids, q_flat.reshape(len(q_ids), -1), pivots, distances, ids, flat.reshape(len(ids), -1), space, k)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "id", "score"])


def _visit(q_ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, distances: np.ndarray, ids: np.ndarray,
           vectors: np.ndarray, space: PivotSpace, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best of one shard for each of the queries, less what cannot be among a query's k best."""
    starts = np.unique(np.concatenate([np.flatnonzero(np.diff(pivots, prepend=-1)), np.arange(0, len(ids), ANNULUS)]))
    ends = np.append(starts[1:], len(ids))
    to_pivot = space.to_pivots(queries)[:, pivots[starts]]
    least = np.maximum(np.maximum(distances[starts] - to_pivot, to_pivot - distances[ends - 1]), 0)
    norms = (queries ** 2).sum(1)
    bound = (norms[:, None] + space.longest - least ** 2) / 2  # no score in the annulus is higher
    bound += 1e-6 * (1 + norms[:, None] + space.longest)
    floor = space.floors(q_ids, queries, k)

    best_id = np.full((len(queries), k), np.iinfo(np.int64).max)
    best = np.full((len(queries), k), -np.inf)
    for a in np.argsort(-bound.max(0)):
        open_ = np.flatnonzero(bound[:, a] >= np.maximum(floor, best[:, -1]))
        if not len(open_):
            continue
        own = ids[starts[a]:ends[a]]
        scores = queries[open_] @ vectors[starts[a]:ends[a]].T
        scores[q_ids[open_][:, None] == own] = -np.inf
        all_scores = np.concatenate([best[open_], scores], 1)
        all_ids = np.concatenate([best_id[open_], np.broadcast_to(own, scores.shape)], 1)
        order = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
        best[open_], best_id[open_] = np.take_along_axis(all_scores, order, 1), np.take_along_axis(all_ids, order, 1)
    query, place = np.nonzero((best > -np.inf) & (best >= floor[:, None]))
    return q_ids[query], best_id[query, place], best[query, place].astype(np.int64)
