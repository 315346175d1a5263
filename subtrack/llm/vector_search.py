"""Exact search for the vectors with the largest inner product.

Vectors are rounded down to integers, so that scores are exact. Every shard of some
thousand rows gets a KD-tree: the widest dimension is split at its median until few
rows are left, and each node keeps the tight box around its rows. The largest inner
product a query can have with any point of a box bounds what the node can offer. A
query visits nodes in order of that bound and stops when the next bound is below the
k-th score it has found, a score it carries from shard to shard.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 256
NEIGHBOURS = 5
SHARD_ROWS = 8192
LEAF_ROWS = 128
QUERY_BLOCK = 4096
#: The lowest score whose negative fits 64 bits, too.
_NO_SCORE, _NO_ID = np.iinfo(np.int64).min + 1, np.iinfo(np.int64).max


class Tree:
    """KD-tree over the rows of an integer matrix."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int = LEAF_ROWS):
        order = np.arange(len(ids))
        self.low, self.high, self.span, self.children = [], [], [], []
        waiting = [(0, len(ids), -1)]
        while waiting:
            a, b, parent = waiting.pop()
            here = points[order[a:b]]
            low, high = here.min(axis=0), here.max(axis=0)
            node = len(self.span)
            self.low.append(low)
            self.high.append(high)
            self.span.append((a, b))
            self.children.append([])
            if parent >= 0:
                self.children[parent].append(node)
            widest = (high - low).argmax() if b - a > leaf_rows else 0
            if b - a > leaf_rows and high[widest] > low[widest]:
                middle = (b - a) // 2
                order[a:b] = order[a:b][np.argpartition(here[:, widest], middle)]
                waiting += [(a, a + middle, node), (a + middle, b, node)]
        self.ids, self.points = ids[order], points[order]
        self.low, self.high = np.array(self.low), np.array(self.high)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The most that each query can score in each node's box, never too low."""
        best = np.maximum(queries, 0.0) @ self.high.T + np.minimum(queries, 0.0) @ self.low.T
        return best + 1e-9 * np.abs(best)

    def search(self, query_id: int, query: np.ndarray, bounds: np.ndarray, scores: np.ndarray, found: np.ndarray) -> None:
        """Improve the best ``scores`` and their ids ``found``, both in order, with this tree's rows."""
        ahead = [(-bounds[0], 0)]
        while ahead:
            bound, node = heapq.heappop(ahead)
            if -bound < scores[-1]:
                return
            if self.children[node]:
                for child in self.children[node]:
                    if bounds[child] >= scores[-1]:
                        heapq.heappush(ahead, (-bounds[child], child))
                continue
            a, b = self.span[node]
            here = (self.points[a:b] @ query).astype(np.int64)
            good = np.flatnonzero((here >= scores[-1]) & (self.ids[a:b] != query_id))
            if len(good):
                every, ids = np.concatenate([scores, here[good]]), np.concatenate([found, self.ids[a:b][good]])
                top = np.lexsort((ids, -every))[:len(scores)]
                scores[:], found[:] = every[top], ids[top]


def _matrices(ids: np.ndarray, vectors: pa.Array, scale: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Ids and scaled integer rows, apart by the length of the vectors.

    Products are exact in floating point while they stay below 2**53; larger
    components are kept as 64-bit integers.
    """
    ends = vectors.offsets.to_numpy()
    flat = np.floor(vectors.values.to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    for size in np.unique(np.diff(ends)):
        rows = np.flatnonzero(np.diff(ends) == size)
        points = flat[ends[rows][:, None] + np.arange(size)]
        small = size == 0 or np.abs(points).max() ** 2 * size < 2.0 ** 53
        yield int(size), ids[rows], points if small else points.astype(np.int64)


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, scale: int = SCALE,
                     query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` best rows of ``vectors`` (id, vector) for each of ``queries`` (id, vector).

    Gives query_id, rank from 1, id and score, the inner product of floor(scale * x).
    Equal scores are ranked by smaller id. Rows with the query's own id are left out.
    A vector that is null, or has a null or non-finite component, takes no part; one
    is compared only with those of its own length. If an id has several query vectors,
    the smallest is used. Scores must fit 64 bits.

    Queries are handed to all tasks in blocks of about ``query_block``, one pass over
    the vectors each, so that their number is not limited by the memory of a task.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.where(F.col("id").isNotNull() & finite).select("id", "vector")
    queries = queries.where(F.col("id").isNotNull() & finite).groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = queries.count() // query_block + 1
    every = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        asked = {} if not len(rows) else {size: (ids, points) for size, ids, points in _matrices(
            rows["id"].to_numpy(), rows["vector"].combine_chunks(), scale)}
        part = vectors.mapInArrow(_searcher(spark.sparkContext.broadcast(asked), k, scale),
                                  "query_id bigint, id bigint, score bigint")
        every = part if every is None else every.union(part)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def _searcher(queries, k: int, scale: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = queries.value
        scores = {size: np.full((len(ids), k), _NO_SCORE) for size, (ids, _) in asked.items()}
        found = {size: np.full((len(ids), k), _NO_ID) for size, (ids, _) in asked.items()}
        for batch in batches:
            for a in range(0, len(batch), SHARD_ROWS):
                shard = batch.slice(a, SHARD_ROWS)
                vectors = pa.concat_arrays([shard.column("vector")])
                for size, ids, points in _matrices(shard.column("id").to_numpy(), vectors, scale):
                    if size not in asked:
                        continue
                    tree = Tree(ids, points)
                    query_ids, wanted = asked[size]
                    bounds = tree.bounds(wanted)
                    for q, query in enumerate(wanted):
                        tree.search(query_ids[q], query, bounds[q], scores[size][q], found[size][q])
        for size, (ids, _) in asked.items():
            real = found[size].ravel() != _NO_ID
            yield pa.record_batch({"query_id": np.repeat(ids, k)[real], "id": found[size].ravel()[real],
                                   "score": scores[size].ravel()[real]})

    return search


def embedding_neighbours(spark: SparkSession, tables_dir: str, every: int = 50) -> DataFrame:
    """The five best partners of each embedding whose id is divisible by ``every``, among all embeddings."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return largest_products(vectors, vectors.where(F.col("id") % every == 0)).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")
