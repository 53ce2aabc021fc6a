"""Approximate nearest neighbours by cosine with learned partitions.

From a bounded sample, the graph of nearest neighbours is cut into parts of equal size that few
neighbours straddle: again and again in halves, along the slowest mode of diffusion on the graph.
A softmax classifier learns to tell a vector's part. It then assigns every vector of the whole
table to its likeliest part, and sends a query to its several likeliest parts, where all
vectors are compared exactly.

Parts are split into blocks of bounded size, so a part that holds a third of all vectors is
spread over many tasks. Scores are cosines in double precision of the original vectors; ties
go to the smaller id.

Vectors that are null, all zero, of another length than most in the sample, or with null or
non-finite components take no part, neither as queries nor as answers. With fewer candidates
than asked for, all that were found are returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brandscope.session import cut_lineage

SAMPLE_ROWS = 4096
PART_BITS = 5
PROBES = 22
GRAPH_NEIGHBOURS = 10
BLOCK_ROWS = 5_000


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def neighbour_graph(vectors: np.ndarray, k: int = GRAPH_NEIGHBOURS) -> np.ndarray:
    """Each row's ``k`` nearest other rows."""
    near = np.empty((len(vectors), min(k, len(vectors) - 1)), np.int64)
    for a in range(0, len(vectors), 512):
        scores = vectors[a:a + 512] @ vectors.T
        scores[np.arange(len(scores)), a + np.arange(len(scores))] = -np.inf
        near[a:a + 512] = np.argpartition(-scores, near.shape[1] - 1, axis=1)[:, :near.shape[1]]
    return near


def balanced_parts(near: np.ndarray, bits: int = PART_BITS) -> np.ndarray:
    """Cut a neighbour graph into ``2 ** bits`` parts of equal size (to within one)."""
    part = np.zeros(len(near), np.int64)
    left, right = np.repeat(np.arange(len(near)), near.shape[1]), near.ravel()
    noise = np.random.default_rng(0).standard_normal(len(near))
    for _ in range(bits):
        inside = part[left] == part[right]
        a, b = np.concatenate([left[inside], right[inside]]), np.concatenate([right[inside], left[inside]])
        degree = np.bincount(a, minlength=len(near)) + 1.0
        total = np.bincount(part, degree)
        mode = noise.copy()
        for _ in range(120):
            mode = (np.bincount(a, mode[b], len(near)) + mode * (1 + degree)) / (2 * degree)
            mode -= (np.bincount(part, mode * degree) / total)[part]
            mode /= np.sqrt(np.bincount(part, mode ** 2) + 1e-300)[part]
        order = np.lexsort((np.arange(len(near)), mode, part))
        size = np.bincount(part)
        place = np.arange(len(near)) - np.repeat(np.cumsum(size) - size, size)
        half = np.empty(len(near), np.int64)
        half[order] = place >= np.repeat((size + 1) // 2, size)
        part = 2 * part + half
    return part


@dataclass(frozen=True)
class Router:
    """A softmax classifier from vectors to parts."""

    weights: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, part: np.ndarray, steps: int = 300) -> Router:
        x = np.hstack([vectors, np.ones((len(vectors), 1))])
        target = np.eye(part.max() + 1)[part]
        weights = np.zeros((x.shape[1], target.shape[1]))
        first, second = np.zeros_like(weights), np.zeros_like(weights)
        for step in range(1, steps + 1):
            scores = x @ weights
            chance = np.exp(scores - scores.max(axis=1, keepdims=True))
            slope = x.T @ (chance / chance.sum(axis=1, keepdims=True) - target) / len(x) + 1e-5 * weights
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
            weights -= 0.2 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        return cls(weights)

    def likeliest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The most probable parts of each vector, best first."""
        scores = vectors @ self.weights[:-1] + self.weights[-1]
        return np.argsort(-scores, axis=1, kind="stable")[:, :count]


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def fit_router(vectors: DataFrame, rows: int = SAMPLE_ROWS, bits: int = PART_BITS) -> tuple[Router, int] | None:
    """Learn the parts from at most ``rows`` vectors; also the length that most of them have."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(rows).toPandas()["embedding"]
    if not len(sample):
        return None
    width = sample.map(len).mode()[0]
    known = unit(np.stack([v for v in sample if len(v) == width]).astype(np.float64))
    bits = min(bits, max(0, int(np.log2(len(known) / 16)))) if len(known) > 16 else 0
    part = balanced_parts(neighbour_graph(known), bits) if bits else np.zeros(len(known), np.int64)
    return Router.fit(known, part), int(width)


def search(vectors: DataFrame, queries: DataFrame, k: int = 5, probes: int = PROBES) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id, rank, vec_id, score``. Both
    tables have ``vec_id`` and ``embedding``; an answer never has its query's own id."""
    spark = vectors.sparkSession
    vectors = cut_lineage(vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
                          .where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))))
    fitted = fit_router(vectors)
    if fitted is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = fitted[1]
    vectors = vectors.where(F.size("embedding") == width)
    queries = queries.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")) \
        .where(F.col("vec_id").isNotNull() & usable(F.col("embedding")) & (F.size("embedding") == width)).dropDuplicates(["vec_id"])
    shared = spark.sparkContext.broadcast(fitted[0])

    def parts(count: int):
        @F.arrow_udf("array<int>")
        def likeliest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                found = shared.value.likeliest(unit(_matrix(batch)), count) if len(batch) else []
                yield pa.array(list(found), pa.list_(pa.int32()))
        return likeliest(F.col("embedding"))

    blocks = max(1, -(-vectors.count() // (BLOCK_ROWS * shared.value.weights.shape[1])))
    indexed = vectors.select("vec_id", "embedding", F.explode(parts(1)).alias("part"),
                             F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
    routed = queries.select("vec_id", "embedding", F.explode(parts(probes)).alias("part")) \
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))

    def nearest(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and held.num_rows:
            # In the order of ids, so that a stable sort breaks ties by them.
            held = held.sort_by("vec_id")
            ids, own = held["vec_id"].to_numpy(), unit(_matrix(held["embedding"]))
            names, wanted = asked["vec_id"].to_numpy(), unit(_matrix(asked["embedding"]))
            for a in range(0, len(names), 256):
                scores = wanted[a:a + 256] @ own.T
                scores[names[a:a + 256, None] == ids[None, :]] = -np.inf
                # Rounding must not decide between equal vectors.
                top = np.argsort(-np.round(scores, 12), axis=1, kind="stable")[:, :k]
                found += [(names[a + i], ids[j], scores[i, j]) for i, row in enumerate(top) for j in row
                          if scores[i, j] > -np.inf]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    keys = ["part", "block"]
    found = routed.groupBy(*keys).cogroup(indexed.groupBy(*keys)) \
        .applyInArrow(nearest, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.round("score", 12).desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    return search(vectors, vectors.where(F.col("vec_id") % 50 == 0))
