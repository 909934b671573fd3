"""Nearest neighbours by inner product, found with randomly rotated one-bit codes.

Each vector is rotated at random and kept as the signs of its components, with two
scalars: its length, and how well the signs match its direction. From these the
inner product with any query is estimated, with a bound on the error. The best
estimates are worked out exactly and set a mark; every vector whose estimate could
still reach the mark within its bound is worked out exactly as well.

Queries and vectors are dealt into blocks, and each pair of blocks is one group.
So no task holds all vectors or all queries, and each group returns at most ``k``
rows a query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_table

K = 20
#: Every vector whose id this divides is a query.
QUERY_STEP = 20
#: Size of a block of vectors, in components, and of a block of queries. The more
#: vectors a block has, the sooner its best ones rule out the others.
COMPONENTS_PER_BLOCK = 1 << 22
QUERIES_PER_BLOCK = 512
#: Standard errors that an estimate may be too low by: 98 of 100 vectors stay within.
BOUND = 2.2


def rotation(size: int, seed: int = 5) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


class RotatedCodes:
    """Packed one-bit codes of some vectors, and their correction scalars."""

    def __init__(self, vectors: np.ndarray):
        self.size = vectors.shape[1]
        self.turn = rotation(self.size)
        turned = vectors @ self.turn
        length = np.sqrt((vectors**2).sum(axis=1))
        self.bits = np.packbits(turned > 0, axis=1)
        match = np.abs(turned).sum(axis=1) / length / np.sqrt(self.size)  # cosine of vector and code
        self.scale = (length / match / np.sqrt(self.size)).astype(np.float32)
        self.error = length * np.sqrt(np.maximum(1 - match**2, 0)) / match / np.sqrt(max(self.size - 1, 1))

    def estimate(self, queries: np.ndarray) -> np.ndarray:
        """Estimated inner products, a row a query."""
        turned = (queries @ self.turn).astype(np.float32)
        found = np.empty((len(queries), len(self.bits)), np.float32)
        for start in range(0, len(self.bits), 4096):  # small enough to stay in the processor's cache
            part = slice(start, start + 4096)
            signs = np.unpackbits(self.bits[part], axis=1, count=self.size).astype(np.float32)
            found[:, part] = turned @ (2 * signs - 1).T * self.scale[part]
        return found


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's k nearest of some vectors; its own vector is no candidate."""
    codes, found = RotatedCodes(vectors), []
    rough, reach = vectors.astype(np.float32), np.sqrt((vectors**2).sum(axis=1).max())
    slack = (BOUND * codes.error).astype(np.float32)
    for start in range(0, len(queries), 128):
        block = queries[start : start + 128]
        for query, own, guess in zip(block, query_ids[start : start + 128], codes.estimate(block)):
            guess[ids == own] = -np.inf
            top = np.argpartition(-guess, min(k, len(guess)) - 1)[:k]
            mark = (vectors[top] * query).sum(axis=1).min() if len(guess) > k and np.isfinite(guess[top]).all() else -np.inf
            near = np.flatnonzero(guess + slack * np.float32(np.sqrt((query**2).sum())) >= mark)
            near = near[ids[near] != own]
            # Single precision rules out most of them; the rest is worked out in full.
            near = near[rough.take(near, axis=0) @ query.astype(np.float32) >= mark - 1e-4 * reach * np.sqrt((query**2).sum())]
            score = (vectors[near] * query).sum(axis=1)
            best = np.lexsort((ids[near], -score))[:k]
            found.append(pd.DataFrame({"query_id": own, "vec_id": ids[near][best], "score": score[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors that can take part: (vec_id, vector), one row an id.

    Null and zero vectors and those with null or non-finite components take no
    part, nor do those of another length than most, nor rows without an id. Of
    rows that share an id the smallest vector counts.
    """
    vector = F.col("embedding")
    ok = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select("vec_id", vector.alias("vector")).where(F.col("vec_id").isNotNull() & ok)
    rows = rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    usual = rows.agg(F.mode(F.size("vector"), True)).head()[0]
    return rows.where(F.size("vector") == (usual or 0))


def nearest(queries: DataFrame, vectors: DataFrame, k: int = K) -> DataFrame:
    """The k nearest vectors of each query: (query_id, rank, vec_id, score), from rank 1.

    Both tables have the columns vec_id and vector. Ties go to the smaller vec_id.
    A query with fewer candidates gets them all; without queries or vectors the
    result is empty.
    """
    size = vectors.agg(F.sum(F.size("vector"))).head()[0] or 0
    across = -(-size // COMPONENTS_PER_BLOCK)
    down = -(-queries.count() // QUERIES_PER_BLOCK)

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        rows = rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1))))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(others, 1) - 1).cast("long"))))

    def pairs(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return search(np.zeros((0, 1)), np.zeros(0), np.ones((1, 1)), np.zeros(1), k)
        return search(np.stack(left["vector"]).astype(float), left["vec_id"].to_numpy(), np.stack(right["vector"]).astype(float), right["vec_id"].to_numpy(), k)

    found = (
        dealt(queries, "down", down, "across", across)
        .groupBy("down", "across")
        .cogroup(dealt(vectors, "across", across, "down", down).groupBy("down", "across"))
        .applyInPandas(pairs, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbour_report(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, among all vectors."""
    vectors = usable(read_table(spark, tables, "embeddings"))
    return nearest(vectors.where(F.col("vec_id") % QUERY_STEP == 0), vectors)
