"""Exact top-k search by inner product over integer vectors.

Candidates lie dimension by dimension (a column per vector). For each query
the products of one block of dimensions are added for all candidates still
alive; what the remaining dimensions can add or take is bounded by the
norms of the two rests. Candidates whose upper bound lies below the k-th
best lower bound are dropped before the next block, so most vectors are
never read to their end and the result is still exact.

Queries and candidates meet in cells of bounded size: one block of queries
against one block of candidates, each cell in its own task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.sources.tables import read_table

DIMENSION_BLOCK = 16
QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 8192

MATCHES = "query_id long, query_hash long, vec_id long, score long"


def matrix(vectors: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """List column of equal lengths as a two-dimensional array."""
    flat = vectors.combine_chunks()
    flat = flat.combine_chunks() if isinstance(flat, pa.ChunkedArray) else flat
    return flat.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(flat), -1)


def best_of(query: np.ndarray, alive: np.ndarray, columns: np.ndarray, rests: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the `k` best candidates among `alive`, ties to
    the earlier position.

    `columns` has a row per dimension and a column per candidate; `rests`
    holds, per dimension block, the norm of each candidate's dimensions from
    that block on.
    """
    score = np.zeros(len(alive), columns.dtype)
    for number, start in enumerate(range(0, len(query), DIMENSION_BLOCK)):
        stop = start + DIMENSION_BLOCK
        block = columns[start:stop]
        score = score + query[start:stop] @ (block if len(alive) == block.shape[1] else block[:, alive])
        if stop < len(query) and len(alive) > k:
            open_mass = rests[number + 1][alive] * np.linalg.norm(query[stop:].astype(float))
            open_mass = open_mass * (1 + 1e-9) + 1e-3  # rounding of the norms never drops a true match
            floor = np.partition(score - open_mass, len(alive) - k)[len(alive) - k]
            keep = score + open_mass >= floor
            alive, score = alive[keep], score[keep]
    if len(alive) > k:
        last = np.partition(score, len(alive) - k)[len(alive) - k]
        above = np.flatnonzero(score > last)
        chosen = np.concatenate([above, np.flatnonzero(score == last)[: k - len(above)]])
        alive, score = alive[chosen], score[chosen]
    return alive, score


def search_cell(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The `k` best candidates of one cell for each of its queries."""
    found = {"query_id": [], "query_hash": [], "vec_id": [], "score": []}
    if queries.num_rows and candidates.num_rows:
        candidates = candidates.sort_by("vec_id")
        ids = candidates["vec_id"].to_numpy()
        q, c = matrix(queries["vector"], np.float64), matrix(candidates["vector"], np.float64)
        if (np.abs(q).max(initial=0) * np.abs(c).max(initial=0)) * q.shape[1] >= 2**52:
            q, c = matrix(queries["vector"], np.int64), matrix(candidates["vector"], np.int64)
        columns = np.ascontiguousarray(c.T)
        rests = [np.linalg.norm(c[:, start:].astype(float), axis=1) for start in range(0, c.shape[1], DIMENSION_BLOCK)]
        everyone = np.arange(len(ids))
        for vector, query_id, query_hash in zip(q, queries["vec_id"].to_pylist(), queries["query_hash"].to_pylist()):
            own = ids == query_id
            at, scores = best_of(vector, everyone[~own] if own.any() else everyone, columns, rests, k)
            found["query_id"] += [query_id] * len(at)
            found["query_hash"] += [query_hash] * len(at)
            found["vec_id"] += ids[at].tolist()
            found["score"] += scores.astype(np.int64).tolist()
    return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})


def top_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """For each query the `k` candidates of highest integer inner product.

    Both frames have `vec_id` and an integer list `vector`. Candidates with
    the query's own id are left out; ties go to the smaller `vec_id`. Rows
    with a null id or vector or a null component take no part; vectors only
    meet vectors of their own length, and empty ones meet none. Repeated
    queries are answered once, repeated candidates each count. Scores must fit
    64 bits. The result
    has `query_id`, `query_hash`, `rank`, `vec_id` and `score`.
    """
    usable = F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())

    def cut(df: DataFrame, size: int) -> tuple[DataFrame, int]:
        df = df.select("vec_id", F.col("vector").cast("array<bigint>").alias("vector")).where(usable)
        blocks = max(1, math.ceil(df.count() / size))
        own = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)).cast("int")
        return df.select("*", F.size("vector").alias("width"), own.alias("own")), blocks

    queries, query_blocks = cut(queries.dropDuplicates(["vec_id", "vector"]), QUERY_BLOCK)
    candidates, candidate_blocks = cut(candidates, CANDIDATE_BLOCK)
    asked = queries.select(
        "vec_id", F.xxhash64("vector").alias("query_hash"), "vector", "width", F.col("own").alias("query_block"),
        F.explode(F.sequence(F.lit(0), F.lit(candidate_blocks - 1))).alias("candidate_block"),
    )
    offered = candidates.select(
        "vec_id", "vector", "width", F.col("own").alias("candidate_block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"),
    )
    cell = ["width", "query_block", "candidate_block"]
    matches = (
        asked.groupBy(*cell)
        .cogroup(offered.groupBy(*cell))
        .applyInArrow(lambda left, right: search_cell(left, right, k), MATCHES)
    )
    order = Window.partitionBy("query_id", "query_hash").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, folder: str, k: int = 5, every: int = 50) -> DataFrame:
    """The 5 highest inner products of every 50th embedding with all others.

    Components are taken as floor(256 x). Embeddings that are null or hold a
    null or non-finite component take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (
        read_table(spark, folder, "embeddings")
        .where(finite)
        .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    )
    best = top_products(vectors.where(F.col("vec_id") % every == 0), vectors, k)
    return best.select("query_id", "rank", "vec_id", "score")
