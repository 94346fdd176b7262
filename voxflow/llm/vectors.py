"""Exact top-k search by inner product with vector-approximation files.

Vectors are whole numbers. Each block of them keeps two forms: a coarse cell per component (four bits
by default) and the exact values. For a query, the cells give an upper bound on every inner product;
exact vectors are then read in the order of their bounds until the k-th best score is above all bounds
that are left. So the answer is exact, but most vectors are never read in full.

Queries and candidates meet in pairs of blocks, each of bounded size, and every pair sends on only its
k best candidates per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from voxflow import session
from voxflow.llm import corpus

BLOCK_ROWS = 8_192


class ApproximationFile:
    """Cells and exact values of a block of integer vectors."""

    def __init__(self, exact: np.ndarray, bits: int = 4):
        self.exact = exact
        low, high = exact.min(axis=0), exact.max(axis=0)
        cells = 1 << bits
        self.width = np.maximum((high - low + 1) / cells, 1e-9)
        self.low = low
        self.cell = np.clip(np.floor((exact - low) / self.width), 0, cells - 1).astype(np.uint8)
        # Rounding can't put a value outside its cell by more than this.
        self.slack = 1e-6 * np.maximum(np.abs(low), np.abs(high)) + 1e-6

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """An upper bound on the inner product of each query with each vector."""
        middle = self.low + (self.cell + 0.5) * self.width
        reach = np.abs(queries) @ (self.width / 2 + self.slack)
        return queries @ middle.T + reach[:, None]

    def top(self, query: np.ndarray, bound: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
        """Rows of the k best vectors for one query, ties to the smaller id."""
        size, read = min(len(bound), max(4 * k, 32)), np.zeros(0, np.int64)
        score = np.zeros(0, np.int64)
        while True:
            # The next exact vectors, best bound first; the share read doubles until it is certain.
            best = np.argpartition(-bound, size - 1)[:size] if size < len(bound) else np.arange(len(bound))
            new = np.setdiff1d(best, read, assume_unique=True)
            read, score = np.concatenate([read, new]), np.concatenate([score, self.exact[new] @ query])
            order = np.lexsort((ids[read], -score))[:k]
            left = size < len(bound)
            if not left or (len(order) == k and np.partition(-bound, size)[size] > -score[order[-1]]):
                return read[order]
            size = min(len(bound), 2 * size)


def top_k(queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k best candidates of each query by inner product.

    Both inputs have id (long) and vector (array<long>); a query never gets candidates with its own
    id. Returns query_id, rank (from 1), id and score; ties go to the smaller id, and there are fewer
    than k rows if there are fewer candidates. Only vectors of equal length are compared. Repeated ids
    among the queries count once (with the largest vector); repeated candidates are all ranked.
    Vectors that are null, empty or hold a null take no part. Scores must fit 64 bits.
    """
    spark = queries.sparkSession
    session.ship_package(spark)
    usable = "vector is not null and size(vector) > 0 and not exists(vector, x -> x is null)"

    def blocks(df: DataFrame, name: str) -> tuple[DataFrame, int]:
        n = max(1, -(-df.count() // block_rows))
        return df.withColumn(name, F.pmod(F.xxhash64("id", F.lit(name)), F.lit(n)).cast("int")), n

    asked = queries.filter(usable).groupBy("id").agg(F.max("vector").alias("vector"))
    asked, n_asked = blocks(asked, "q_block")
    given, n_given = blocks(candidates.filter(usable).select("id", "vector"), "c_block")
    asked = asked.withColumns({"c_block": F.explode(F.sequence(F.lit(0), F.lit(n_given - 1))), "is_query": F.lit(True)})
    given = given.withColumns({"q_block": F.explode(F.sequence(F.lit(0), F.lit(n_asked - 1))), "is_query": F.lit(False)})
    columns = ["q_block", "c_block", F.size("vector").alias("dims"), "is_query", "id", "vector"]
    both = asked.select(*columns).unionByName(given.select(*columns))

    def search(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        dims = key[2].as_py()
        is_query = rows["is_query"].to_numpy(zero_copy_only=False)
        values = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
        ids = rows["id"].to_numpy()
        ask, ask_ids, ids, values = values[is_query], ids[is_query], ids[~is_query], values[~is_query]
        out = ([], [], [])
        if len(ids) and len(ask):
            file = ApproximationFile(values)
            for start in range(0, len(ask), 256):
                bounds = file.bounds(ask[start:start + 256].astype(float))
                bounds[ask_ids[start:start + 256, None] == ids] = -np.inf
                for q, q_id, bound in zip(ask[start:start + 256], ask_ids[start:start + 256], bounds):
                    best = file.top(q, bound, ids, k + int(np.isinf(bound).sum()))
                    best = best[ids[best] != q_id][:k]
                    for column, value in zip(out, (np.full(len(best), q_id), ids[best], values[best] @ q)):
                        column.append(value)
        flat = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in out]
        return pa.table(dict(zip(("query_id", "id", "score"), flat)))

    found = both.groupBy("q_block", "c_block", "dims").applyInArrow(search, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding: query_id, rank, vec_id, score.

    Components are scaled to whole numbers, floor(256 * x), so scores are exact.
    """
    finite = "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    vectors = (corpus.read(spark, tables, "embeddings").filter(finite).select(
        F.col("vec_id").alias("id"), F.expr("transform(embedding, x -> floor(256 * double(x)))").alias("vector")))
    return (top_k(vectors.filter("id % 50 = 0"), vectors, 5)
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))
