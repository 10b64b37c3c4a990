"""Approximate nearest neighbours by largest inner product.

Vectors get one more component that brings all of them to the same length, so
that the largest inner product is the smallest distance.  Each of several
tables hashes a vector by a few random projections cut into steps.  A query
visits its own bucket and then neighbouring ones, in the order of how likely
they are to hold near vectors; what the buckets of all tables offer is ranked
by exact inner products of the original vectors.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.tables import stored

TABLES = 4
# The fewest buckets a query visits in a table; they grow until the neighbours of a sample are found.
PROBES = 12
RECALL = 0.95
SAMPLED_QUERIES = 200
STEP = 2.0
# With this many rows to a bucket, the projections per table grow with the logarithm of the rows.
BUCKET_ROWS = 500
# Queries whose buckets are chosen at a time.
TOGETHER = 512
# A bucket is searched in lots of this many vectors, and against as many queries at a time.
LOT = 2048


def usable_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, v): vectors of doubles without the null, zero and non-finite ones."""
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("v")).where(
        F.coalesce(finite & F.exists("v", lambda x: x != 0), F.lit(False))
    )


def _square(v: str) -> Column:
    return F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x)


class Projections:
    """The random projections of one index, the same in every task."""

    def __init__(self, dimensions: int, per_table: int, longest: float, tables: int, probes: int, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.longest, self.tables, self.per_table = longest, tables, per_table
        self.directions = rng.normal(size=(dimensions + 1, tables * per_table)) / STEP
        self.shift = rng.uniform(0, 1, tables * per_table)
        steps = np.array(list(itertools.islice(self._steps(per_table), 4 * probes + 1)))
        self.steps, self.probes = steps.reshape(-1, per_table), probes

    @staticmethod
    def _steps(n: int) -> Iterator[tuple[int, ...]]:
        """Moves to neighbouring buckets, those that change fewest projections first."""
        for changed in range(n + 1):
            for where in itertools.combinations(range(n), changed):
                for signs in itertools.product((-1, 1), repeat=changed):
                    move = [0] * n
                    for i, sign in zip(where, signs, strict=True):
                        move[i] = sign
                    yield tuple(move)

    def _places(self, vectors: np.ndarray, is_query: bool) -> np.ndarray:
        scaled = vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) if is_query else self.longest)
        rest = np.zeros(len(vectors)) if is_query else np.sqrt(np.maximum(0, 1 - (scaled**2).sum(1)))
        return np.column_stack([scaled, rest]) @ self.directions + self.shift

    def _name(self, steps: np.ndarray, table: int) -> np.ndarray:
        name = np.full(steps.shape[:-1], table + 1, np.int64)
        for j in range(self.per_table):
            name = name * np.int64(1_000_003) + steps[..., j]
        return name

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        found = np.floor(self._places(vectors, False)).astype(np.int64)
        cut = found.reshape(len(vectors), self.tables, self.per_table)
        return np.column_stack([self._name(cut[:, t], t) for t in range(self.tables)])

    def visits(self, vectors: np.ndarray) -> np.ndarray:
        """The buckets that each query visits: in each table the likeliest ``probes``."""
        parts = [self._visits(vectors[i : i + TOGETHER]) for i in range(0, len(vectors), TOGETHER)]
        return np.concatenate(parts)

    def _visits(self, vectors: np.ndarray) -> np.ndarray:
        places = self._places(vectors, True).reshape(len(vectors), self.tables, self.per_table)
        own = np.floor(places)
        inside = places - own
        found = []
        for t in range(self.tables):
            # A move costs the squared distance to the border that it crosses.
            costs = np.stack([inside[:, t] ** 2, np.zeros_like(inside[:, t]), (1 - inside[:, t]) ** 2])
            total = sum(
                (costs[self.steps[:, j] + 1, :, j].T for j in range(self.per_table)), np.zeros((len(vectors), len(self.steps)))
            )
            best = np.argsort(total, axis=1, kind="stable")[:, : self.probes]
            found.append(self._name(own[:, t, None, :].astype(np.int64) + self.steps[best], t))
        return np.column_stack(found)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _nearest(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` best of a few vectors, ties to the smaller id."""
    q, v = _matrix(queries["q"].combine_chunks()), _matrix(vectors["v"].combine_chunks())
    q_ids, v_ids = queries["query_id"].to_numpy(), vectors["vec_id"].to_numpy()
    rough = q @ v.T
    rough[q_ids[:, None] == v_ids] = -np.inf
    least = np.partition(rough, -k, axis=1)[:, -k] if rough.shape[1] > k else np.full(len(q), -np.inf)
    slack = 1e-9 * (1 + np.abs(np.where(np.isinf(least), 0, least)))
    row, col = np.nonzero((rough > -np.inf) & (rough >= (least - slack)[:, None]))
    # Products are summed in a fixed order, so that equal vectors get equal scores everywhere.
    score = np.zeros(len(row))
    for j in range(q.shape[1]):
        score += q[row, j] * v[col, j]
    order = np.lexsort((v_ids[col], -score, row))
    row, col, score = row[order], col[order], score[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    kept = rank < k
    return pa.table({"query_id": q_ids[row[kept]], "vec_id": v_ids[col[kept]], "score": score[kept]})


def _search(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Rank what shares a ``bucket``, a column of both inputs.

    A bucket's vectors are dealt into lots and its queries go to every lot, so a
    bucket with very many vectors is searched by many tasks.
    """
    sizes = vectors.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / LOT).cast("int").alias("lots"))
    dealt = vectors.join(sizes, "bucket").withColumn("lot", F.pmod(F.xxhash64("vec_id"), F.col("lots")))
    asked = queries.join(sizes, "bucket").withColumn("lot", F.explode(F.sequence(F.lit(0), F.col("lots") - 1)))
    lot = F.col("lot").cast("int")
    asked = asked.select(F.col("bucket").alias("b"), lot.alias("l"), F.col("vec_id").alias("query_id"), F.col("v").alias("q"))
    dealt = dealt.select("bucket", lot.alias("lot"), "vec_id", "v")

    def rank(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [_nearest(left.slice(i, LOT), right, k) for i in range(0, left.num_rows if right.num_rows else 0, LOT)]
        empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return pa.concat_tables([empty, *found])

    pairs = (
        asked.groupBy("b", "l")
        .cogroup(dealt.groupBy("bucket", "lot"))
        .applyInArrow(rank, "query_id long, vec_id long, score double")
    )
    # The same pair can come from several tables; equal ranks keep its copies until distinct() drops them.
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.withColumn("rank", F.dense_rank().over(best)).where(F.col("rank") <= k).distinct().select(
            "query_id", "rank", "vec_id", "score"
        )
    )


def _reaching(index, queries: np.ndarray, neighbours: np.ndarray, probes: int, moves: int) -> Projections | None:
    """The index with the fewest probes, doubled from ``probes``, that finds enough of the pairs (query, neighbour).

    None if even all ``moves`` to neighbouring buckets find too few.
    """
    while True:
        found = index(probes)
        if not len(queries):
            return found
        asked, where = np.unique(queries, axis=0, return_inverse=True)
        visited, held = found.visits(asked), found.buckets(neighbours)
        met = [np.isin(own, visited[i]).any() for own, i in zip(held, where.ravel(), strict=True)]
        if np.mean(met) >= RECALL:
            return found
        if probes >= moves:
            return None
        probes *= 2


def nearest_neighbours(
    rows: DataFrame, every: int = 20, k: int = 20, tables: int = TABLES, probes: int = PROBES
) -> DataFrame:
    """The ``k`` nearest found of each row whose vec_id is divisible by ``every``.

    One row per neighbour: query_id, rank from 1, vec_id, score.  Vectors that
    are null, zero, of another length than most, or hold null or non-finite
    components take no part.  Rows with the query's own id are not its neighbours, and repeated rows count
    once.  How many buckets a query visits follows from the true neighbours of
    some queries.  Queries for which the buckets offer fewer than ``k`` are
    compared with all vectors.
    """
    vectors = stored(usable_vectors(rows), "vectors")
    usual = F.mode(F.size("v"), True)
    components = vectors.agg(usual).first()[0] or 0
    vectors = vectors.where(F.size("v") == components)
    facts = (*vectors.agg(F.count(F.lit(1)), F.max(_square("v"))).first(), components)
    queries = vectors.where(F.col("vec_id") % every == 0)

    def compared_with_all(asked: DataFrame) -> DataFrame:
        return _search(asked.withColumn("bucket", F.lit(0)), vectors.withColumn("bucket", F.lit(0)), k)

    per_table = round(math.log(max(1, facts[0] / BUCKET_ROWS), 3))
    if per_table == 0:
        return compared_with_all(queries)
    sample = stored(queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLED_QUERIES), "sampled-queries")
    true = stored(compared_with_all(sample).select("query_id", "vec_id"), "sampled-neighbours")
    pairs = (
        vectors.join(F.broadcast(true), "vec_id")
        .select("query_id", F.col("v").alias("near"))
        .join(F.broadcast(sample.select(F.col("vec_id").alias("query_id"), "v")), "query_id")
        .select("v", "near")
        .toArrow()
    )
    asked, near = (_matrix(pairs[c].combine_chunks()) if pairs.num_rows else np.empty((0, facts[2])) for c in ("v", "near"))
    index = _reaching(
        lambda n: Projections(facts[2], per_table, math.sqrt(facts[1]), tables, n), asked, near, probes, 3**per_table
    )
    if index is None:
        return compared_with_all(queries)

    def in_buckets(df: DataFrame, places) -> DataFrame:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    found = places(_matrix(batch["v"]))
                    lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, found.shape[1], np.int32), found.ravel())
                    yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["v"], lists], ["vec_id", "v", "buckets"])

        placed = df.mapInArrow(add, "vec_id long, v array<double>, buckets array<long>")
        return placed.select("vec_id", "v", F.explode(F.array_distinct("buckets")).alias("bucket"))

    found = stored(_search(in_buckets(queries, index.visits), in_buckets(vectors, index.buckets), k), "neighbours")
    full = found.groupBy("query_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k)
    short = queries.join(full, queries.vec_id == full.query_id, "left_anti")
    if short.isEmpty():
        return found
    return found.join(full, "query_id", "left_semi").unionByName(compared_with_all(short))
