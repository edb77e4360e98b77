"""Exact nearest-neighbour search of a table of questions against a vector index.

The question vectors are the small side: they are counted, and shipped to the
executors as a broadcast in blocks of at most ``max_block_bytes``.  The index is
never shuffled or collected: each task of its scan streams its part in Arrow
batches, scores every question of the block against every vector with one
matrix product, and keeps a running top-k per question.  Only ``k`` rows per
question leave a task.  They are merged in two steps, so that one question's
rows from thousands of tasks don't meet in one place.

Candidates come from the matrix-product form of the distance with a small
safety margin; each candidate's distance is then recomputed exactly as the
squared differences of the stored floats, in double, summed left to right,
so that reported distances and their order do not depend on BLAS.  Ties go
to the smaller item id, and a distance that isn't a number comes last.  A
question gets ``min(k, index size)`` hits.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.session import ship_package

DEFAULT_MAX_BLOCK_BYTES = 64 * 1024 * 1024
# Questions and vectors scored at once, so that a task's memory depends neither on
# the number of questions nor on the size of a batch: 8 MB for a matrix of scores.
_SCORED_QUESTIONS = 512
_SCORED_VECTORS = 2048
# Candidates rescored at once: 13 MB for each array of 384 doubles.
_MAX_RESCORED = 4096
# First-step merges per question.
_LANES = 64


class IndexMismatchError(ValueError):
    """The questions were embedded by another model or dimension than the index."""


def check_compatible(index_model: str | None, index_dim: int, query_model: str | None, query_dim: int) -> None:
    if query_dim != index_dim:
        raise IndexMismatchError(f"question vectors have {query_dim} dimensions, the index {index_dim}")
    if index_model is not None and query_model is not None and index_model != query_model:
        raise IndexMismatchError(f"questions embedded by {query_model!r}, the index by {index_model!r}")


def valid_vector(c: str, dim: int):
    """Non-null, exactly ``dim`` values, none of them null."""
    col = F.col(c)
    return col.isNotNull() & (F.size(col) == dim) & (F.size(F.array_compact(col)) == dim)


def sequential_sq_dist(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Row-wise squared distance, summed in double from left to right."""
    diff = q - x
    acc = np.zeros(diff.shape[0], dtype=np.float64)
    for j in range(diff.shape[1]):
        col = diff[:, j]
        acc += col * col
    return acc


def vectors_of(column: pa.Array, dim: int) -> np.ndarray:
    """One row per vector, in the type they are stored in."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def _top_k_rows(qi, dist, ids, k):
    """Indices of the k best rows per question: by (question, distance, id)."""
    order = np.lexsort((ids, dist, qi))
    qs = qi[order]
    starts = np.r_[0, np.flatnonzero(np.diff(qs)) + 1]
    group_start = np.repeat(starts, np.diff(np.r_[starts, len(qs)]))
    within = np.arange(len(qs)) - group_start
    return order[within < k]


def block_scorer(q_ids, q_vecs, k, dim, item_col, vec_col, payload_cols):
    """The per-task function: running top-k of one question block over index batches."""
    names = [item_col, *payload_cols]

    def score(batches):
        groups = [Best(q_vecs[lo:lo + _SCORED_QUESTIONS], k, lo, len(names)) for lo in range(0, len(q_ids), _SCORED_QUESTIONS)]
        for batch in batches:
            vectors = vectors_of(batch.column(vec_col), dim)
            columns = [batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in names]
            for at in range(0, len(vectors), _SCORED_VECTORS):
                part = slice(at, at + _SCORED_VECTORS)
                x = vectors[part].astype(np.float64)
                for group in groups:
                    group.add(x, [c[part] for c in columns])
        for group in groups:
            found = [pa.array(q_ids[group.question + group.first], pa.int64()), *[pa.array(c, pa.int64()) for c in group.columns], pa.array(group.distance, pa.float64())]
            yield pa.RecordBatch.from_arrays(found, ["query_id", *names, "distance"])

    return score


class Best:
    """The ``k`` nearest vectors so far for each of a few questions: ``question``, ``distance`` and id columns, by question and nearness."""

    def __init__(self, vectors: np.ndarray, k: int, first: int, n_columns: int):
        self.vectors, self.k, self.first = vectors, k, first
        self.question, self.distance = np.empty(0, np.int64), np.empty(0, np.float64)
        self.columns = [np.empty(0, np.int64)] * n_columns
        #: The distance of each question's k-th vector; infinite until there are k at finite distances.
        self.furthest = np.full(len(vectors), np.inf)

    def add(self, x: np.ndarray, columns: list[np.ndarray]) -> None:
        q = self.vectors.astype(np.float64)
        qn, xn = np.einsum("ij,ij->i", q, q), np.einsum("ij,ij->i", x, x)
        approx = q @ x.T
        approx *= -2.0
        approx += qn[:, None]
        approx += xn
        # A vector with a NaN is farther than any other, and so is one at an infinite distance.
        approx[~np.isfinite(approx)] = np.inf
        # A question with a NaN is as far from every vector, so all of them are candidates.
        margin = np.nan_to_num(1e-9 * (1.0 + qn + xn[np.isfinite(xn)].max(initial=0.0)), nan=np.inf)
        near = approx <= (self.furthest + margin)[:, None]
        if np.count_nonzero(near) > self.k * len(q) and self.k < len(x):
            kth = np.partition(approx, self.k - 1, axis=1)[:, self.k - 1]
            near &= approx <= (kth + margin)[:, None]
        qi, xi = np.nonzero(near)
        # Candidates become whole vectors here, so no more than a bounded number at once.
        for a in range(0, len(qi), _MAX_RESCORED):
            part_q, part_x = qi[a:a + _MAX_RESCORED], xi[a:a + _MAX_RESCORED]
            question = np.r_[self.question, part_q]
            distance = np.r_[self.distance, sequential_sq_dist(q[part_q], x[part_x])]
            merged = [np.r_[old, new[part_x]] for old, new in zip(self.columns, columns, strict=True)]
            best = _top_k_rows(question, distance, merged[0], self.k)
            self.question, self.distance, self.columns = question[best], distance[best], [c[best] for c in merged]
        if len(qi):
            found = np.bincount(self.question, minlength=len(q))
            last = self.distance[np.maximum(np.cumsum(found) - 1, 0)]
            self.furthest = np.where((found == self.k) & np.isfinite(last), last, np.inf)


def _block_arrays(table: pa.Table, dim: int):
    ids = table.column("query_id").to_numpy().astype(np.int64)
    return ids, vectors_of(table.column("query_vec"), dim)


def _blocked_search(questions: DataFrame, scan: DataFrame, make_runner, out_schema: T.StructType, *,
                    query_id: str, query_vec: str, dim: int, max_block_bytes: int, job: str) -> DataFrame | None:
    """Partial top-k rows of every question against ``scan``, question block by block.

    ``make_runner(ids, vecs)`` returns the ``mapInArrow`` function for one block
    of question vectors.  The questions are counted first (no vectors move).
    When they fit in one block of ``max_block_bytes`` they are collected and
    broadcast once, and the result stays lazy.  Otherwise the index scan is
    written once to the shared folder (so it is computed once, not once per
    block), the questions are written range-partitioned into blocks, and each
    block is collected, broadcast, searched and its partial top-k appended to
    a staging table before the next block is loaded: the driver holds one
    block at a time.  Returns None when no question has a valid vector.
    """
    spark = questions.sparkSession
    ship_package(spark)
    selected = questions.select(
        F.col(query_id).cast("long").alias("query_id"), F.col(query_vec).alias("query_vec")
    ).where(valid_vector("query_vec", dim))
    n = questions.count()
    per_block = max(1, max_block_bytes // (dim * 8))
    n_blocks = max(1, math.ceil(n / per_block))
    if n_blocks == 1:
        table = selected.toArrow()
        if table.num_rows == 0:
            return None
        ids, vecs = _block_arrays(table, dim)
        return scan.mapInArrow(make_runner(ids, vecs), out_schema)

    from ticketlens.session import new_run_dir, path_exists

    staging = new_run_dir(spark, job)
    scan.write.parquet(f"{staging}/index")
    stored_scan = spark.read.parquet(f"{staging}/index")
    (
        selected.repartitionByRange(n_blocks, "query_id")
        .withColumn("_block", F.spark_partition_id())
        .write.partitionBy("_block")
        .parquet(f"{staging}/questions")
    )
    searched = False
    for b in range(n_blocks):
        folder = f"{staging}/questions/_block={b}"
        if not path_exists(spark, folder):
            continue
        table = spark.read.parquet(folder).toArrow()
        if table.num_rows == 0:
            continue
        ids, vecs = _block_arrays(table, dim)
        stored_scan.mapInArrow(make_runner(ids, vecs), out_schema).write.mode("append").parquet(f"{staging}/partial")
        searched = True
    return spark.read.parquet(f"{staging}/partial") if searched else None


def best_hits(partial: DataFrame, k: int, item_col: str, payload_cols: Sequence[str] = ()) -> DataFrame:
    """The ``k`` nearest of every question's hits, ranked from 1."""
    order = [F.col("distance").asc(), F.col(item_col).asc()]
    lane = Window.partitionBy("query_id", "_lane").orderBy(*order)
    per_lane = partial.withColumn("_lane", F.spark_partition_id() % _LANES).withColumn("_place", F.row_number().over(lane))
    best = per_lane.where(F.col("_place") <= k)
    return (
        best.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)).cast("long"))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", item_col, *payload_cols, "distance")
    )


def _empty_hits(spark, item_col, payload_cols):
    schema = T.StructType(
        [T.StructField("query_id", T.LongType()), T.StructField("rank", T.LongType()),
         T.StructField(item_col, T.LongType())]
        + [T.StructField(c, T.LongType()) for c in payload_cols]
        + [T.StructField("distance", T.DoubleType())]
    )
    return spark.createDataFrame([], schema)


def knn_search(
    questions: DataFrame,
    index: DataFrame,
    k: int,
    *,
    query_id: str = "query_id",
    query_vec: str = "query_vec",
    item_col: str = "vec_id",
    vec_col: str = "embedding",
    payload_cols: Sequence[str] = ("row_id",),
    dim: int = 384,
    max_block_bytes: int = DEFAULT_MAX_BLOCK_BYTES,
) -> DataFrame:
    """Exact k nearest index rows for every question with a valid vector.

    Returns ``query_id, rank, <item_col>, <payload_cols>, distance`` with rank 1
    the nearest.  Questions without a valid vector give no rows.  Id and payload
    columns must be integers.
    """
    spark = index.sparkSession
    payload_cols = list(payload_cols)
    scan = index.where(valid_vector(vec_col, dim)).select(
        F.col(item_col).cast("long").alias(item_col),
        *[F.col(c).cast("long").alias(c) for c in payload_cols],
        F.col(vec_col),
    )
    out_schema = T.StructType(
        [T.StructField("query_id", T.LongType()), T.StructField(item_col, T.LongType())]
        + [T.StructField(c, T.LongType()) for c in payload_cols]
        + [T.StructField("distance", T.DoubleType())]
    )
    def make_runner(ids, vecs):
        block = spark.sparkContext.broadcast((ids, vecs))

        def run(batches):
            q_ids, q_vecs = block.value
            return block_scorer(q_ids, q_vecs, k, dim, item_col, vec_col, payload_cols)(batches)

        return run

    partial = _blocked_search(questions, scan, make_runner, out_schema, query_id=query_id, query_vec=query_vec,
                              dim=dim, max_block_bytes=max_block_bytes, job="exact-search")
    if partial is None:
        return _empty_hits(spark, item_col, payload_cols)
    return best_hits(partial, k, item_col, payload_cols)
