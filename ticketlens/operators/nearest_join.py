"""The nearest rows of one table for every row of another, when both grow.

An exhaustive search compares all pairs, and broadcasting one side stops working
once both are large.  Here both sides are dealt to the same coarse lists, the
cells around k-means centres, and only rows that meet in a list are compared.
A row of the right side lies in one list.  A row of the left side visits the
lists whose centres are nearest to it.  How many it takes is measured: for a
sample of left rows the true neighbours are found by exact search, and rows
visit as many lists as those needed.

Both sides of a list are cut into slices of bounded size, and every pair of
slices is one task's work, so a crowded list is shared by many tasks.  Of right
rows with equal vectors only the first ``k`` can ever be hits, so copies are
dropped before they are dealt.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.operators import knn
from ticketlens.session import new_run_dir, ship_package

#: Right rows a list has on average, until there are ``MOST_LISTS`` lists.
ROWS_PER_LIST = 256
#: A left row is sent once to each list it visits.  In a crowd of rows that are all about
#: as far apart, neighbours lie in any of its lists, so with lists of a fixed size every row
#: would be sent more often the larger the crowd grows.
MOST_LISTS = 64
#: Rows of one side that a task compares with as many of the other: 50 MB of 384 floats each.
SLICE_ROWS = 32_768
#: Rows whose nearest lists are looked up at once.
PLACED_ROWS = 2048
#: Rows that the centres are fitted on, and left rows whose true neighbours are looked up.
FITTED_ROWS = 50_000
MEASURED_ROWS = 400
#: Share of the true neighbours that must lie in the lists visited.
RECALL = 0.97


def sample(df: DataFrame, id_col: str, rows: int, total: int) -> DataFrame:
    """About ``rows`` of ``total`` rows, always the same ones."""
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(max(1, total // rows))) == 0)


def first_copies(df: DataFrame, k: int) -> DataFrame:
    """The ``k`` smallest ids of each distinct vector."""
    same = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    return df.withColumn("_copy", F.row_number().over(same)).where(F.col("_copy") <= k).drop("_copy")


def fit_centres(rows: DataFrame, n_lists: int) -> np.ndarray:
    finite = rows.where(F.forall("vector", lambda x: F.abs(x) < float("inf")))
    model = KMeans(k=n_lists, seed=7, maxIter=10, initMode="random", featuresCol="vector").fit(finite.select(array_to_vector("vector").alias("vector")))
    return np.asarray(model.clusterCenters(), np.float64)


def list_order(vectors: np.ndarray, centres: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` nearest lists of each vector, nearest first."""
    norms, found = np.einsum("ij,ij->i", centres, centres), np.empty((len(vectors), min(most, len(centres))), np.int32)
    for at in range(0, len(vectors), PLACED_ROWS):
        part = np.nan_to_num(vectors[at:at + PLACED_ROWS].astype(np.float64), posinf=0, neginf=0)
        found[at:at + PLACED_ROWS] = np.argsort(norms - 2 * part @ centres.T, axis=1, kind="stable")[:, :most]
    return found


def deal(df: DataFrame, centres: np.ndarray, visits: int) -> DataFrame:
    """One row (``id``, ``vector``, ``list``) for each of a row's ``visits`` nearest lists."""
    shared = df.sparkSession.sparkContext.broadcast(centres)

    def rows(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            lists = list_order(knn.vectors_of(batch.column("vector"), shared.value.shape[1]), shared.value, visits)
            ends = np.arange(len(lists) + 1, dtype=np.int32) * lists.shape[1]
            yield batch.append_column("lists", pa.ListArray.from_arrays(pa.array(ends), pa.array(lists.ravel())))

    found = df.select("id", "vector").mapInArrow(rows, "id long, vector array<float>, lists array<int>")
    return found.select("id", "vector", F.explode("lists").alias("list"))


def lists_needed(left: DataFrame, right: DataFrame, dealt: DataFrame, centres: np.ndarray, k: int, recall: float) -> int:
    """How many of its nearest lists a left row has to visit so that they hold ``recall`` of its true neighbours."""
    dim = centres.shape[1]
    left = left.where(F.forall("vector", lambda x: F.abs(x) < float("inf")))
    hits = knn.knn_search(left, right, k, query_id="id", query_vec="vector", item_col="id", vec_col="vector", payload_cols=(), dim=dim)
    # At most MEASURED_ROWS x k rows of two numbers, and the measured vectors.
    placed = hits.join(dealt.select("id", "list"), "id").select("query_id", "list").toArrow()
    if not placed.num_rows:
        return 1
    asked = left.select("id", "vector").toArrow()
    order = dict(zip(asked.column("id").to_pylist(), list_order(knn.vectors_of(asked.column("vector"), dim), centres, len(centres))))
    needed = sorted(int(np.flatnonzero(order[q] == at)[0]) + 1 for q, at in zip(*(column.to_pylist() for column in placed.columns)))
    return needed[math.ceil(recall * len(needed)) - 1]


def meet(left: DataFrame, right: DataFrame, k: int, dim: int) -> DataFrame:
    """The ``k`` nearest right rows in each list that a left row visits."""
    cut = lambda df, name: df.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / SLICE_ROWS).cast("int").alias(name))
    # One row for each list.
    cuts = F.broadcast(cut(left, "left_cuts").join(cut(right, "right_cuts"), "list"))
    own = lambda name: F.pmod(F.xxhash64("id"), F.col(name)).cast("int")
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    keys = ["list", "left_slice", "right_slice"]
    left = left.join(cuts, "list").withColumn("left_slice", own("left_cuts")).withColumn("right_slice", every("right_cuts"))
    right = right.join(cuts, "list").withColumn("right_slice", own("right_cuts")).withColumn("left_slice", every("left_cuts"))

    found = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("distance", pa.float64())])

    def compare(a: pa.Table, b: pa.Table) -> pa.Table:
        asked = a.column("id").to_numpy(), knn.vectors_of(a.column("vector"), dim)
        score = knn.block_scorer(*asked, k, dim, "id", "vector", ())
        return pa.Table.from_batches(score(b.select(["id", "vector"]).to_batches()), found)

    columns = [*keys, "id", "vector"]
    return left.select(columns).groupBy(keys).cogroup(right.select(columns).groupBy(keys)).applyInArrow(compare, "query_id long, id long, distance double")


def nearest_join(left: DataFrame, right: DataFrame, k: int, *, left_id: str, right_id: str, left_vec: str = "embedding", right_vec: str = "embedding",
                 dim: int = 384, n_lists: int | None = None, recall: float = RECALL) -> DataFrame:
    """``min(k, right rows)`` of the nearest right rows for each left row: ``query_id, rank, <right_id>, distance``.

    Ids are unique integers.  Distances are exact, squared and summed in double;
    ties go to the smaller id.  Nearly all true neighbours are found (``recall``
    sets the share to aim at), and a row whose lists hold too few right rows is
    searched exhaustively.  Rows without a valid vector take no part.
    """
    spark = left.sparkSession
    ship_package(spark)
    out = new_run_dir(spark, "nearest-join")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    def vectors(df: DataFrame, id_col: str, vec_col: str) -> DataFrame:
        return df.where(knn.valid_vector(vec_col, dim)).select(F.col(id_col).cast("long").alias("id"), F.col(vec_col).cast("array<float>").alias("vector"))

    left = written(vectors(left, left_id, left_vec), "left")
    right = written(first_copies(vectors(right, right_id, right_vec), k), "right")
    total, asked = right.count(), left.count()
    n_lists = n_lists or min(MOST_LISTS, -(-total // ROWS_PER_LIST))
    if n_lists > 1:
        centres = fit_centres(sample(right, "id", max(FITTED_ROWS, 10 * n_lists), total), n_lists)
        dealt = written(deal(right, centres, 1), "lists")
        visits = lists_needed(sample(left, "id", MEASURED_ROWS, asked), right, dealt, centres, k, recall)
    else:
        centres, visits = np.zeros((1, dim)), 1
        dealt = right.withColumn("list", F.lit(0))
    hits = written(knn.best_hits(meet(deal(left, centres, visits), dealt, k, dim), k, "id"), "hits")
    complete = hits.where(F.col("rank") == min(k, total)).select(F.col("query_id").alias("id"))
    short = left.join(complete, "id", "left_anti")
    rest = knn.knn_search(short, right, k, query_id="id", query_vec="vector", item_col="id", vec_col="vector", payload_cols=(), dim=dim)
    found = hits.join(complete.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(rest)
    return found.select("query_id", "rank", F.col("id").alias(right_id), "distance")
