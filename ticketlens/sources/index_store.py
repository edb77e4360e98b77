"""The vector index as a table: validation, writing and loading.

An index is a Parquet table of an id, payload columns and an ``embedding``
column, with a small ``_index.json`` beside the data naming the embedder and
the dimension.  A search checks that metadata against the questions' embedder.

``current_vectors`` keeps a valid index out of a raw vector table that holds
rebuilds, older models, nulls and wrong lengths: one vector per ticket row,
the newest by build time (then by vector id).  The reduction is a
``groupBy(row_id)`` with ``max_by``, which combines map-side, so a row rebuilt
many times never gathers all its copies in one task.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators.knn import valid_vector
from ticketlens.session import read_text_file, write_text_file

META_FILE = "_index.json"
CURRENT_MODEL = "enc-a384-v2"
CURRENT_DIM = 384


@dataclass(frozen=True)
class IndexMeta:
    model: str
    dim: int


def rejection_reason(model: str, dim: int, vec_col: str = "embedding", model_col: str = "model"):
    """Why a stored vector cannot serve the index, or null when it can."""
    v = F.col(vec_col)
    return (
        F.when(F.col(model_col).isNull() | (F.col(model_col) != model), F.lit("model"))
        .when(v.isNull(), F.lit("null_vector"))
        .when(F.size(v) != dim, F.lit("dimension"))
        .when(F.size(F.array_compact(v)) != dim, F.lit("null_value"))
    )


def current_vectors(vectors: DataFrame, model: str = CURRENT_MODEL, dim: int = CURRENT_DIM) -> DataFrame:
    """One valid vector per ``row_id``: greatest ``built_at``, then greatest ``vec_id``.

    Vectors that are not unit length stay; ``row_id`` need not exist in tickets.
    """
    valid = vectors.where((F.col("model") == model) & valid_vector("embedding", dim))
    newest = valid.groupBy("row_id").agg(
        F.max_by(
            F.struct("vec_id", "built_at", "embedding"), F.struct("built_at", "vec_id")
        ).alias("v")
    )
    return newest.select("v.vec_id", "row_id", "v.built_at", "v.embedding")


def rejected_vectors(vectors: DataFrame, model: str = CURRENT_MODEL, dim: int = CURRENT_DIM) -> DataFrame:
    """Vectors that fail validation, with the reason (superseded rebuilds are not listed)."""
    return (
        vectors.withColumn("reason", rejection_reason(model, dim))
        .where(F.col("reason").isNotNull())
        .select("vec_id", "row_id", "model", "built_at", F.size("embedding").alias("dim"), "reason")
    )


def write_index(df: DataFrame, path: str, meta: IndexMeta, mode: str = "overwrite") -> None:
    """Write the index table and its metadata; the default mode is a full rebuild."""
    df.write.mode(mode).parquet(path)
    write_text_file(df.sparkSession, f"{path}/{META_FILE}", json.dumps(meta.__dict__))


def read_index_meta(spark: SparkSession, path: str) -> IndexMeta | None:
    text = read_text_file(spark, f"{path}/{META_FILE}")
    if text is None:
        return None
    raw = json.loads(text)
    return IndexMeta(model=raw["model"], dim=int(raw["dim"]))


def load_index(spark: SparkSession, path: str) -> tuple[DataFrame, IndexMeta | None]:
    """The stored index table and its metadata."""
    return spark.read.parquet(path), read_index_meta(spark, path)
