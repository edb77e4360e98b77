"""Profiling a table: missing values, text lengths, counts, distinct values, quantiles.

Each profile is a single aggregation pass over the input (partial
aggregates combine map-side, so the shuffle carries one row per task),
unpivoted afterwards into one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _unpivot(wide: DataFrame, names: Sequence[str], value_cols: dict[str, Sequence[str]]) -> DataFrame:
    """One row per name: ``position, column_name`` and one value per entry of ``value_cols``."""
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("long").alias("position"),
                F.lit(name).alias("column_name"),
                *[F.col(cols[i]).alias(out) for out, cols in value_cols.items()],
            )
            for i, name in enumerate(names)
        ]
    )
    return wide.select(F.inline(rows))


def profile_columns(df: DataFrame) -> DataFrame:
    """``position, column_name, null_count`` for every column, in table order."""
    names = df.columns
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(names)])
    return _unpivot(wide, names, {"null_count": [f"n{i}" for i in range(len(names))]})


def profile_text_length(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, mean_length``: mean length in characters, a null counting as 0.

    Columns absent from ``df`` are skipped.
    """
    present = [c for c in cols if c in df.columns]
    wide = df.agg(
        *[F.avg(F.length(F.coalesce(F.col(c), F.lit("")))).alias(f"m{i}") for i, c in enumerate(present)]
    )
    return _unpivot(wide, present, {"mean_length": [f"m{i}" for i in range(len(present))]}).select(
        "column_name", F.col("mean_length").cast("double")
    )


def _sketchable(df: DataFrame, c: str):
    """The column in a type the HLL sketch takes, one-to-one with its values.

    The sketch ignores empty strings, so text gets a one-character prefix;
    integers go in as they are and other types as prefixed text.
    """
    kind = df.schema[c].dataType.typeName()
    if kind in ("long", "integer"):
        return F.col(c)
    return F.concat(F.lit("v"), F.col(c).cast("string"))


def approx_distinct_values(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """``position, column_name, distinct_values``: HyperLogLog estimates of distinct non-null values.

    Uses compact binary HLL sketches (``hll_sketch_agg``; relative standard
    error about 1.04 / sqrt(2^lg_config_k), 0.8% by default) that merge
    map-side.  A sketch is a few kilobytes whatever the column holds.
    """
    names = df.columns
    wide = df.agg(
        *[
            F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(df, c), lg_config_k)).alias(f"d{i}")
            for i, c in enumerate(names)
        ]
    )
    out = _unpivot(wide, names, {"distinct_values": [f"d{i}" for i in range(len(names))]})
    return out.select("position", "column_name", F.col("distinct_values").cast("long"))


def approx_length_quantiles(df: DataFrame, col: str, levels: Sequence[float] = (0.25, 0.5, 0.75, 0.99),
                            accuracy: int = 10_000) -> DataFrame:
    """``p, length_at_p``: approximate quantiles of a text column's length, null as 0."""
    length = F.length(F.coalesce(F.col(col), F.lit("")))
    wide = df.agg(F.percentile_approx(length, list(levels), accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in levels]).alias("p"), F.col("q").alias("v"))
    return wide.select(F.inline(pairs)).select(
        F.col("p").cast("double").alias("p"), F.col("v").cast("long").alias("length_at_p")
    )


def preview_rows(df: DataFrame, n: int = 5, order_by: str = "row_id") -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a top-k, not a full sort)."""
    return df.orderBy(order_by).limit(n)


# JSON writes milliseconds by default, which would make close versions equal.
MICROSECONDS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def key_conflicts(df: DataFrame, key: str = "ticket_key", id_col: str = "row_id",
                  time_col: str = "updated_at") -> DataFrame:
    """Keys on two or more rows: ``rows``, ``distinct_versions`` (ignoring ``id_col``) and time range.

    Versions are compared by a SHA-256 of the row as JSON (an injective text
    form in which a null field is absent), so only 32 bytes per row are
    shuffled, never the texts.  Both aggregations combine map-side, so a key
    carried by a large share of the rows does not gather them in one task.
    """
    content = [c for c in df.columns if c != id_col]
    versions = df.groupBy(key, F.sha2(F.to_json(F.struct(*content), MICROSECONDS), 256).alias("_v")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(time_col).alias("_lo"), F.max(time_col).alias("_hi")
    )
    return (
        versions.groupBy(key)
        .agg(
            F.sum("_n").cast("long").alias("rows"),
            F.count(F.lit(1)).cast("long").alias("distinct_versions"),
            F.min("_lo").alias("first_updated"),
            F.max("_hi").alias("last_updated"),
        )
        .where(F.col("rows") >= 2)
    )


def vector_stats(vectors: DataFrame, group_col: str = "model", vec_col: str = "embedding",
                 id_col: str = "row_id") -> DataFrame:
    """Per embedder: vectors, null vectors, least and greatest length, distinct rows."""
    dim = F.when(F.col(vec_col).isNotNull(), F.size(vec_col))
    return vectors.groupBy(group_col).agg(
        F.count(F.lit(1)).cast("long").alias("vectors"),
        F.count_if(F.col(vec_col).isNull()).cast("long").alias("null_vectors"),
        F.min(dim).cast("int").alias("min_dim"),
        F.max(dim).cast("int").alias("max_dim"),
        F.count_distinct(id_col).cast("long").alias("distinct_rows"),
    )
