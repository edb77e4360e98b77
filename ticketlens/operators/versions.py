"""Newest version per key, and upserts that never let an older version win.

``latest_versions`` is a ``groupBy(key)`` with ``max_by`` over the whole row,
ordered by ``(updated_at, row_id)``.  ``max_by`` combines map-side, so each task
ships at most one row per key, however many versions a hot key has.  The same
reduction is the merge: the target and a batch are unioned and reduced again,
which is idempotent (re-running a batch changes nothing) and order-free (an
older version arriving late never replaces a newer one).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str = "ticket_key",
                    order_cols: Sequence[str] = ("updated_at", "row_id")) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_cols``; columns unchanged."""
    others = [c for c in df.columns if c != key]
    reduced = df.groupBy(key).agg(
        F.max_by(F.struct(*others), F.struct(*order_cols)).alias("_latest")
    )
    return reduced.select(key, *[F.col(f"_latest.{c}").alias(c) for c in others])


def merge_latest(target: DataFrame, batch: DataFrame, key: str = "ticket_key",
                 order_cols: Sequence[str] = ("updated_at", "row_id")) -> DataFrame:
    """The target after upserting ``batch`` by ``key``; the newer version wins."""
    return latest_versions(target.unionByName(batch.select(*target.columns)), key, order_cols).select(
        *target.columns
    )
