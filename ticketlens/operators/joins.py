"""Join helpers: broadcasting only what has a proven size bound, and spreading small inputs.

Search hits are at most ``questions x k`` rows of a few numbers each, whatever
the size of the ticket table, so a lookup of hit text ships the hits to every
task and scans the ticket table where it lies, without shuffling its text.
The bound is checked before the hint is given; above it the join is left to
the planner (a shuffle join, possibly re-planned by adaptive execution).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes a hit row takes in a broadcast hash relation: ids, rank, distance, overhead.
HIT_ROW_BYTES = 96
# Largest relation this package asks Spark to broadcast.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def broadcast_bounded(df: DataFrame, max_rows: int | None, row_bytes: int = HIT_ROW_BYTES,
                      limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """``df`` marked for broadcast when ``max_rows * row_bytes`` is within the limit, else unchanged.

    ``max_rows`` must be a proven upper bound on the rows of ``df`` (for hits:
    the number of questions times k); ``None`` means no bound is known.
    """
    if max_rows is not None and max_rows * row_bytes <= limit_bytes:
        return F.broadcast(df)
    return df


def ensure_parallel(df: DataFrame) -> DataFrame:
    """Spread ``df`` over every core when it arrives in fewer partitions than cores.

    A small table stored as one file is read by one task; heavy per-row work
    (regular-expression chains, embedding) would then run on one core.  A
    large input already has more partitions than cores and is left as it is,
    so no shuffle is added at scale.  An input that already comes out of a
    shuffle has the shuffle's parallelism and is left as it is too; its
    partitions are not counted, since counting them would run the shuffle.
    """
    if "Exchange" in df._jdf.queryExecution().executedPlan().toString():
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
