"""Consecutive numbers for the rows of a large table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.text import saved

#: ``monotonically_increasing_id`` keeps the partition above these bits and the row below.
ROW_BITS = 33


def numbered(df: DataFrame, order: list[str], within: list[str] | None = None, into: str = "number") -> DataFrame:
    """``df`` with 0, 1, 2 and so on in ``into``, in the order of the columns ``order``, anew for each value of ``within``.

    The rows are range-partitioned, so that no task sees all rows of a group.  A
    row's number is its place in its partition plus the group's rows in earlier
    ones.  Columns are sorted ascending with nulls first; rows equal in all of
    them are numbered in any order.  A column named like ``into`` is replaced.
    """
    within = within or []
    df = df.drop(into)
    rows = df.repartitionByRange(*within, *order).sortWithinPartitions(*within, *order).withColumn("__at", F.monotonically_increasing_id())
    rows = saved(rows, "numbered").withColumn("__part", F.shiftright("__at", ROW_BITS))
    parts = rows.groupBy(*within, "__part").agg(F.count(F.lit(1)).alias("__n"), F.min("__at").alias("__first"))
    earlier = Window.partitionBy(*within).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*(F.col(c).alias(f"__group_{c}") for c in within), F.col("__part").alias("__in"), (F.coalesce(F.sum("__n").over(earlier), F.lit(0)) - F.col("__first")).alias("__shift"))
    same = F.col("__part") == F.col("__in")
    for c in within:
        same &= F.col(c).eqNullSafe(F.col(f"__group_{c}"))
    # One row for each partition and for each group: small at any size of the table.
    return rows.join(F.broadcast(parts), same).select(*df.columns, (F.col("__at") + F.col("__shift")).alias(into))
