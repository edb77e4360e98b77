"""A table with one row per key, updated in place bucket by bucket.

The table is partitioned by a hash of the key.  An update reads only the buckets
that its keys fall in, merges them with the batch and replaces just these
partitions (Spark's dynamic partition overwrite).

Replacing partitions deletes files before their successors are in place.  So the
merged buckets are written beside the table first, and a marker names them until
they have been moved in.  If a run stops in between, the next update (or
``finish``) completes it from that copy.  Updates of one table must not overlap.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.session import delete_folder, path_exists, read_text_file, write_text_file

#: Buckets of a new table.  One bucket is written by one task, so take more for a table beyond about 50 GB.
BUCKETS = 64


def read(spark: SparkSession, root: str) -> DataFrame | None:
    """The table, or None before its first update."""
    return spark.read.parquet(f"{root}/rows").drop("bucket") if path_exists(spark, f"{root}/rows") else None


def finish(spark: SparkSession, root: str) -> None:
    """Move in the buckets of an update that has written its result but not replaced the old ones."""
    merged = read_text_file(spark, f"{root}/_pending")
    if merged:
        spark.read.parquet(merged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(f"{root}/rows")
        write_text_file(spark, f"{root}/_pending", "")


def update(spark: SparkSession, root: str, batch: DataFrame, merge: Callable[[DataFrame | None, DataFrame], DataFrame], key: str, buckets: int = BUCKETS) -> list[int]:
    """Replace the buckets of the batch's keys by ``merge(their rows now, batch)``; returns these buckets.

    ``merge`` gets None before the first update.  It must keep every key's row,
    if only as a mark that the key is gone, and give the same result when a
    batch comes twice.  ``buckets`` counts for a new table only.
    """
    finish(spark, root)
    known = read_text_file(spark, f"{root}/_buckets")
    if known is None:
        write_text_file(spark, f"{root}/_buckets", str(buckets))
    bucket = F.pmod(F.xxhash64(key), F.lit(int(known or buckets))).cast("int")
    touched = sorted(r.bucket for r in batch.select(bucket.alias("bucket")).distinct().collect())
    if not touched:
        return []
    now = None
    if path_exists(spark, f"{root}/rows"):
        now = spark.read.parquet(f"{root}/rows").where(F.col("bucket").isin(touched)).drop("bucket")
    merged = f"{root}/_merged/{uuid.uuid4().hex}"
    merge(now, batch).withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(merged)
    write_text_file(spark, f"{root}/_pending", merged)
    finish(spark, root)
    delete_folder(spark, merged)
    return touched
