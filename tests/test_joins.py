"""Bounded broadcasts and spreading of single-file inputs."""

from __future__ import annotations

import os

from ticketlens.operators.joins import BROADCAST_LIMIT_BYTES, HIT_ROW_BYTES, broadcast_bounded, ensure_parallel


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_within_the_bound(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        hits = spark.range(10).withColumnRenamed("id", "k")
        small_enough = big.join(broadcast_bounded(hits, 10), "k")
        assert "BroadcastHashJoin" in _plan(small_enough)
        too_big = big.join(broadcast_bounded(hits, BROADCAST_LIMIT_BYTES // HIT_ROW_BYTES + 1), "k")
        assert "BroadcastHashJoin" not in _plan(too_big)
        unknown = big.join(broadcast_bounded(hits, None), "k")
        assert "BroadcastHashJoin" not in _plan(unknown)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_spread_single_file_but_not_shuffled_input(spark, small_dir):
    cores = spark.sparkContext.defaultParallelism
    one_file = spark.read.parquet(os.path.join(small_dir, "tickets.parquet"))
    assert one_file.rdd.getNumPartitions() < cores
    assert ensure_parallel(one_file).rdd.getNumPartitions() == cores
    shuffled = one_file.groupBy("ticket_key").count()
    assert ensure_parallel(shuffled) is shuffled
