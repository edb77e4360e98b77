"""Tables updated by key: only touched buckets change, and a stopped run loses nothing."""

from __future__ import annotations

import datetime as dt
import glob
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketlens.operators import cleaning, versions
from ticketlens.sources import keyed_table


def newest(now, new):
    return versions.latest_versions(new if now is None else now.unionByName(new), "k", ("v",))


def files(root):
    return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{root}/rows/bucket=*/*.parquet")}


def test_an_update_rewrites_only_the_buckets_of_its_keys(spark, tmp_path):
    root = str(tmp_path / "t")
    table = spark.range(500).select(F.col("id").alias("k"), F.lit(1).alias("v"))
    assert len(keyed_table.update(spark, root, table, newest, "k", buckets=16)) == 16
    before = files(root)
    touched = keyed_table.update(spark, root, spark.createDataFrame([(7, 2), (900, 1)], "k long, v int"), newest, "k")
    assert 1 <= len(touched) <= 2
    changed = {path.split("bucket=")[1].split("/")[0] for path in set(before) ^ set(files(root))}
    assert changed == {str(b) for b in touched}
    rows = {r.k: r.v for r in keyed_table.read(spark, root).collect()}
    assert rows == {k: 2 if k == 7 else 1 for k in [*range(500), 900]}
    assert keyed_table.update(spark, root, table.limit(0), newest, "k") == []
    assert os.listdir(f"{root}/_merged") == []


def test_a_run_stopped_while_it_replaces_buckets_is_completed(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "t")
    rows = lambda v: spark.range(100).select(F.col("id").alias("k"), F.lit(v).alias("v"))
    keyed_table.update(spark, root, rows(1), newest, "k", buckets=4)
    finish = keyed_table.finish

    def stop(spark, root):
        if os.path.exists(f"{root}/_merged") and os.listdir(f"{root}/_merged"):
            # The old files of a bucket are gone, and the new ones aren't there yet.
            for path in glob.glob(f"{root}/rows/bucket=1/*"):
                os.remove(path)
            raise RuntimeError("stopped")
        finish(spark, root)

    monkeypatch.setattr(keyed_table, "finish", stop)
    with pytest.raises(RuntimeError):
        keyed_table.update(spark, root, rows(2), newest, "k")
    monkeypatch.setattr(keyed_table, "finish", finish)
    keyed_table.update(spark, root, spark.createDataFrame([(5, 3)], "k long, v int"), newest, "k")
    assert {r.k: r.v for r in keyed_table.read(spark, root).collect()} == {k: 3 if k == 5 else 2 for k in range(100)}


def same(got, want):
    assert {k: r[:4] for k, r in got.items()} == {k: r[:4] for k, r in want.items()}
    assert all(np.array_equal(r.embedding, want[k].embedding) for k, r in got.items())
