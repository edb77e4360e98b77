"""Exact medians from counts by value, and the labels that resolved tickets are grouped by."""

from __future__ import annotations

import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ticketlens.plans import resolution_times as rt


@settings(max_examples=12, deadline=None)
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(-30, 60)), min_size=1, max_size=40), step=st.integers(1, 25))
def test_medians_equal_those_of_the_sorted_values(spark, rows, step):
    got = {r.g: (r.n, r["mean"], r["median"]) for r in rt.mean_and_median(spark.createDataFrame(rows, "g string, v long"), ["g"], "v", step).collect()}
    groups = {g: [v for h, v in rows if h == g] for g, _ in rows}
    assert got == {g: (len(v), pytest.approx(statistics.mean(v)), statistics.median(v)) for g, v in groups.items()}


def test_every_ticket_counts_once_under_each_factor(spark, tables_dir):
    rows = rt.resolution_time_drivers(spark, tables_dir).groupBy("factor").agg(F.sum("tickets").alias("n")).collect()
    assert len({r.n for r in rows}) == 1 and {r.factor for r in rows} == set(rt.FACTORS)


def test_labels(spark):
    stores = {" 0087 ": "87", "87.0": "87", "0000": "0", "N/A": "", None: "", " Null": "", "0a7": "0a7", "12.00": "12.00", "007.0": "7", "100": "100", " NA\n": "", "0.0": "0"}
    df = spark.createDataFrame([(s,) for s in stores], "store_number string").withColumn("priority", F.col("store_number"))
    found = {r[0]: (r[1], r[2]) for r in df.select("store_number", rt.label_value("store_number"), rt.label_value("priority")).collect()}
    assert {s: value for s, (value, _) in found.items()} == stores
    assert found[" 0087 "][1] == "0087"


def test_hours_pass_alike_in_every_time_zone(spark, small_dir):
    rows = lambda: sorted(tuple(r) for r in rt.resolution_time_drivers(spark, small_dir).collect())
    before, zone = rows(), spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        assert rows() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
