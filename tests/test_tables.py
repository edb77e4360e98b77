"""Profiles, versions, key conflicts and the insight log against brute force."""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

import bruteforce as B
from ticketlens.operators import versions
from ticketlens.operators import profile
from ticketlens.plans import insight_jobs, profile_jobs, ticket_jobs


def _columns(tables_dir):
    return pq.read_schema(os.path.join(tables_dir, "tickets.parquet")).names


def test_approximate_profiles(spark, tables_dir):
    rows = B.read(tables_dir, "tickets")
    names = _columns(tables_dir)
    got = {r["position"]: r for r in profile_jobs.approx_distinct_values(spark, tables_dir).collect()}
    for i, c in enumerate(names):
        exact = len({r[c] for r in rows if r[c] is not None})
        assert got[i + 1]["column_name"] == c
        assert abs(got[i + 1]["distinct_values"] - exact) <= 0.05 * exact
    lengths = sorted(len(r["description"] or "") for r in rows)
    n = len(lengths)
    for r in profile_jobs.approx_text_length_quantiles(spark, tables_dir).collect():
        positions = [i + 1 for i, v in enumerate(lengths) if v == r["length_at_p"]]
        assert positions and min(abs(p - r["p"] * n) for p in positions) <= 0.01 * n + 1


def _latest(rows):
    best = {}
    for r in rows:
        old = best.get(r["ticket_key"])
        if old is None or (r["updated_at"], r["row_id"]) > (old["updated_at"], old["row_id"]):
            best[r["ticket_key"]] = r
    return best


def test_merge_in_batches_any_order_is_idempotent(spark, tables_dir, tmp_path):
    t = spark.read.parquet(os.path.join(tables_dir, "tickets.parquet"))
    newer, older = t.where("row_id % 2 = 0"), t.where("row_id % 2 = 1")
    root = str(tmp_path / "by-key")
    ticket_jobs.merge_cleaned_batch(spark, root, newer, 8)
    ticket_jobs.merge_cleaned_batch(spark, root, older)
    ticket_jobs.merge_cleaned_batch(spark, root, older)  # a retried batch changes nothing
    got = sorted(ticket_jobs.read_cleaned_by_key(spark, root).collect())
    assert got == sorted(ticket_jobs.merge_cleaned_tickets(spark, tables_dir).collect())


def test_merge_never_lets_older_win(spark):
    # Made-up versions of two keys for the test.
    cols = "ticket_key string, updated_at long, row_id long, v string"
    target = spark.createDataFrame([("A", 5, 1, "new")], cols)
    late = spark.createDataFrame([("A", 3, 2, "old"), ("B", 1, 3, "b")], cols)
    got = {r["ticket_key"]: r["v"] for r in versions.merge_latest(target, late).collect()}
    assert got == {"A": "new", "B": "b"}


def test_key_conflicts(spark, tables_dir):
    rows = B.read(tables_dir, "tickets")
    groups = {}
    for r in rows:
        groups.setdefault(r["ticket_key"], []).append(r)
    want = {}
    for key, rs in groups.items():
        if len(rs) >= 2:
            distinct = {tuple((c, v) for c, v in r.items() if c != "row_id") for r in rs}
            times = [r["updated_at"] for r in rs]
            want[key] = (len(rs), len(distinct), min(times), max(times))
    got = {r["ticket_key"]: (r["rows"], r["distinct_versions"], r["first_updated"], r["last_updated"])
           for r in ticket_jobs.ticket_key_conflicts(spark, tables_dir).collect()}
    assert got == want


def _parse(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def test_insight_log_read_and_latest(spark, tables_dir):
    rows = B.read(tables_dir, "insight_log")
    got = sorted(((r["logged_at"], r["query"], r["insight"], r["valid"])
                  for r in insight_jobs.insight_log_read(spark, tables_dir).collect()), key=repr)
    want = sorted(((_parse(r["logged_at"]), r["query"], r["insight"], _parse(r["logged_at"]) is not None)
                   for r in rows), key=repr)
    assert got == want
    groups = {}
    for r in rows:
        t = _parse(r["logged_at"])
        if t is not None:
            groups.setdefault(r["query"].strip().lower(), []).append((t, r["insight"]))
    want_latest = {q: (max(v)[0], max(v)[1], len(v)) for q, v in groups.items()}
    got_latest = {r["question"]: (r["logged_at"], r["insight"], r["times_asked"])
                  for r in insight_jobs.insight_log_latest(spark, tables_dir).collect()}
    assert got_latest == want_latest


def test_insight_log_append(spark, tables_dir, tmp_path):
    old = B.read(tables_dir, "insight_log")
    questions = B.read(tables_dir, "questions")
    log = insight_jobs.insight_log_append(spark, tables_dir, str(tmp_path / "log")).collect()
    assert len(log) == len(old) + len(questions)
    added = [(r["logged_at"], r["query"], r["insight"]) for r in log]
    for r in old:  # every earlier row is still there, as it was
        added.remove((r["logged_at"], r["query"], r["insight"]))
    assert sorted((q for _, q, _ in added), key=repr) == sorted((r["query"] for r in questions), key=repr)
    stamps = {t for t, _, _ in added}
    assert len(stamps) == 1 and _parse(stamps.pop()) is not None


def test_versions_a_microsecond_apart_are_distinct(spark):
    df = spark.sql("""SELECT 'CAM-1' AS ticket_key, id AS row_id, timestamp_ntz'2024-05-01 10:00:00' + make_dt_interval(0, 0, 0, id / 1000000) AS updated_at
                      FROM range(2)""")
    assert profile.key_conflicts(df).collect()[0]["distinct_versions"] == 2
