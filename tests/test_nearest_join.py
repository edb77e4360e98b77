"""The join of nearest rows, and the resolutions suggested with it, against brute force."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pytest

import bruteforce as B
from ticketlens.operators import nearest_join as nj
from ticketlens.plans import search_jobs


def solved_and_open(tables_dir):
    """Newest version of each ticket with its vector, split by whether it has a resolution."""
    newest, index = {}, B.current_index(tables_dir)
    for r in B.read(tables_dir, "tickets"):
        old = newest.get(r["ticket_key"])
        if old is None or (r["updated_at"], r["row_id"]) > (old["updated_at"], old["row_id"]):
            newest[r["ticket_key"]] = r
    rows = [r for r in newest.values() if r["row_id"] in index]
    solved = sorted((r for r in rows if (r["resolution"] or "").strip()), key=lambda r: r["row_id"])
    return solved, [r for r in rows if not (r["resolution"] or "").strip()], index


def as_matrix(rows, index):
    return np.array([index[r["row_id"]][2] for r in rows], np.float32).astype(np.float64).reshape(-1, B.DIM)


@pytest.mark.parametrize("folder,n_lists", [("odd", None), ("sf0.01", None), ("sf0.1", 24)])
def test_suggested_resolutions(spark, data_root, folder, n_lists):
    tables_dir = os.path.join(data_root, folder)
    solved, unsolved, index = solved_and_open(tables_dir)
    if n_lists is None:
        found = search_jobs.suggest_ticket_resolutions(spark, tables_dir)
    else:
        rows = [(r["row_id"], r["ticket_key"], r["resolution"], index[r["row_id"]][2]) for r in solved + unsolved]
        tickets = spark.createDataFrame(rows, "row_id long, ticket_key string, resolution string, embedding array<float>")
        found = search_jobs.suggest_resolutions(tickets, n_lists=n_lists)
    got = {}
    for r in found.collect():
        got.setdefault(r["ticket_key"], []).append(r)
    known, matrix, recalls = {r["ticket_key"]: k for k, r in enumerate(solved)}, as_matrix(solved, index), []
    assert set(got) == ({r["ticket_key"] for r in unsolved} if solved else set())
    for ticket, vector in zip(unsolved, as_matrix(unsolved, index)):
        if not solved:
            break
        distances = ((matrix - vector) ** 2).sum(1)
        hits = sorted(got[ticket["ticket_key"]], key=lambda r: r["rank"])
        places = [known[r["solved_key"]] for r in hits]
        assert len(set(places)) == min(3, len(solved)) and [r["rank"] for r in hits] == list(range(1, len(hits) + 1))
        assert [r["distance"] for r in hits] == pytest.approx(distances[places], abs=1e-9, nan_ok=True)
        assert [r["resolution"] for r in hits] == [solved[k]["resolution"] for k in places]
        furthest = np.sort(distances)[len(hits) - 1]
        recalls.append(np.mean(~(distances[places] > furthest + 1e-9)))
    assert not recalls or np.mean(recalls) >= (0.9 if n_lists else 1)


@pytest.fixture
def clustered(spark):
    """3,000 right rows around 30 centres, a third of them copies of one vector, and 900 left rows."""
    random = np.random.default_rng(5)
    centres = random.normal(size=(30, 12)) * 4
    right = (centres[random.integers(0, 30, 3000)] + random.normal(size=(3000, 12))).round(2)
    right[::3] = right[0]
    left = (centres[random.integers(0, 30, 900)] + random.normal(size=(900, 12))).round(2)
    left[:300] = right[0]
    frame = lambda rows, name: spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(rows)], f"{name} long, embedding array<float>")
    return frame(left, "a"), frame(right, "b"), left.astype(np.float32).astype(float), right.astype(np.float32).astype(float)


def test_copies_and_crowded_lists(spark, clustered, monkeypatch):
    a, b, left, right = clustered
    monkeypatch.setattr(nj, "SLICE_ROWS", 40)
    hits = {}
    for r in nj.nearest_join(a, b, 5, left_id="a", right_id="b", dim=12, n_lists=20).collect():
        hits.setdefault(r["query_id"], {})[r["rank"]] = r["b"]
    assert sorted(hits) == list(range(900)) and all(len(set(h.values())) == 5 for h in hits.values())
    # The left rows equal to a third of the right ones get its first five copies.
    assert all([hits[q][k] for k in range(1, 6)] == [0, 3, 6, 9, 12] for q in range(300))
    distance = ((left[:, None] - right[None]) ** 2).sum(2)
    found = [distance[q, b] <= np.sort(distance[q])[4] + 1e-9 for q in range(300, 900) for b in hits[q].values()]
    assert np.mean(found) >= 0.9


def test_every_slice_of_one_side_meets_every_slice_of_the_other(spark, clustered, monkeypatch):
    a, b, *_ = clustered
    monkeypatch.setattr(nj, "SLICE_ROWS", 100)
    rows = lambda df, name: df.selectExpr(f"{name} as id", "embedding as vector", "0 as list")
    plan = nj.meet(rows(a, "a"), rows(b, "b"), 2, 12)
    assert plan.groupBy("query_id").count().where("count < 2").count() == 0
    # 9 slices of the left side meet 30 of the right one, and each pair gives at most two rows for each left row.
    assert 900 * 30 * 2 >= plan.count() > 900 * 20


def test_rows_without_neighbours_and_odd_vectors(spark):
    nan = float("nan")
    left = spark.createDataFrame([(1, [0.0, 0.0]), (2, [nan, 0.0]), (3, None), (4, [1.0]), (5, [None, 1.0])], "a long, embedding array<float>")
    right = spark.createDataFrame([(7, [3.0, 4.0]), (8, [nan, 1.0]), (9, [1.0, 0.0])], "b long, embedding array<float>")
    got = [(r["query_id"], r["rank"], r["b"]) for r in nj.nearest_join(left, right, 3, left_id="a", right_id="b", dim=2).collect()]
    assert sorted(got) == [(1, 1, 9), (1, 2, 7), (1, 3, 8), (2, 1, 7), (2, 2, 8), (2, 3, 9)]
    assert nj.nearest_join(left, right.limit(0), 3, left_id="a", right_id="b", dim=2).count() == 0
    assert nj.nearest_join(left.limit(0), right, 3, left_id="a", right_id="b", dim=2).count() == 0


def test_rows_of_a_crowd_are_not_sent_more_often_as_it_grows(spark, monkeypatch):
    """Random rows are all about as far apart, so true neighbours lie in many lists."""
    random, sent = np.random.default_rng(3), []
    frame = lambda n, name: spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(random.normal(size=(n, 24)))], f"{name} long, embedding array<float>")
    meet = nj.meet
    monkeypatch.setattr(nj, "ROWS_PER_LIST", 10)
    monkeypatch.setattr(nj, "meet", lambda left, *rest: sent.append(left.count()) or meet(left, *rest))
    found = nj.nearest_join(frame(60, "a"), frame(4000, "b"), 3, left_id="a", right_id="b", dim=24)
    assert found.count() == 180
    assert sent[0] <= 60 * 64


def test_memory_for_placing_rows_in_lists():
    random = np.random.default_rng(4)
    rows, centres = random.normal(size=(10_000, 8)).astype(np.float32), random.normal(size=(1000, 8))
    tracemalloc.start()
    lists = nj.list_order(rows, centres, 2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # The distances of all rows from all centres would take 80 MB.
    assert peak < 64e6
    for k in range(0, 10_000, 501):
        assert lists[k].tolist() == np.argsort(((rows[k] - centres) ** 2).sum(1))[:2].tolist()
