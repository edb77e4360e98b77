"""Index validation and exact search against NumPy brute force."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import bruteforce as B
from ticketlens.operators import knn
from ticketlens.plans import profile_jobs, search_jobs


def test_validate_ticket_index(spark, tables_dir):
    got = {r["row_id"]: (r["vec_id"], r["built_at"], list(r["embedding"]))
           for r in search_jobs.validate_ticket_index(spark, tables_dir).collect()}
    want = B.current_index(tables_dir)
    assert set(got) == set(want)
    for row_id, (vec_id, built_at, emb) in want.items():
        assert got[row_id][0] == vec_id and got[row_id][1] == built_at
        assert np.array_equal(np.asarray(got[row_id][2], np.float32), np.asarray(emb, np.float32))


@pytest.mark.parametrize("k,job", [(2, search_jobs.knn_search), (10, search_jobs.knn_search_k10)])
def test_exact_search(spark, tables_dir, k, job):
    got = {}
    for r in job(spark, tables_dir).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["row_id"], r["distance"]))
    want = B.stored_search(tables_dir, k)
    assert set(got) == {q for q, hits in want.items() if hits}
    for q, hits in want.items():
        mine = sorted(got.get(q, []))
        assert [h[0] for h in mine] == list(range(1, len(hits) + 1))
        assert [(h[1], h[2]) for h in mine] == [(h[0], h[1]) for h in hits], q
        assert np.allclose([h[3] for h in mine], [h[2] for h in hits], rtol=0, atol=1e-12)


def test_approx_search_recall(spark, tables_dir):
    exact = B.stored_search(tables_dir, 10)
    got = {}
    for r in search_jobs.approx_knn_search(spark, tables_dir, n_lists=8).collect():
        got.setdefault(r["query_id"], []).append(r)
    recalls = []
    for q, hits in exact.items():
        mine = sorted(got.get(q, []), key=lambda r: r["rank"])
        assert len(mine) == len(hits)
        assert len({r["vec_id"] for r in mine}) == len(mine)
        dists = [r["distance"] for r in mine]
        assert dists == sorted(dists)
        if hits:
            recalls.append(len({r["vec_id"] for r in mine} & {h[0] for h in hits}) / len(hits))
    assert not recalls or sum(recalls) / len(recalls) >= 0.9


def test_index_coverage_and_stats(spark, tables_dir):
    tickets = {r["row_id"] for r in B.read(tables_dir, "tickets")}
    vectors = B.read(tables_dir, "ticket_vectors")
    index = B.current_index(tables_dir)
    counts = {}
    for r in vectors:
        counts[r["row_id"]] = counts.get(r["row_id"], 0) + 1
    row = profile_jobs.index_coverage(spark, tables_dir).collect()[0]
    assert row["tickets_without_vector"] == len(tickets - set(index))
    assert row["orphan_vectors"] == len(set(index) - tickets)
    assert row["rebuilt_rows"] == sum(1 for n in counts.values() if n >= 2)
    stats = {r["model"]: r for r in profile_jobs.index_stats(spark, tables_dir).collect()}
    for model in {r["model"] for r in vectors}:
        rows = [r for r in vectors if r["model"] == model]
        dims = [len(r["embedding"]) for r in rows if r["embedding"] is not None]
        s = stats[model]
        assert s["vectors"] == len(rows)
        assert s["null_vectors"] == sum(1 for r in rows if r["embedding"] is None)
        assert (s["min_dim"], s["max_dim"]) == ((min(dims), max(dims)) if dims else (None, None))
        assert s["distinct_rows"] == len({r["row_id"] for r in rows})


@settings(max_examples=15, deadline=None)
@given(
    n_items=st.integers(0, 40),
    n_questions=st.integers(0, 6),
    k=st.integers(1, 12),
    dim=st.integers(1, 5),
    seed=st.integers(0, 10_000),
    parts=st.integers(1, 5),
)
def test_search_matches_brute_force_any_partitioning(spark, n_items, n_questions, k, dim, seed, parts):
    rng = np.random.default_rng(seed)
    # Few distinct values, so exact distance ties are common.
    items = {i: (i * 10, rng.integers(-2, 3, dim).astype(float).tolist()) for i in range(n_items)}
    qs = {q: rng.integers(-2, 3, dim).astype(float).tolist() for q in range(n_questions)}
    index = spark.createDataFrame(
        [(i, p, v) for i, (p, v) in items.items()], "vec_id long, row_id long, embedding array<float>"
    ).repartition(parts)
    questions = spark.createDataFrame([(q, v) for q, v in qs.items()], "query_id long, query_vec array<float>")
    got = {}
    for r in knn.knn_search(questions, index, k, dim=dim).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["row_id"], r["distance"]))
    want = B.knn(qs, items, k)
    for q, hits in want.items():
        mine = sorted(got.get(q, []))
        assert [(h[1], h[2]) for h in mine] == [(h[0], h[1]) for h in hits]
        assert [h[3] for h in mine] == pytest.approx([h[2] for h in hits], abs=1e-12)


def test_search_in_several_question_blocks(spark):
    rng = np.random.default_rng(3)
    items = {i: (i, rng.normal(size=8).tolist()) for i in range(60)}
    qs = {q: rng.normal(size=8).tolist() for q in range(25)}
    index = spark.createDataFrame([(i, p, v) for i, (p, v) in items.items()],
                                  "vec_id long, row_id long, embedding array<float>")
    questions = spark.createDataFrame([(q, v) for q, v in qs.items()], "query_id long, query_vec array<float>")
    # A block holds 4 questions here, so the questions go out in 7 broadcasts.
    hits = knn.knn_search(questions, index, 5, dim=8, max_block_bytes=4 * 8 * 8).collect()
    got = {}
    for r in hits:
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"]))
    want = B.knn(qs, items, 5)
    assert {q: [v for _, v in sorted(h)] for q, h in got.items()} == {q: [h[0] for h in w] for q, w in want.items()}


def test_mismatched_embedder_is_rejected():
    with pytest.raises(knn.IndexMismatchError):
        knn.check_compatible("enc-a384-v2", 384, "other-model", 384)
    with pytest.raises(knn.IndexMismatchError):
        knn.check_compatible("enc-a384-v2", 384, "enc-a384-v2", 383)


def test_a_missing_number_costs_no_other_vector(spark):
    """Vectors with a NaN or an infinite value are the farthest; thousands of equal ones stay in id order."""
    rows = [(i, [float(i % 7), 1.0]) for i in range(50)] + [(50, [float("nan"), 1.0]), (51, [float("inf"), 0.0])]
    rows += [(i, [90.0, 1.0]) for i in range(100, 4100)]
    index = spark.createDataFrame(rows, "vec_id long, embedding array<float>").coalesce(1)
    questions = spark.createDataFrame([(1, [0.0, 1.0]), (2, [90.0, 1.0])], "query_id long, query_vec array<float>")
    got = knn.knn_search(questions, index, 6, item_col="vec_id", payload_cols=(), dim=2).collect()
    hits = {q: [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] for q in (1, 2)}
    assert hits == {1: [0, 7, 14, 21, 28, 35], 2: [100, 101, 102, 103, 104, 105]}


def test_a_question_with_a_missing_number_gets_its_hits(spark):
    index = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(5)], "vec_id long, embedding array<float>")
    questions = spark.createDataFrame([(1, [float("nan"), 1.0]), (2, [float("inf"), 0.0]), (3, [4.0, 1.0])], "query_id long, query_vec array<float>")
    got = knn.knn_search(questions, index, 2, item_col="vec_id", payload_cols=(), dim=2).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in got) == [(1, 1, 0), (1, 2, 1), (2, 1, 0), (2, 2, 1), (3, 1, 4), (3, 2, 3)]


def test_stored_index_is_built_once_and_rejects_other_embedders(spark, small_dir, tmp_path):
    index_dir, out = str(tmp_path / "index"), str(tmp_path / "out")
    search_jobs.build_ticket_index(spark, small_dir, index_dir)
    good = spark.read.parquet(index_dir).select("embedding").first()[0]
    questions = spark.createDataFrame(
        [(1, "offline-md5-384", good), (2, "another", good), (3, "offline-md5-384", good[:-1]), (4, "offline-md5-384", [float("nan"), *good[1:]]),
         (5, "offline-md5-384", None)], "question_id long, model string, embedding array<float>")
    first = search_jobs.search_ticket_index(spark, index_dir, questions, out).collect()
    again = search_jobs.search_ticket_index(spark, index_dir, questions, out).collect()
    assert sorted(first) == sorted(again) and len(first) == 10 and {r["question_id"] for r in first} == {1}
    rejected = {r["question_id"]: r["reason"] for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert rejected == {2: "model", 3: "dimension", 4: "value", 5: "dimension"}


def test_memory_of_a_search_task_does_not_follow_the_questions():
    random = np.random.default_rng(2)
    questions, vectors = random.normal(size=(3000, 16)).astype(np.float32), random.normal(size=(10_000, 16)).astype(np.float32)
    column = pa.ListArray.from_arrays(pa.array(np.arange(10_001, dtype=np.int32) * 16), pa.array(vectors.ravel()))
    batch = pa.RecordBatch.from_arrays([pa.array(np.arange(10_000)), column], ["item", "embedding"])
    score = knn.block_scorer(np.arange(3000), questions, 5, 16, "item", "embedding", ())
    tracemalloc.start()
    found = pa.Table.from_batches(score(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # The scores of all pairs would take 240 MB.
    assert peak < 64e6
    hits = found.column("item").to_numpy().reshape(3000, 5)
    for q in range(0, 3000, 97):
        distance = ((questions[q].astype(float) - vectors.astype(float)) ** 2).sum(1)
        assert hits[q].tolist() == np.argsort(distance)[:5].tolist()
