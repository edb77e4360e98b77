"""Brute-force versions of the index and search rules, in NumPy over whole tables."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq

MODEL = "enc-a384-v2"
DIM = 384


def read(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def valid(vec, dim=DIM):
    return vec is not None and len(vec) == dim and all(v is not None for v in vec)


def current_index(tables_dir):
    """row_id -> (vec_id, built_at, embedding): newest valid vector per ticket row."""
    best = {}
    for r in read(tables_dir, "ticket_vectors"):
        if r["model"] != MODEL or not valid(r["embedding"]):
            continue
        key = (r["built_at"], r["vec_id"])
        old = best.get(r["row_id"])
        if old is None or key > (old[1], old[0]):
            best[r["row_id"]] = (r["vec_id"], r["built_at"], r["embedding"])
    return best


def sq_dist(q, x):
    d = np.asarray(q, dtype=np.float32).astype(np.float64) - np.asarray(x, dtype=np.float32).astype(np.float64)
    acc = 0.0
    for v in d:
        acc += v * v
    return acc


def knn(questions, items, k):
    """questions: {qid: vec}; items: {item_id: (payload, vec)} -> {qid: [(item_id, payload, dist)]}."""
    ids = sorted(items)
    if not ids:
        return {q: [] for q in questions}
    mat = np.asarray([items[i][1] for i in ids], dtype=np.float32).astype(np.float64)
    out = {}
    for q, vec in questions.items():
        diff = mat - np.asarray(vec, dtype=np.float32).astype(np.float64)[None, :]
        acc = np.zeros(len(ids))
        for j in range(diff.shape[1]):
            acc += diff[:, j] * diff[:, j]
        order = sorted(range(len(ids)), key=lambda i: (acc[i], ids[i]))[:k]
        out[q] = [(ids[i], items[ids[i]][0], float(acc[i])) for i in order]
    return out


def stored_search(tables_dir, k):
    index = current_index(tables_dir)
    items = {vec_id: (row_id, emb) for row_id, (vec_id, _, emb) in index.items()}
    qs = {r["query_id"]: r["query_vec"] for r in read(tables_dir, "questions") if valid(r["query_vec"])}
    return knn(qs, items, k)
