"""The offline embedder, offline searches, and the streaming jobs against their batch forms."""

from __future__ import annotations

import hashlib
import math
import os
import re

import numpy as np

import bruteforce as B
from ticketlens.plans import insight_jobs, search_jobs


def embed(text, dim=384):
    """The offline embedding, stated directly from its definition."""
    sums = [0] * dim
    for token in re.findall(r"[^\W_]+", (text or "").lower()):
        h = hashlib.md5(token.encode("utf-8")).hexdigest()
        sums[int(h[:8], 16) % dim] += 1 if int(h[8], 16) < 8 else -1
    norm = math.sqrt(sum(v * v for v in sums))
    if norm == 0:
        return np.eye(1, dim, 0, dtype=np.float32)[0]
    return np.asarray([v / norm for v in sums], dtype=np.float32)


def test_offline_embeddings(spark, tables_dir):
    qs = {r["query_id"]: r["query"] for r in B.read(tables_dir, "questions")}
    got = {r["query_id"]: np.asarray(r["embedding"], np.float32)
           for r in search_jobs.embed_questions_offline(spark, tables_dir).collect()}
    assert set(got) == set(qs)
    for q, text in qs.items():
        assert np.allclose(got[q], embed(text), atol=1e-7), text
    docs = {r["doc_id"]: r["text"] for r in B.read(tables_dir, "kb_docs")}
    built = {r["doc_id"]: r for r in search_jobs.build_kb_index_offline(spark, tables_dir).collect()}
    assert set(built) == set(docs)
    for d, text in docs.items():
        assert built[d]["text"] == text
        assert np.allclose(np.asarray(built[d]["embedding"], np.float32), embed(text), atol=1e-7)


def test_kb_search_and_context(spark, tables_dir):
    docs = {r["doc_id"]: r["text"] for r in B.read(tables_dir, "kb_docs")}
    items = {d: (d, embed(t)) for d, t in docs.items()}
    qs = {r["query_id"]: embed(r["query"]) for r in B.read(tables_dir, "questions")}
    want2 = B.knn(qs, items, 2)
    got = {}
    for r in search_jobs.kb_search_offline(spark, tables_dir).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["doc_id"], r["text"]))
    for q, hits in want2.items():
        assert sorted(got.get(q, [])) == [(i + 1, h[0], docs[h[0]]) for i, h in enumerate(hits)]
    want3 = B.knn(qs, items, 3)
    contexts = {r["query_id"]: (r["hits_used"], r["context"]) for r in insight_jobs.kb_context_basic(spark, tables_dir).collect()}
    for q, hits in want3.items():
        texts = [docs[h[0]] for h in hits if docs[h[0]] is not None]
        assert contexts[q] == (len(texts), " ".join(texts))
