"""Contexts, fallbacks, audits and offline answers against brute force."""

from __future__ import annotations

import re

import bruteforce as B
from ticketlens.operators import context as ctx
from ticketlens.plans import insight_jobs

FALLBACK = ctx.FALLBACK_CONTEXT


def summary(context):
    """The offline answer, stated directly from its definition."""
    if not context:
        return ""
    seen, sentences = set(), []
    for piece in re.split(r"(?<=[.!?])(?=\s)", context):
        s = piece.strip()
        if s and s not in seen:
            seen.add(s)
            sentences.append(s)

    def words(s):
        return [w.lower() for w in re.findall(r"[^\W\d_]+", s) if len(w) >= 4]

    freq = {}
    for w in words(context):
        freq[w] = freq.get(w, 0) + 1
    scored = []
    for i, s in enumerate(sentences):
        ws = words(s)
        scored.append((sum(freq[w] for w in ws) / len(ws) if ws else 0.0, i))
    best = sorted(sorted(scored, key=lambda t: (-t[0], t[1]))[:3], key=lambda t: t[1])
    return " ".join(sentences[i] for _, i in best)


def test_fallback_threshold(spark):
    df = spark.createDataFrame([(1, "x" * 99), (2, "y" * 100), (3, "  " + "z" * 99 + "\n")], "query_id long, context string")
    got = {r["query_id"]: r["used_fallback"] for r in ctx.context_fallback(df).collect()}
    assert got == {1: True, 2: False, 3: True}


def test_knowledge_base_answers_come_from_the_context(spark, small_dir):
    for r in insight_jobs.generate_kb_answers(spark, small_dir).collect():
        assert r["insight"] == summary(r["context"])


def test_a_caller_can_pass_a_generator(spark, small_dir):
    class Shouting:
        """A made-up generator, defined here so that it travels to the workers whole."""

        name = "shouting"

        def cache_key(self):
            return ("shouting",)

        def load(self):
            return lambda texts: [(t or "").upper() for t in texts]

    for r in insight_jobs.generate_kb_answers(spark, small_dir, Shouting()).collect():
        assert (r["insight"], r["generator"]) == (r["context"].upper(), "shouting")
