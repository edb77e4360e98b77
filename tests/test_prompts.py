"""Prompts and token budgets, checked by what they are for."""

from __future__ import annotations

import re

import pytest

import bruteforce as B
from ticketlens.functions import prompts
from ticketlens.operators import tokens
from ticketlens.plans import insight_jobs

LIMIT = tokens.DEFAULT_MAX_TOKENS


def _words(text):
    return re.findall(r"\S+", text or "")


@pytest.mark.parametrize("job,template", [
    (insight_jobs.render_prompt_basic, prompts.ANALYTICAL_TEMPLATE),
    (insight_jobs.render_prompt_executive, prompts.EXECUTIVE_TEMPLATE),
])
def test_prompts_hold_the_whole_context(spark, tables_dir, job, template):
    rows = job(spark, tables_dir).collect()
    assert sorted(r["query_id"] for r in rows) == sorted(q["query_id"] for q in B.read(tables_dir, "questions"))
    for r in rows:
        assert r["prompt"] == template.replace("{context}", r["context"])


def test_truncated_prompts_fit_the_input_limit(spark, tables_dir):
    rows = insight_jobs.truncate_prompt_tokens(spark, tables_dir).collect()
    questions = {q["query_id"]: q["preset"] for q in B.read(tables_dir, "questions")}
    assert sorted(r["query_id"] for r in rows) == sorted(questions)
    tail = prompts.EXECUTIVE_TEMPLATE.split("{context}")[1]
    for r in rows:
        assert r["preset"] == questions[r["query_id"]]
        assert len(_words(r["prompt"])) <= LIMIT
        if r["preset"] == "executive":
            # The instructions after the context survive the cut whole.
            assert r["prompt"].endswith(tail)


# Made-up texts with mixed white space for the cut.
CUT_TEXTS = ["", "   ", "one", "a b  c\td\ne", "  lead and trail  ", "x " * 20, "　wide　space　"]


@pytest.mark.parametrize("limit", [0, 1, 3, 25])
def test_whitespace_cut(spark, limit):
    tok = tokens.WhitespaceTokenizer()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(CUT_TEXTS)], "i int, t string")
    out = {r["i"]: (r["n"], r["cut"]) for r in df.select(
        "i", tok.count(df["t"]).alias("n"), tok.truncate(df["t"], limit).alias("cut")).collect()}
    for i, text in enumerate(CUT_TEXTS):
        n, cut = out[i]
        assert n == len(_words(text))
        if n <= limit:
            assert cut == text
        else:
            assert _words(cut) == _words(text)[:limit] and text.startswith(cut)
