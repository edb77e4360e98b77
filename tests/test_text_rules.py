"""The text rules by example, and every text job over whole tables."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from ticketlens.functions import text as tx
from ticketlens.plans import ticket_jobs


def _tickets(tables_dir):
    return pq.read_table(os.path.join(tables_dir, "tickets.parquet")).to_pylist()


def _by_key(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


# Made-up texts, and what each rule makes of them.
EXPECTED = {
    tx.normalize_markup: [
        (None, None), ("", ""), ("** bullet # heading __under__ -- dash •", "bullet heading under dash"),
        ("a-b_c", "a b c"), ("one  two\n\nthree", "one two three"), ("one\ntwo", "one\ntwo"), ("a\x1c\x1db\u3000", "a b"),
    ],
    tx.expand_label_phrases: [
        (None, None), ("Issue: dark", "The issue is dark"), ("issue dark", "The issue is dark"), ("Issues", "The issue iss"),
        ("tissue, éissue, _Issue", "tissue, éissue, _Issue"), ("Resolution: new cable", "The resolution was new cable"),
        ("Proposed Resolution: swap", "Proposed The resolution was swap"), ("STATUS: open", "Current status: open"),
    ],
    tx.remove_links: [
        (None, None), ("see http://example.com/a-b now", "see  now"), ("www.example.org/x", ""),
        ("[docs](http://example.com) left", " left"), ("[Jane|mailto:jane@example.com] left", " left"), ("[kept] (too)", "[kept] (too)"),
    ],
    tx.remove_boilerplate: [
        (None, None), ("Done. thank you for waiting\nBye", "Done. \nBye"), ("Hello team! Done", " Done"), ("hello team", "hello team"),
        ("Hello\nteam!", "Hello\nteam!"),
    ],
    tx.clean_text: [
        (None, ""), ("  ", ""), ("Issue: no picture - see http://example.com/a. Thank you", "The issue is no picture see"),
        ("Hello team! * Status: open", "Current status: open"),
    ],
    tx.rewrite_text: [
        (None, "nan"), ("Issue: cold * Please provide logs", "The issue is cold  logs"), ("issue: cold", "issue: cold"),
        ("Hello there! Status: ok", "there! Current status: ok"), ("Proposed Resolution: reset", "The proposed resolution is reset"),
        ("thank you all", "all"),
    ],
}


@pytest.mark.parametrize("rule", EXPECTED, ids=lambda rule: rule.__name__)
def test_rules_by_example(spark, rule):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(EXPECTED[rule])], "i int, t string")
    got = [r[1] for r in sorted(df.select("i", rule("t")).collect())]
    assert got == [want for _, want in EXPECTED[rule]]


@pytest.mark.parametrize(
    "job,source,column,rule",
    [
        ("normalize_text", "description", "normalized", tx.normalize_markup),
        ("expand_labels", "description", "expanded", tx.expand_label_phrases),
        ("strip_links", "description", "stripped", tx.remove_links),
        ("strip_boilerplate", "last_comment", "stripped", tx.remove_boilerplate),
        ("rewrite_tickets", "description", "description", tx.rewrite_text),
    ],
)
def test_jobs_apply_their_rule_to_every_ticket(spark, tables_dir, job, source, column, rule):
    got = getattr(ticket_jobs, job)(spark, tables_dir).select("row_id", column)
    want = spark.read.parquet(os.path.join(tables_dir, "tickets.parquet")).select("row_id", rule(source))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_clean_tickets(spark, tables_dir):
    rows = {r["row_id"]: r for r in _tickets(tables_dir)}
    got = ticket_jobs.clean_tickets(spark, tables_dir).collect()
    assert 0 < len(got) == len({r["row_id"] for r in got}) <= len(rows)
    for r in got:
        text = r["cleaned_text"]
        assert text and text == text.strip() and not set("*•#") & set(text) and "http" not in text
        for c in ["ticket_key", "store_number", "status", "priority", "business_priority"]:
            assert r[c] == rows[r["row_id"]][c]


def test_documented_quirks(spark):
    df = spark.createDataFrame([("Issues",), ("Proposed Resolution:",)], "t string")
    got = [r[0] for r in df.select(tx.expand_label_phrases("t")).collect()]
    assert got == ["The issue iss", "Proposed The resolution was"]


def test_white_space_is_pythons(spark):
    chars = [chr(c) for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000]
    found = spark.createDataFrame([(chars,)], "chars array<string>").selectExpr("explode(chars) AS c")
    assert {r.c for r in found.where(F.col("c").rlike(tx.WS)).collect()} == {c for c in chars if c.isspace()}
    assert found.where(~F.col("c").rlike(tx.NON_WS)).count() == sum(map(str.isspace, chars))


def test_label_starts_a_word(spark):
    # Made-up phrases; a letter outside the basic plane isn't seen as one.
    texts = ["Two words: x", "atwo words", "_Two words", "9two words", "-TWO WORDS-", "two wordstwo words", "\U0001d400two words"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = [r.x for r in df.orderBy("i").select(F.regexp_replace("t", tx.label("Two words"), "#").alias("x")).collect()]
    assert got == ["# x", "atwo words", "_Two words", "9two words", "-#-", "#two words", "\U0001d400#"]


def test_cleaning_runs_the_chain_once(spark, small_dir):
    """Dropping empty results must not copy the regex chain into a filter."""
    plan = ticket_jobs.clean_tickets(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    df = ticket_jobs.cleaning.clean_tickets(spark.read.parquet(f"{small_dir}/tickets.parquet"))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("regexp_replace") == len(tx.CLEAN_RULES)
