import hashlib
import math
import os
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from ticketlens.llm.importance import draw_like

WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def features(text, longest, buckets):
    words = WORD.findall(lower(text))
    return len(words), [crc32(" ".join(words[k : k + n]).encode()) % buckets for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


def expected(docs, target, longest, buckets, percent, least):
    """The draw, worked out row by row."""
    found = [(i, *features(text, longest, buckets)) for i, text in docs]
    own, goal = Counter(b for *_, f in found for b in f), Counter(b for text in target for b in features(text, longest, buckets)[1])
    rows = []
    for i, n_words, f in found:
        gains = [math.floor(1000 * math.log((goal[b] + 1) * (own.total() + buckets) / ((own[b] + 1) * (goal.total() + buckets)))) for b in f]
        weight = math.floor(sum(gains) / len(f)) if f else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, n_words, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    order = sorted((-r[4], r[0]) for r in rows if r[1] >= least)
    rank = {i: k + 1 for k, (_, i) in enumerate(order[: len(order) * percent // 100])}
    return {(*r, rank.get(r[0])) for r in rows}


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_draw_equals_the_rule_applied_row_by_row(spark, data_root, longest):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("doc_id", "text")
    target = spark.read.parquet(os.path.join(data_root, "sf0.001", "benchmark.parquet")).select("text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, " .,\n"), (-4, "ÀB " * 9000), (-5, "x" * 60_000), (-6, "same text " * 20), (-7, "same text " * 20)], docs.schema)
    docs = docs.unionByName(odd)
    got = draw_like(docs, target, percent=30, longest=longest, buckets=500)
    assert {(r.id, r.n_words, r.n_features, r.weight, r.score, r["rank"]) for r in got.collect()} == expected(
        [tuple(r) for r in docs.collect()], [r.text for r in target.collect()], longest, 500, 30, 20)


def test_the_draw_is_closer_to_the_target(spark):
    rows = [(k, f"{'apple pear plum' if k % 4 == 0 else 'bolt screw nut'} word{k % 9} " * 10) for k in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    drawn = draw_like(docs, spark.createDataFrame([("pear apple plum " * 30,)], "text string")).where("rank is not null")
    assert drawn.count() == 200 and drawn.where("id % 4 = 0").count() > 150


def test_odd_rows(docs):
    target = docs.sparkSession.createDataFrame([], "text string")
    got = draw_like(docs.withColumn("rank", F.lit("old")), target, percent=100, least_words=1).collect()
    assert len(got) == docs.count()
    assert all((r["rank"] is None) == (r.n_words == 0) for r in got)
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, sum(r.n_words > 0 for r in got) + 1))
    assert draw_like(docs.limit(0), docs.select("text")).count() == 0
