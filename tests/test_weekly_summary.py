"""The weekly summary against a plain count over all tickets."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import bruteforce as B
from ticketlens.plans import weekly_summary


def monday(time):
    return time.date() - dt.timedelta(days=time.weekday())


def word_list(text):
    return [w.lower() for w in re.findall(r"[^\W\d_]+", text) if len(w) >= 4]


def best_sentences(texts):
    weight = Counter(w for text in texts for w in set(word_list(text)))
    found = {s.strip() for text in texts for s in re.split(r"(?<=[.!?])(?=\s)", text)} - {""}
    score = {s: sum(weight[w] for w in word_list(s)) / max(1, len(word_list(s))) for s in found}
    return sorted(found, key=lambda s: (-score[s], s))[:3]


def test_sentences_without_words_come_last(spark):
    # Made-up texts; the second week has nothing to tell.
    rows = [(1, "Camera down. 12 34! Camera down."), (1, "Camera is back. Aisle lost power."), (2, "")]
    got = weekly_summary.key_sentences(spark.createDataFrame(rows, "week int, cleaned_text string"), "week", 4).collect()
    assert [tuple(r) for r in got] == [(1, ["Camera down.", "Camera is back.", "Aisle lost power.", "12 34!"])]


def test_only_sentences_that_can_be_best_are_scored(spark):
    # Made-up words and sentences.
    weights = spark.createDataFrame([(1, "camera", 9), (1, "down", 5), (1, "aisle", 2), (None, "camera", 1)], "week int, word string, weight long")
    kept = [(1, "Camera down."), (1, "Aisle camera."), (2, "12."), (None, "Camera."), (None, "34.")]
    out = [(1, "Down, down."), (1, "Aisle, aisle, camera."), (1, "12.")]
    got = weekly_summary.possible_best(spark.createDataFrame(kept + out, "week int, sentence string"), weights, "week", 1, n_frequent=2).collect()
    assert {tuple(r) for r in got} == set(kept) and len(got) == len(kept)


def test_rare_words_count_in_full(spark):
    # Made-up texts; only the most frequent word of a week is looked up at first.
    texts = ["Lens broken. Camera down.", "Lens broken again. Camera cold.", "Dome down. Camera cold.", "Camera cold. Lens cold."]
    rows = [(1, t) for t in texts] + [(None, "Same for all. None of these counts."), (3, None)]
    got = weekly_summary.key_sentences(spark.createDataFrame(rows, "week int, cleaned_text string"), "week", n_frequent=1).collect()
    assert {r.week: r.findings for r in got} == {1: best_sentences(texts), None: ["None of these counts.", "Same for all."]}
