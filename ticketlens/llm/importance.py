"""Draw documents in proportion to how much they read like a target corpus.

A document's features are its runs of words, each dealt to a bucket by its CRC.
A bucket's gain is the log of how much more often the target has it.  The draw
adds noise to a document's mean gain, so that it is a sample without
replacement, not a cut at a threshold.

Frequent runs make up most of a text.  Their CRC states are computed once and
sent to every task; only the others are computed where they occur.
"""

from __future__ import annotations

import math
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.numbering import numbered
from ticketlens.llm.text import as_bytes, saved, text_key
from ticketlens.session import ship_package

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: A run is frequent in a batch of texts if it makes up this share of its features.
FREQUENT = 1e-4
#: Frequent runs sent to every task.  Others are computed where they occur, with the same result.
HEAD = 50_000


class WordStates(dict):
    """The CRC of each frequent word; that of another word is computed."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class PairStates(dict):
    """The CRC of each frequent pair of words; that of another pair goes on from its first word's."""

    def __init__(self, pairs: dict, words: WordStates):
        super().__init__(pairs)
        self.words = words

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return crc32(b" " + pair[1], self.words[pair[0]])


def split_words(text: bytes) -> list[bytes]:
    return text.translate(PLAIN).split()


def run_states(words: list[bytes], states: WordStates, pairs: PairStates, longest: int) -> list[int]:
    """The CRC of every run of 1 to ``longest`` words, joined by one space."""
    found = list(map(states.__getitem__, words))
    if longest > 1:
        last = list(map(pairs.__getitem__, zip(words, words[1:])))
        found += last
        for width in range(3, longest + 1):
            last = [crc32(b" " + word, state) for state, word in zip(last, words[width - 1 :])]
            found += last
    return found


def count_features(docs: DataFrame, text_col: str, longest: int, buckets: int) -> DataFrame:
    """How often features occur: rows (``first``, ``second``, ``bucket``, ``n``), written once.

    A word or pair frequent in its batch has rows of its own (``second`` is null
    for a word); the others are added up by bucket, without their words.
    """
    ship_package(docs.sparkSession)

    def count(batches):
        tail = np.zeros(buckets, np.int64)
        for batch in batches:
            runs, states = Counter(), WordStates()
            pairs = PairStates({}, states)
            for text in as_bytes(batch.column(0)):
                words = split_words(text)
                runs.update(words)
                if longest > 1:
                    runs.update(zip(words, words[1:]))
                if longest > 2:
                    longer = run_states(words, states, pairs, longest)[2 * len(words) - 1 :]
                    tail += np.bincount(np.array(longer, np.int64) % buckets, minlength=buckets)
            least, head = max(2, FREQUENT * runs.total()), []
            for run, n in runs.items():
                bucket = (pairs if type(run) is tuple else states)[run] % buckets
                if n < least:
                    tail[bucket] += n
                else:
                    head.append((*run, bucket, n) if type(run) is tuple else (run, None, bucket, n))
            if head:
                yield feature_rows(*zip(*head))
        found = np.flatnonzero(tail)
        yield feature_rows([None] * len(found), [None] * len(found), found, tail[found])

    return saved(docs.select(text_col).mapInArrow(count, "first binary, second binary, bucket int, n long"), "features")


def feature_rows(first, second, bucket, n) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(first, pa.binary()), pa.array(second, pa.binary()), pa.array(bucket, pa.int32()), pa.array(n, pa.int64())], ["first", "second", "bucket", "n"])


def bucket_totals(features: DataFrame, buckets: int) -> np.ndarray:
    totals = np.zeros(buckets, np.int64)
    for row in features.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much more often the target has each bucket, with one feature added to every bucket."""
    size, target_size, buckets = float(own.sum()), float(target.sum()), len(own)
    return np.array([math.floor(1000 * math.log((t + 1.0) * (size + buckets) / ((s + 1.0) * (target_size + buckets)))) for s, t in zip(own.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", longest: int = 2, buckets: int = 10_000) -> DataFrame:
    """How much each document reads like ``target``: ``id``, ``text_key``, ``n_words``, ``n_features`` and ``weight``.

    Features are all runs of 1 to ``longest`` words.  Both tables are counted
    whole.  ``weight`` is the mean gain of a document's features in
    thousandths, rounded down; without features it is 0.
    """
    features = count_features(docs, text_col, longest, buckets)
    gains = bucket_gains(bucket_totals(features, buckets), bucket_totals(count_features(target, text_col, longest, buckets), buckets))
    frequent = features.where("first is not null").groupBy("first", "second").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "first", "second").limit(HEAD).collect()
    words = {bytes(r.first): crc32(r.first) for r in frequent if r.second is None}
    pairs = {(bytes(r.first), bytes(r.second)): crc32(r.first + b" " + r.second) for r in frequent if r.second is not None}
    shared = docs.sparkSession.sparkContext.broadcast((words, pairs, gains))

    def score(batches):
        words, pairs, gains = shared.value
        states = WordStates(words)
        pairs = PairStates(pairs, states)
        for batch in batches:
            rows = []
            for text in as_bytes(batch.column("text")):
                found = split_words(text)
                runs = np.array(run_states(found, states, pairs, longest), np.int64) % buckets
                rows.append((len(found), len(runs), int(gains[runs].sum()) // max(len(runs), 1)))
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_key"), *columns], ["id", "text_key", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, f"id {docs.schema[id_col].dataType.simpleString()}, text_key long, n_words long, n_features long, weight long")


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 10, id_col: str = "doc_id", text_col: str = "text", longest: int = 2, buckets: int = 10_000, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, so that the draw reads like ``target``.

    Returns the columns of ``weigh`` for every document, and ``score`` and
    ``rank``: 1 for the first one drawn, null for those left.  The score is the
    weight plus noise that follows from the seed and the id, so the same rows
    give the same draw.  Ties go to the smaller id.  Null and empty texts have
    no words and are never drawn.  Repeated rows are documents of their own.
    Each text is held in a task by itself, whatever its length.  Other columns
    of ``docs`` are left out, whatever their names.
    """
    draw = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / F.lit(4294967296.0))))
    rows = weigh(docs, target, id_col, text_col, longest, buckets).withColumn("score", (F.col("weight") + noise).cast("long"))
    rows = rows.withColumns({"__left": F.col("n_words") < least_words, "__worse": -F.col("score")})
    ranked = numbered(rows, ["__left", "__worse", "id", "text_key"], into="rank")
    wanted = ranked.where("not __left").count() * percent // 100
    return ranked.withColumn("rank", F.when(F.col("rank") < wanted, F.col("rank") + 1)).drop("__left", "__worse")
