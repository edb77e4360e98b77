"""Remove passages of twenty words or more that start earlier in the corpus as well.

Every run of ``WINDOW`` words is compared with all others.  Runs are dealt out by
their anchor: the smallest hash of the four-word runs in it.  Equal runs have
equal anchors and so meet in one task, and neighbouring runs mostly share an
anchor and travel as one row.  A task reads its rows in document order and keeps
the runs seen for the anchor at hand, so the first occurrence stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.text import as_bytes, count_hashes, hash_windows, mix, saved, slot_of, spread_over, text_key, word_hashes
from ticketlens.session import ship_package

WINDOW, ANCHOR = 20, 4
#: Runs in one row; a row tells which of them are repeated by the bits of a number.
RUNS = 16
#: Bytes kept of a run's hash; together with the 8 of its anchor.
HASH_BYTES = 5


def anchored_runs(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row: its anchor and the place of its first run; and the hashes of all runs."""
    words = word_hashes(text)
    runs = hash_windows(words, WINDOW)
    if not len(runs):
        return runs, np.empty(0, np.int64), runs
    # The least of 17 neighbours, from the least of 2, 4, 8 and 16.
    least = hash_windows(words, ANCHOR)
    for step in (1, 2, 4, 8, WINDOW - ANCHOR - 15):
        least = np.minimum(least[:-step], least[step:])
    new = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    sizes = np.diff(new, append=len(runs))
    rows = -(-sizes // RUNS)
    starts = np.repeat(new, rows) + RUNS * (np.arange(rows.sum()) - np.repeat(np.cumsum(rows) - rows, rows))
    return least[starts], starts, runs


def run_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``anchor``, ``lane``, ``id``, ``text_key``, ``start`` and the packed ``runs``; a common anchor is spread over lanes."""
    counts = count_hashes(docs, text_col, lambda text: anchored_runs(text)[0])
    usual = spread_over(counts)
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def rows(batches):
        for batch in batches:
            for k, text in enumerate(as_bytes(batch.column("text"))):
                anchors, starts, runs = anchored_runs(text)
                if not len(runs):
                    continue
                packed = np.ascontiguousarray(runs.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES])
                ends = np.append(starts, len(runs)).astype(np.int32) * HASH_BYTES
                lanes = shared.value[slot_of(anchors)] // usual + 1
                same = np.full(len(starts), k)
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchors.view(np.int64)), pa.array(lanes.astype(np.int32)), batch.column("id").take(pa.array(same)), batch.column("text_key").take(pa.array(same)),
                    pa.array(starts.astype(np.int32)), pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(packed)])],
                    ["anchor", "lanes", "id", "text_key", "start", "runs"])

    kind = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"), F.col(text_col).alias("text"))
    found = source.mapInArrow(rows, f"anchor long, lanes int, id {kind}, text_key long, start int, runs binary")
    return found.withColumn("lane", F.when(F.col("lanes") > 1, F.pmod(F.xxhash64("id"), "lanes")).otherwise(-1)).drop("lanes")


def mark_repeated(rows: DataFrame) -> DataFrame:
    """``rows`` that hold a run seen earlier in their anchor and lane, with these runs as bits of ``seen``; and all rows in lanes."""

    def mark(batches):
        last, known = None, np.empty(0, np.uint64)
        before = None
        for batch in batches:
            if not len(batch):
                continue
            anchor, lane, start, key = (batch.column(c).to_numpy() for c in ("anchor", "lane", "start", "text_key"))
            packed = batch.column("runs")
            sizes = np.diff(np.frombuffer(packed.buffers()[1], np.int32)[packed.offset : packed.offset + len(packed) + 1]) // HASH_BYTES
            first = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset]
            runs = np.zeros((int(sizes.sum()), 8), np.uint8)
            runs[:, :HASH_BYTES] = np.frombuffer(packed.buffers()[2], np.uint8)[first : first + len(runs) * HASH_BYTES].reshape(-1, HASH_BYTES)
            row = np.repeat(np.arange(len(batch)), sizes)
            group = mix(anchor.view(np.uint64) + mix(lane.astype(np.uint64)))
            keys = mix(runs.view(np.uint64)[:, 0] + group[row])

            # A row that repeats in the input is the same place, not an earlier one.
            ids = batch.column("id").to_pylist()
            places = list(zip(anchor.tolist(), ids, key.tolist(), start.tolist(), strict=True))
            again = np.array([place == other for place, other in zip(places, [before, *places[:-1]], strict=True)])
            before = places[-1]
            seen = np.ones(len(keys), bool)
            seen[np.unique(keys, return_index=True)[1]] = False
            if last is not None and group[0] == last:
                seen |= np.isin(keys, known)
            seen[again[row]] = False
            own = np.unique(keys[group[row] == group[-1]])
            known = np.union1d(known, own) if last == group[-1] else own
            last = group[-1]

            place = np.arange(len(keys)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            bits = np.bincount(row, seen * 2.0**place, minlength=len(batch)).astype(np.int32)
            marked = pa.RecordBatch.from_arrays([*batch.columns, pa.array(bits)], [*batch.schema.names, "seen"])
            yield marked.filter(pa.array((bits > 0) | (lane >= 0)))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    dealt = rows.repartition("anchor", "lane").sortWithinPartitions("anchor", "lane", "id", "text_key", "start")
    return dealt.mapInArrow(mark, f"{schema}, seen int")


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the kept words as text, joined by single spaces, and ``n_words`` (before) and ``n_removed``.

    A word goes if it lies in a run of 20 words that also starts earlier: in a
    smaller id, or before in the same text.  A null id is smaller than any
    other; of texts with one id, the order is arbitrary but fixed.  Null, empty
    and short texts lose nothing.  Columns named ``n_words`` or ``n_removed`` are replaced.
    """
    ship_package(docs.sparkSession)
    marked = saved(mark_repeated(run_rows(docs, id_col, text_col)), "repeated-runs")
    # What was first in its lane may not be the first of all.
    between = mark_repeated(marked.where("lane >= 0").withColumn("lane", F.lit(-1)).drop("seen"))
    columns = ["id", "text_key", "start", "seen"]
    runs = marked.select(columns).where("seen > 0").union(between.select(columns).where("seen > 0"))
    lists = runs.groupBy("id", "text_key").agg(F.collect_list("start").alias("__starts"), F.collect_list("seen").alias("__seen")).withColumnsRenamed({"id": "__id", "text_key": "__key"})
    joined = docs.drop("n_words", "n_removed").join(lists, docs[id_col].eqNullSafe(F.col("__id")) & (text_key(docs[text_col]) == F.col("__key")), "left").drop("__id", "__key")

    def cut(batches):
        for batch in batches:
            kept, sizes, removed = [], [], []
            for text, starts, seen in zip(as_bytes(batch.column(text_col)), batch.column("__starts").to_pylist(), batch.column("__seen").to_pylist(), strict=True):
                words = text.split()
                sizes.append(len(words))
                if starts:
                    edge = np.zeros(len(words) + 1, np.int64)
                    runs = (np.array(starts)[:, None] + np.arange(RUNS))[np.array(seen)[:, None] >> np.arange(RUNS) & 1 == 1]
                    np.add.at(edge, runs, 1)
                    np.add.at(edge, runs + WINDOW, -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words).decode())
            columns = {name: batch.column(name) for name in batch.schema.names if name not in ("__starts", "__seen")}
            columns |= {text_col: pa.array(kept, pa.string()), "n_words": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema if f.name not in ("__starts", "__seen"))
    return joined.mapInArrow(cut, f"{schema}, n_words long, n_removed long")
