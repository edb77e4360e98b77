"""Words and their hashes, and the keys by which operators find a row again.

A word is a maximal run of characters other than space, tab, newline, vertical
tab, form feed and carriage return.  ``bytes.split``, ``bytes.strip`` and
``bytes.lower`` know exactly these characters and A-Z, so texts stay UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Callable
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.session import delete_folder, new_run_dir

SPACES = " \t\n\x0b\f\r"
MULTIPLIER = 0x9E3779B97F4A7C15
COUNT_BITS = 18
#: 1 for each byte of a word, 0 for white space.
IN_WORD = bytes(b not in SPACES.encode() for b in range(256))
#: Masks for the first 0 to 8 bytes of eight.
FIRST_BYTES = np.array([256**k - 1 for k in range(9)], np.uint64)
#: Longer words, which are rare, are hashed one by one.
LONG_WORD = 256


def as_bytes(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes; a null is an empty text."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each word of the text, read from the text eight bytes at a time."""
    inside = np.frombuffer((b" " + text + b" ").translate(IN_WORD), bool)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, left = edges[::2], edges[1::2] - edges[::2]
    eights = np.ndarray(len(text) + 1, "<u8", text + bytes(8), strides=(1,))
    hashes = mix((eights[starts] & FIRST_BYTES[np.minimum(left, 8)]) + left.astype(np.uint64) * np.uint64(MULTIPLIER))
    more = np.flatnonzero(left > 8)
    long = more[left[more] > LONG_WORD]
    more = more[left[more] <= LONG_WORD]
    starts, left = starts[more], left[more]
    while len(more):
        starts, left = starts + 8, left - 8
        hashes[more] = mix(hashes[more] * np.uint64(MULTIPLIER) + (eights[starts] & FIRST_BYTES[np.minimum(left, 8)]))
        on = left > 8
        more, starts, left = more[on], starts[on], left[on]
    for k in long:
        hashes[k] = xxhash.xxh3_64_intdigest(text[edges[2 * k] : edges[2 * k + 1]])
    return hashes


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit number."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The hashes sorted and without repeats."""
    hashes = np.sort(hashes)
    return hashes[np.append(True, hashes[1:] != hashes[:-1])] if len(hashes) else hashes


def hash_windows(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` consecutive word hashes."""
    count = len(words) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total, factor = np.zeros(count, np.uint64), 1
    for k in range(width):
        total += words[k : k + count] * np.uint64(factor)
        factor = factor * MULTIPLIER % 2**64
    return mix(total)


def count_hashes(docs: DataFrame, text_col: str, hashes: Callable[[bytes], np.ndarray]) -> np.ndarray:
    """How often each slot of 64-bit hashes occurs over all texts.

    The table has a fixed size (2 MB), so every task can have it.  A slot's
    count is never below that of a hash in it.
    """

    def count(batches):
        total = np.zeros(2**COUNT_BITS, np.int64)
        for batch in batches:
            found = [hashes(text) for text in as_bytes(batch.column(0))]
            total += np.bincount(slot_of(np.concatenate(found)), minlength=len(total)) if found else 0
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], ["slot", "n"])

    rows = docs.select(text_col).mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(2**COUNT_BITS, np.int64)
    total[rows["slot"]] = rows["n"]
    return total


def slot_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def spread_over(counts: np.ndarray) -> int:
    """The count for which a hash gets one more task: far above what unrelated hashes in one slot add up to."""
    return max(10_000, 4 * int(counts.mean()))


def text_key(text: Column) -> Column:
    """Tells rows with one id but different texts apart; a null text has a key of its own."""
    return F.xxhash64(text)


#: Where the tables lie that ``saved`` wrote in this process.
WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again: computed once, and no longer tied to its executors."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    # The shuffle files behind what is written now go when the driver's garbage does.
    df.sparkSession.sparkContext._jvm.System.gc()
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    WRITTEN[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``saved`` returned, once all that is made from them has been written itself."""
    for table in tables:
        delete_folder(table.sparkSession, WRITTEN.pop(table))
