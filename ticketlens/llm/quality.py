"""Keep documents whose text is neither junk by plain rules nor unusual for its language.

The language model is a modified Kneser-Ney model of byte n-grams that run on
from word to word, one for each language, counted by Spark over all documents.
It grows with the corpus and no task holds all of it: documents are dealt into
blocks, and each block gets the n-grams that occur in it.  A document's
score is its mean surprise for each word.  Text of one language scores alike,
so each language gets its own lower and upper bound: some times the distance
between the quartiles beyond them.  Repeated filler falls below, foreign or
broken text above.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.text import as_bytes, discard, saved, text_key
from ticketlens.session import ship_package

#: Bytes in an n-gram; up to seven fit into a signed 64-bit number as they are, so no two n-grams share a value.
ORDER = 6
#: Quartile distances between the quartiles and the bounds, chosen on one half of a labelled set to reject about 1% of the good documents. In the other half it rejects 0.8% of them, and 60% of the bad ones.
REACH = 2.5
#: Bytes of text in a block. In larger ones n-grams repeat more, smaller ones keep more tasks busy.
BLOCK_BYTES = (2**20, 2**24)
#: Bytes of text whose n-grams are looked at together.
PIECE_BYTES = 2**21
#: Bytes that a task gathers before it passes them on to their blocks.
PACK_BYTES = 2**25
SYMBOLS = "#*$%&|<>"


def text_grams(texts: list[list[bytes]]) -> np.ndarray:
    """Every n-gram that ends at a byte of a text's words or at the one space behind each, as a number.

    A text starts after spaces, so that its first bytes have a context too.
    """
    data = b"".join(b" " * (ORDER - 1) + b" ".join(words) + b" " for words in texts if words)
    grams = np.ndarray(max(0, len(data) - ORDER + 1), ">u8", data + bytes(8), strides=(1,)).astype(np.int64) >> (64 - 8 * ORDER) & (256**ORDER - 1)
    # Two spaces at the end only come before a text.
    return grams[grams & 0xFFFF != 0x2020]


def pieces(texts: list[bytes]) -> Iterator[list[list[bytes]]]:
    """The texts' words, about ``PIECE_BYTES`` at a time."""
    piece, size = [], 0
    for text in texts:
        piece.append(text.split())
        size += len(text)
        if size > PIECE_BYTES:
            yield piece
            piece, size = [], 0
    yield piece


def in_blocks(docs: DataFrame, id_col: str, lang_col: str, text_col: str) -> DataFrame:
    """``id``, ``text_key``, ``lang``, ``text``, the number of the ``language`` and a ``block`` of texts in it."""
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"), F.coalesce(lang_col, F.lit("")).alias("lang"), F.col(text_col).alias("text"))
    sizes = source.groupBy("lang").agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("size")).orderBy("lang").collect()
    least, most = BLOCK_BYTES
    block = min(most, max(least, sum(r.size for r in sizes) // (2 * spark.sparkContext.defaultParallelism)))
    languages = spark.createDataFrame([(r.lang, k, r.size // block + 1) for k, r in enumerate(sizes)], "lang string, language int, blocks long")
    return source.join(F.broadcast(languages), "lang").withColumn("block", F.pmod(F.xxhash64("id", "text_key"), "blocks").cast("int")).drop("blocks")


def gram_counts(texts: DataFrame) -> DataFrame:
    """``language``, ``block``, ``gram``, ``n`` over all texts."""

    def count(key, table):
        found = [np.unique(text_grams(piece), return_counts=True) for piece in pieces(as_bytes(unpacked(table).column("text")))]
        pa.default_memory_pool().release_unused()
        grams, n = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(grams, kind="stable")
        grams, n = grams[order], n[order]
        first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])) if len(grams) else np.empty(0, np.int64)
        n = np.add.reduceat(n, first) if len(first) else n
        return pa.table({**{name: pa.repeat(value, len(first)) for name, value in zip(("language", "block"), key, strict=True)}, "gram": grams[first], "n": n})

    return packed(texts.select("language", "block", "text")).groupBy("language", "block").applyInArrow(count, "language int, block int, gram long, n long")


def train(counts: DataFrame) -> DataFrame:
    """``language``, ``gram`` and ``chance``: how likely the n-gram's last byte is after the others, by a modified Kneser-Ney model.

    The highest order counts n-grams, each lower one in how many n-grams of
    the next order they end.  Discounts come from how many n-grams have one,
    two, three and four counts.
    """
    levels = [saved(counts.groupBy("language", "gram").agg(F.sum("n").alias("n")), "grams")]
    for k in range(ORDER - 1, 0, -1):
        levels.append(saved(levels[-1].groupBy("language", (F.col("gram") % 256**k).alias("gram")).agg(F.count("*").alias("n")), "grams"))
    chances = None
    for k, counted in enumerate(reversed(levels), 1):
        few = counted.where("n <= 4").groupBy("language").agg(*(F.greatest(F.count_if(F.col("n") == c), F.lit(1)).alias(f"n{c}") for c in range(1, 5)))
        y = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))
        discounts = [F.greatest(F.lit(0.1), F.lit(c) - (c + 1) * y * F.col(f"n{c + 1}") / F.col(f"n{c}")).alias(f"d{c}") for c in (1, 2, 3)]
        level = F.least(F.col("n"), F.lit(3))
        discount = F.least(F.coalesce(F.when(level == 1, F.col("d1")).when(level == 2, F.col("d2")).otherwise(F.col("d3")), F.lit(0.5)), F.col("n") * 0.9)
        within = Window.partitionBy("language", F.expr("gram div 256"))
        rows = counted.join(F.broadcast(few.select("language", *discounts)), "language", "left").withColumn("discount", discount)
        rows = rows.withColumns({"total": F.sum("n").over(within), "left_over": F.sum("discount").over(within)})
        lower = F.lit(1 / 256)
        if chances is not None:
            rows = rows.withColumn("ending", F.col("gram") % 256 ** (k - 1)).join(chances.toDF("language", "ending", "lower"), ["language", "ending"])
            lower = F.col("lower")
        done = [counted] if chances is None else [counted, chances]
        chances = saved(rows.select("language", "gram", ((F.col("n") - F.col("discount") + F.col("left_over") * lower) / F.col("total")).alias("chance")), "chances")
        discard(*done)
    return chances


def by_block(counts: DataFrame, chances: DataFrame) -> DataFrame:
    """For each ``language`` and ``block`` its n-grams and their surprises, packed."""
    rows = counts.join(chances, ["language", "gram"]).select("language", "block", "gram", (-F.log("chance")).cast("float").alias("surprise"))
    return saved(packed(rows, "gram"), "surprises")


def packed(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` as a few compressed tables for each ``language`` and ``block``, which take far less disk on their way to another task."""

    def pack(held):
        table = pa.Table.from_batches(held).sort_by([(name, "ascending") for name in ("language", "block", *order)])
        language, block = (table.column(c).to_numpy() for c in ("language", "block"))
        starts = np.flatnonzero(np.append(True, (language[1:] != language[:-1]) | (block[1:] != block[:-1])))
        tables = []
        for start, end in zip(starts, [*starts[1:], len(table)], strict=True):
            sink = pa.BufferOutputStream()
            own = table.slice(start, end - start).drop_columns(["language", "block"]).combine_chunks()
            with pa.ipc.new_stream(sink, own.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_table(own)
            tables.append(sink.getvalue().to_pybytes())
        return pa.RecordBatch.from_arrays([pa.array(language[starts]), pa.array(block[starts]), pa.array(tables, pa.binary())], ["language", "block", "packed"])

    def by_task(batches):
        held, size = [], 0
        for batch in batches:
            if len(batch):
                held.append(batch)
                size += batch.nbytes
            if size > PACK_BYTES:
                yield pack(held)
                held, size = [], 0
        if held:
            yield pack(held)

    return rows.mapInArrow(by_task, "language int, block int, packed binary")


def unpacked(table: pa.Table) -> pa.Table | None:
    """The rows of one block, None if it has none."""
    tables = [pa.ipc.open_stream(x).read_all() for x in table.column("packed").to_pylist()]
    return pa.concat_tables(tables) if tables else None


def plain_measures(text: bytes, words: list[bytes]) -> tuple[int, int, int, int]:
    """Characters in words, symbols, repeated lines with a word, and words in three-word runs that the text has twice or more."""
    characters = sum(len(w) for w in words) - len(text.translate(None, FIRST_BYTES))
    symbols = len(text) - len(text.translate(None, SYMBOLS.encode()))
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) > 3:
        number = {w: k for k, w in enumerate(dict.fromkeys(words))}
        ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        runs = (ids[:-2] * len(number) + ids[1:-1]) * len(number) + ids[2:]
        order = np.argsort(runs)
        same = runs[order][1:] == runs[order][:-1]
        twice = np.zeros(len(runs), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        covered = np.zeros(len(words), bool)
        for k in range(3):
            covered[k : k + len(runs)] |= twice
        repeated = int(covered.sum())
    return characters, symbols, len(lines) - len(set(lines)), repeated


#: Every byte but those that continue a character.
FIRST_BYTES = bytes(b for b in range(256) if not 0x80 <= b < 0xC0)
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def in_order(packed_scores: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A block's n-grams, sorted, and their surprises.  What sorting took is given back before texts are unpacked."""
    scores = unpacked(packed_scores)
    # A block without words has no n-grams.
    grams, surprise = (scores.column(c).to_numpy() for c in ("gram", "surprise")) if scores else (np.empty(0, np.int64), np.empty(0, np.float32))
    del scores
    order = np.argsort(grams)
    grams = grams[order]
    return grams, surprise[order]


def measure(texts: DataFrame, surprises: DataFrame) -> DataFrame:
    """``id``, ``text_key``, ``lang``, the plain measures and ``surprise`` (null without words) of each text."""

    def rows(key, table, scores):
        grams, surprise = in_order(scores)
        pa.default_memory_pool().release_unused()
        table = unpacked(table)
        texts = as_bytes(table.column("text"))
        table = table.drop_columns("text")
        found, means = [], []
        for piece in pieces(texts):
            sums = np.cumsum(np.append(0.0, surprise[np.searchsorted(grams, text_grams(piece))]))
            ends = np.cumsum([0, *(sum(map(len, words)) + len(words) for words in piece)])
            means += [total / len(words) if words else None for total, words in zip((sums[ends[1:]] - sums[ends[:-1]]).tolist(), piece, strict=True)]
            found += [(len(words), *plain_measures(text, words)) for text, words in zip(texts[len(found) :], piece, strict=False)]
        columns = {name: pa.array([x[k] for x in found], pa.int64()) for k, name in enumerate(MEASURES)}
        return pa.table({**{c: table.column(c) for c in ("id", "text_key", "lang")}, **columns, "surprise": pa.array(means, pa.float64())})

    kind = texts.schema["id"].dataType.simpleString()
    both = packed(texts).groupBy("language", "block").cogroup(surprises.groupBy("language", "block"))
    return both.applyInArrow(rows, f"id {kind}, text_key long, lang string, {', '.join(f'{m} long' for m in MEASURES)}, surprise double")


def judge(docs: DataFrame, id_col: str = "doc_id", lang_col: str = "lang", text_col: str = "text", reach: float = REACH) -> DataFrame:
    """``id``, ``text_key``, ``lang``, the measures, ``base_failed`` and ``kept`` of each row.

    Texts under 50 words, null ones included, and texts of which more than half
    the words are in repeated three-word runs fail at once.  The others are
    kept if their surprise lies within the bounds of their language, which are
    ``reach`` quartile distances beyond the quartiles.  A null language is one of its own.
    """
    ship_package(docs.sparkSession)
    texts = in_blocks(docs, id_col, lang_col, text_col)
    counts = saved(gram_counts(texts), "block-grams")
    chances = train(counts)
    surprises = by_block(counts, chances)
    discard(counts, chances)
    found = saved(measure(texts, surprises), "measures")
    discard(surprises)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    found = found.withColumn("base_failed", failed)
    quartiles = found.where("not base_failed").groupBy("lang").agg(F.percentile_approx("surprise", [0.25, 0.75], 10_000).alias("q"))
    low, high = F.col("q")[0], F.col("q")[1]
    bands = quartiles.select("lang", (low - reach * (high - low)).alias("lowest"), (high + reach * (high - low)).alias("highest"))
    within = F.coalesce(F.col("surprise").between(F.col("lowest"), F.col("highest")), F.lit(False))
    return found.join(bands, "lang", "left").withColumn("kept", ~F.col("base_failed") & within)


def keep_good(docs: DataFrame, id_col: str = "doc_id", lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps."""
    kept = judge(docs, id_col, lang_col, text_col).where("kept").select(F.col("id").alias("__id"), F.col("text_key").alias("__key"), F.col("lang").alias("__lang"))
    same = docs[id_col].eqNullSafe(F.col("__id")) & (text_key(docs[text_col]) == F.col("__key")) & (F.coalesce(docs[lang_col], F.lit("")) == F.col("__lang"))
    return docs.join(kept, same, "left_semi")
