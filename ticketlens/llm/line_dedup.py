"""Drop lines that a document with a smaller id holds already.

Only hashes of the lines are sorted and compared.  They are range-partitioned
by line, with the document and the position as the secondary order, so that
the first document of each line comes first in its run.  What goes back to the
texts is one bitmap for each document that loses a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.text import SPACES, text_key

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A line's rows are dealt over so many lanes first, so that a line found in a third of all documents is spread over many tasks.
LANES = 512


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10) -> DataFrame:
    """For each document that loses lines: id, text key, ``keep`` (array of 64-bit words) and ``n_dropped``.

    Bit ``i % 64`` of word ``i / 64`` tells whether line ``i`` stays; words
    after the last one with a dropped line are left out.  A line's key is the
    line without white space at its ends and with A-Z lower-cased; keys under
    ``min_chars`` characters never lose a line.  A null id counts as smaller
    than any other.
    """
    key = F.translate(F.btrim(F.col("line"), F.lit(SPACES)), UPPER, LOWER)
    lines = (
        docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"), F.posexplode(split_lines(F.col(text_col))).alias("pos", "line"))
        .select("id", "text_key", "pos", key.alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("id", "text_key", "pos", F.xxhash64(F.lit(1), "key").alias("h1"), F.xxhash64(F.lit(2), "key").alias("h2"), F.pmod(F.xxhash64("id"), F.lit(LANES)).cast("int").alias("lane"))
    )
    first = F.first("id").over(Window.partitionBy("h1", "h2", "lane").orderBy("id", "pos"))
    seen = lines.repartitionByRange("h1", "h2", "lane").select("*", (~F.col("id").eqNullSafe(first)).alias("dropped"))
    # The first document of each lane is left; of these, the first of all lanes keeps the line.
    seen = seen.withColumn("lane", F.when(F.col("dropped"), F.col("lane")).otherwise(-1))
    dropped = seen.select("*", (~F.col("id").eqNullSafe(first)).alias("late")).where("dropped or late")
    words = dropped.groupBy("id", "text_key", F.expr("pos div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, pos % 64))").alias("bits"))
    runs = words.groupBy("id", "text_key").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("runs"), F.sum(F.bit_count("bits")).alias("n_dropped"))
    filled = F.expr("""flatten(transform(runs, (r, i) -> concat(
        array_repeat(-1L, cast(r.word - if(i = 0, -1L, runs[i - 1].word) - 1 as int)), array(~r.bits))))""")
    return runs.select("id", "text_key", filled.alias("keep"), "n_dropped")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10) -> DataFrame:
    """``docs`` with the kept lines as text, and ``n_lines`` (before dropping) and ``n_dropped``.

    Null and empty texts have one empty line and become empty texts.  Rows with
    one id are one document, whose copies don't count against each other.
    Columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    maps = line_keep_bitmaps(docs, id_col, text_col, min_chars).select(
        F.col("id").alias("__id"), F.col("text_key").alias("__key"), F.col("keep").alias("__keep"), F.col("n_dropped").alias("__dropped"))
    joined = docs.join(maps, docs[id_col].eqNullSafe(F.col("__id")) & (text_key(docs[text_col]) == F.col("__key")), "left")
    lines = split_lines(F.col(text_col))
    kept = F.filter(lines, lambda _, i: F.coalesce(F.getbit(F.get("__keep", F.floor(i / 64).cast("int")), i % 64), F.lit(1)) == 1)
    return joined.withColumns({
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.coalesce("__dropped", F.lit(0)).cast("long"),
        text_col: F.when(F.col("__keep").isNull(), F.coalesce(F.col(text_col), F.lit(""))).otherwise(F.array_join(kept, "\n")),
    }).drop("__id", "__key", "__keep", "__dropped")
