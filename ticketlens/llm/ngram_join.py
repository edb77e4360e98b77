"""Link documents whose sets of word n-grams have a Jaccard similarity of 0.8 or more.

Each set is put in one global order, rare n-grams first.  Two sets can only be
similar if they share an n-gram among the first fifth of each (prefix filter),
so only these are joined.  Lengths and positions rule out further pairs, then
counts of the sets' parts do, and what is left is compared exactly, once.

A group of thousands of near copies has millions of pairs, all of which say
the same.  So each n-gram first offers one partner to all sets that hold it: the
one nearest to what they have in common, which most of a group link with.  Only
n-grams that still join sets from different groups offer another, and in the
end all pairs between different groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.components import add_links
from ticketlens.llm.text import as_bytes, count_hashes, discard, distinct, hash_windows, saved, slot_of, spread_over, text_key, word_hashes
from ticketlens.session import ship_package

#: A set's n-grams are counted in at least so many ranges of hashes, and in one for every four to eight n-grams.
PARTS = 64
#: Turns in which each n-gram offers one partner; then all pairs that are left are compared.
TURNS = 2
#: Offered partners that a set is compared with in one turn, those of most of its n-grams first.
PARTNERS = 8


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words, A-Z lower-cased; a shorter text is one run."""
    words = word_hashes(text.lower())
    return distinct(hash_windows(words, min(width, len(words)))) if len(words) else words


def set_id(grams: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - 2**63


def counts_by_range(grams: np.ndarray) -> bytes:
    """How many of a set's n-grams lie in each of equal ranges of hashes, a byte for each range."""
    bits = max(PARTS, len(grams) // 4).bit_length() - 1
    return np.minimum(np.bincount((grams >> np.uint64(64 - bits)).astype(np.int64), minlength=2**bits), 255).astype(np.uint8).tobytes()


def least_difference(x: bytes, y: bytes) -> int:
    """So many n-grams at least are in only one of two sets, by their ``counts_by_range``."""
    x, y = (np.frombuffer(c, np.uint8).astype(np.int64) for c in sorted((x, y), key=len))
    return int(np.abs(x - np.minimum(y.reshape(len(x), -1).sum(axis=1), 255)).sum())


def shingle_prefixes(docs: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """Each document's set id, set size and rarest n-grams; ``lanes`` tells over how many tasks an n-gram's rows are spread."""
    # n-grams that share a slot of the counts only change the order, not the result.
    counts = count_hashes(docs, text_col, lambda text: shingle_set(text, width))
    usual = spread_over(counts)
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def rows(batches):
        for batch in batches:
            sizes, ids, grams, lanes, parts = [], [], [], [], []
            for text in as_bytes(batch.column("text")):
                own = shingle_set(text, width)
                n = shared.value[slot_of(own)]
                first = np.lexsort((own, n))[: len(own) - (percent * len(own) + 99) // 100 + 1] if len(own) else []
                sizes.append(len(own))
                ids.append(set_id(own))
                parts.append(counts_by_range(own))
                grams.append(own[first].view(np.int64))
                lanes.append((n[first] // usual + 1).astype(np.int32))
            ends = np.cumsum([0, *map(len, grams)], dtype=np.int32)
            lists = [pa.ListArray.from_arrays(ends, np.concatenate(x)) if x else pa.array([], pa.list_(kind)) for x, kind in ((grams, pa.int64()), (lanes, pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), *lists, pa.array(parts, pa.binary())], ["id", "text_key", "n", "set_id", "grams", "lanes", "parts"])

    kind = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"), F.col(text_col).alias("text"))
    return saved(source.mapInArrow(rows, f"id {kind}, text_key long, n long, set_id long, grams array<long>, lanes array<int>, parts binary"), "shingles")


def may_match(a: str, b: str, percent: int) -> Column:
    """Length and positional filter for two sets that share an n-gram; a similar pair passes at the first n-gram that it shares."""
    n, m, i, j = (F.col(f"{x}.{y}") for y in ("n", "pos") for x in (a, b))
    most = F.least(n - i, m - j)
    return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & (most * (100 + percent) >= (n + m) * percent)


def likely_pairs(pairs: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Without the pairs ``a``, ``b`` whose counts by hash range already differ too much (suffix filter)."""

    def check(batches):
        for batch in batches:
            apart = np.fromiter(map(least_difference, batch.column("x").to_pylist(), batch.column("y").to_pylist()), np.int64, len(batch))
            total = batch.column("n").to_numpy() + batch.column("m").to_numpy()
            least = -(-percent * total // (100 + percent))
            yield batch.select(["a", "b"]).filter(pa.array(apart <= total - 2 * least))

    left, right = (parts.select(F.col("set_id").alias(k), F.col("parts").alias(v), F.col("n").alias(n)) for k, v, n in (("a", "x", "n"), ("b", "y", "m")))
    return pairs.join(left, "a").join(right, "b").mapInArrow(check, "a long, b long")


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of the pairs ``a``, ``b``, those whose sets are similar enough."""

    def check(batches):
        for batch in batches:
            good = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist(), strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                good.append((100 + percent) * len(np.intersect1d(x, y, assume_unique=True)) >= percent * (len(x) + len(y)))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    left, right = (sets.select(F.col("set_id").alias(k), F.col("grams").alias(v)) for k, v in (("a", "x"), ("b", "y")))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(check, "a long, b long")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id reachable by links) of each document.

    Two documents link when 100 * intersection >= ``percent`` * union.  A text
    under ``width`` words is one n-gram; a document without words links with
    nothing.  Rows that repeat an id are judged by their own text.  A null id
    is never the smallest, unless a group has no other.  ``text_key`` and
    ``group`` (null without words) tell such rows and groups apart.
    """
    ship_package(docs.sparkSession)
    all_sets = shingle_prefixes(docs, id_col, text_col, width, percent)
    rows = all_sets.select("id", "set_id", "n", F.posexplode(F.arrays_zip("grams", "lanes")).alias("pos", "x")).select(
        "set_id", "n", "pos", F.col("x.grams").alias("gram"), F.when(F.col("x.lanes") > 1, F.pmod(F.xxhash64("id"), "x.lanes")).alias("lane"))
    rows.createOrReplaceTempView("shingle_rows")
    spread = docs.sparkSession.sql("""
        SELECT DISTINCT gram, set_id, n, pos FROM (
            SELECT *, min(set_id) OVER w AS low, max(set_id) OVER w AS high FROM shingle_rows WINDOW w AS (PARTITION BY gram, lane)
        ) WHERE low != high OR lane IS NOT NULL""")
    members = saved(spread, "shared-shingles")
    parts = saved(all_sets.select("set_id", "n", "parts").join(members.select("set_id").distinct(), "set_id", "left_semi").dropDuplicates(["set_id"]), "parts")
    prefixes, all_sets = all_sets, saved(all_sets.select("id", "text_key", "n", "set_id"), "set-ids")
    discard(prefixes)

    roots = tried = sets = None
    used = [members, parts]
    for turn in range(TURNS + 1):
        labelled = members.withColumn("root", F.col("set_id")) if roots is None else members.join(roots, members.set_id == roots.node, "left").select(members["*"], F.coalesce("root", "set_id").alias("root"))
        # First the set with the fewest rarer n-grams, as it is nearest to what all have in common, then any.
        partner = F.min_by(F.struct("set_id", "n", "pos", "root"), F.struct(F.col("pos") * F.lit(int(turn == 0)), F.xxhash64(F.lit(turn), "set_id")))
        open_grams = labelled.groupBy("gram").agg(partner.alias("y"), F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
        x = labelled.select("gram", F.struct("set_id", "n", "pos", "root").alias("x"))
        if turn < TURNS:
            pairs = x.join(open_grams.select("gram", "y"), "gram").where(F.col("x.root") != F.col("y.root")).where(may_match("x", "y", percent))
            offers = pairs.groupBy("x.set_id", F.col("y.set_id").alias("other")).agg(F.count(F.lit(1)).alias("times"))
            best = Window.partitionBy("set_id").orderBy(F.desc("times"), "other")
            pairs = offers.withColumn("place", F.row_number().over(best)).where(F.col("place") <= PARTNERS)
        else:
            x = x.join(open_grams.select("gram"), "gram", "left_semi")
            pairs = x.join(x.withColumnRenamed("x", "y"), "gram").where(F.col("x.root") < F.col("y.root")).where(may_match("x", "y", percent)).select("x.set_id", F.col("y.set_id").alias("other"))
        pairs = pairs.select(F.least("set_id", "other").alias("a"), F.greatest("set_id", "other").alias("b")).distinct()
        pairs = saved(likely_pairs(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), parts, percent), "pairs")
        used.append(pairs)
        if pairs.isEmpty():
            continue
        # Whole sets are fetched only for what is left, which is few documents after the first turn.
        wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
        fetched = shared_sets(docs, all_sets, wanted if sets is None else wanted.join(sets, "set_id", "left_anti"), id_col, text_col, width)
        used.append(fetched)
        sets = fetched if sets is None else sets.union(fetched)
        found = saved(similar_pairs(pairs, sets.join(wanted, "set_id", "left_semi"), percent), "similar")
        tried = pairs if tried is None else tried.union(pairs)
        if not found.isEmpty():
            roots = add_links(roots, found)
    discard(*used)

    root = F.when(F.col("n") > 0, F.col("set_id"))
    result = all_sets.select("id", "text_key", "n", root.alias("group"))
    if roots is not None:
        result = result.join(roots.withColumnRenamed("node", "group"), "group", "left").select("id", "text_key", "n", F.coalesce("root", "group").alias("group"))
    smallest = result.where("group IS NOT NULL").groupBy("group").agg(F.min("id").alias("smallest"), F.count("*").alias("members")).where("members > 1")
    return result.join(smallest, "group", "left").select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("smallest", "id").alias("component_id"), "text_key", "group")


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without near copies: the row with the smallest id of each group stays, and every row without words."""
    found = near_copies(docs, id_col, text_col)
    first = found.where("group IS NOT NULL").groupBy("group").agg(F.min(F.struct("doc_id", "text_key")).alias("at")).select("at.*")
    kept = first.union(found.where("group IS NULL").select("doc_id", "text_key").distinct()).toDF("__id", "__key")
    joined = docs.join(kept, docs[id_col].eqNullSafe(F.col("__id")) & (text_key(docs[text_col]) == F.col("__key")), "left_semi")
    return joined.dropDuplicates([id_col, text_col])


def shared_sets(docs: DataFrame, all_sets: DataFrame, set_ids: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """The whole set of each of ``set_ids``, from one document that has it."""
    wanted = saved(all_sets.join(set_ids, "set_id", "left_semi").groupBy("set_id").agg(F.min(F.struct("id", "text_key")).alias("at")), "wanted")

    def rows(batches):
        for batch in batches:
            grams = [shingle_set(text, width).tobytes() for text in as_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("set_id"), pa.array(grams, pa.binary())], ["set_id", "grams"])

    texts = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"), F.col(text_col).alias("text"))
    at = F.col("id").eqNullSafe(F.col("at.id")) & (F.col("text_key") == F.col("at.text_key"))
    found = likely_members(texts, wanted.select("at.*")).join(wanted, at)
    return saved(found.select("set_id", "text").mapInArrow(rows, "set_id long, grams binary"), "sets")


def likely_members(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``id`` and ``text_key`` are in ``wanted``, and a few others, without a shuffle of the texts.

    Every task gets a table of 2**24 bits, one for all rows whose hashes have the
    same first 18 and last 6 bits, so its size doesn't grow with the number of rows.
    """
    key = F.xxhash64("id", "text_key")
    first, last = F.shiftrightunsigned(key, 46), key.bitwiseAND(63).cast("int")
    marks = wanted.groupBy(first.alias("first")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), last)).alias("marks"))
    return texts.join(F.broadcast(marks), first == F.col("first")).where(F.getbit("marks", last) == 1).select(texts["*"])
