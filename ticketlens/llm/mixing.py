"""Mix overlapping sources to target weights, repeating as few words as possible.

Documents are summed by membership pattern (the sources they belong to).  A
min-cost flow on these few sums decides how many words each pattern gives to
each source, where every further repetition of a pattern costs more.  Each
pattern's documents are then taken in a seeded order until its words are reached.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.text import saved, text_key

#: Documents of a pattern are summed in so many groups, so that no running sum covers them all.
SLOTS = 4096
#: Ends a search; ``None`` is a source like any other.
NOTHING = object()


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def target_words(words: int, sizes: dict, weights: dict, most: int = 3) -> dict:
    """``words`` shared out by weight; what a source can't take at ``most`` repetitions goes to the others."""
    targets, free, left = {}, dict(weights), words
    while free:
        unit = left / sum(free.values())
        full = [s for s in free if free[s] * unit > most * sizes[s]]
        if not full:
            return targets | {s: w * unit for s, w in free.items()}
        for s in full:
            targets[s] = float(most * sizes[s])
            left -= targets[s]
            del free[s]
    return targets


def route_words(patterns: dict[tuple, int], targets: dict, most: int = 3) -> dict[tuple, int]:
    """Words to take from each pattern so that the sources get their targets at least cost.

    The cost of a word is the number of times its pattern was used up before,
    so each turn only opens the next repetition.  A pattern may also feed a
    source whose present supplier then serves another.
    """
    need = {s: round(t) for s, t in targets.items()}
    given: dict[tuple, int] = {}
    used = dict.fromkeys(patterns, 0)
    suppliers: dict = {s: set() for s in targets}
    for turn in range(1, most + 1):
        for start, size in patterns.items():
            while (room := size * turn - used[start]) > 0:
                fed_by, left_by, queue, end = {}, {start: NOTHING}, deque([start]), NOTHING
                while queue and end is NOTHING:
                    pattern = queue.popleft()
                    for source in (s for s in pattern if s not in fed_by):
                        fed_by[source] = pattern
                        if need[source] > 0:
                            end = source
                            break
                        others = [p for p in suppliers[source] if p not in left_by and given[p, source] > 0]
                        left_by |= dict.fromkeys(others, source)
                        queue.extend(others)
                if end is NOTHING:
                    break
                more, less, source = [], [], end
                while source is not NOTHING:
                    pattern = fed_by[source]
                    more.append((pattern, source))
                    source = left_by[pattern]
                    if source is not NOTHING:
                        less.append((pattern, source))
                words = min([room, need[end], *(given[x] for x in less)])
                for pattern, source in more:
                    given[pattern, source] = given.get((pattern, source), 0) + words
                    suppliers[source].add(pattern)
                for x in less:
                    given[x] -= words
                used[start] += words
                need[end] -= words
    return used


def take_in_order(docs: DataFrame, wanted: DataFrame, seed: int) -> DataFrame:
    """``docs`` with ``extra`` = 1 for those taken, in a seeded order, until each pattern's ``goal`` in words is reached."""
    rows = docs.withColumn("place", F.xxhash64(F.lit(seed), "id", "text_key")).withColumn("slot", F.pmod("place", F.lit(SLOTS)))
    running = Window.partitionBy("pattern").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = rows.groupBy("pattern", "slot").agg(F.sum("size").alias("words")).select("pattern", "slot", F.coalesce(F.sum("words").over(running), F.lit(0)).alias("before"))
    within = Window.partitionBy("pattern", "slot").orderBy("place", "id", "text_key").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.col("before") + F.sum("size").over(within) - F.col("size") / 2
    return rows.join(slots.join(wanted, "pattern"), ["pattern", "slot"]).select(*docs.columns, (reached < F.col("goal")).cast("int").alias("extra"))


def mix(docs: DataFrame, sources: Column, weigh: Callable[[list], dict], id_col: str = "doc_id", text_col: str = "text", most: int = 3, seed: int = 7) -> DataFrame:
    """How often each document is taken: ``id``, ``text_key``, ``members``, ``size``, ``copies`` and the arrays ``source_sizes`` and ``targets``.

    ``sources`` is the array of sources a document belongs to; ``weigh`` gets
    the sorted list of all sources (null last) and returns their weights.  The
    driver holds one number for each membership pattern.  Rows equal in id and
    text are one document, taken or left together, and give one row here.
    ``size`` is the number of words of one such row.  The same rows and seed
    give the same mix.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"), F.array_sort(F.array_distinct(sources)).alias("members"), word_count(F.col(text_col)).alias("one"))
    rows = saved(rows.groupBy("id", "text_key", "members").agg(F.first("one").alias("one"), F.sum("one").alias("size")), "sizes")
    totals = {tuple(r.members): r for r in rows.groupBy("members").agg(F.sum("size").alias("words"), F.avg("size").alias("mean")).collect()}
    patterns = {pattern: r.words for pattern, r in totals.items()}
    sizes: dict = {}
    for pattern, words in patterns.items():
        for source in pattern:
            sizes[source] = sizes.get(source, 0) + words
    targets = target_words(sum(patterns.values()), sizes, weigh(sorted(sizes, key=lambda s: (s is None, s or ""))), most)
    used = route_words(patterns, targets, most)
    plan = [(list(p), k, used[p] // max(n, 1), used[p] % max(n, 1), n, totals[p].mean, [sizes[s] for s in p], [targets[s] for s in p]) for k, (p, n) in enumerate(patterns.items())]
    plan = docs.sparkSession.createDataFrame(plan, "members array<string>, pattern int, whole long, rest long, words long, mean double, source_sizes array<long>, targets array<double>")
    rows = rows.join(plan.select("members", "pattern", "mean"), "members").select("*", (F.col("size") > F.col("mean")).alias("large"))

    # Large documents are taken first; the small ones then make up for what these missed.
    by = rows.where("large").groupBy("pattern").agg(F.sum("size").alias("large_words"))
    share = by.join(plan, "pattern").select("pattern", (F.col("rest") * F.col("large_words") / F.col("words")).alias("goal"))
    large = saved(take_in_order(rows.where("large"), share, seed), "large-documents")
    taken = large.groupBy("pattern").agg(F.sum(F.col("size") * F.col("extra")).alias("taken"))
    left = plan.join(taken, "pattern", "left").select("pattern", (F.col("rest") - F.coalesce("taken", F.lit(0))).alias("goal"))
    both = large.union(take_in_order(rows.where("not large"), left, seed))
    return both.join(plan.select("pattern", "whole", "source_sizes", "targets"), "pattern").select("id", "text_key", "members", F.col("one").alias("size"), (F.col("whole") + F.col("extra")).alias("copies"), "source_sizes", "targets")


def mixed_copies(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` as often as ``plan`` (from ``mix``) takes it."""
    plan = plan.where("copies > 0").select(F.col("id").alias("__id"), F.col("text_key").alias("__key"), F.expr("sequence(1, copies)").alias("__copies"))
    found = docs.join(plan, docs[id_col].eqNullSafe(F.col("__id")) & (text_key(docs[text_col]) == F.col("__key")))
    return found.withColumn("__copy", F.explode("__copies")).select(*(docs[c] for c in docs.columns))
