"""What happened each week: tickets created, resolved and left open, and what the new ones are about."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.functions.text import WS, strip_ws
from ticketlens.operators.cleaning import cleaned_text_column
from ticketlens.operators.joins import broadcast_bounded, ensure_parallel
from ticketlens.operators.versions import latest_versions
from ticketlens.plans.resolution_times import RESOLVED
from ticketlens.session import new_run_dir
from ticketlens.sources import tables

SENTENCE_END = rf"(?<=[.!?])(?={WS})"
#: Shorter words say little.
WORD = r"\p{L}{4,}"
#: So many words of each group are looked up without a shuffle.
FREQUENT_WORDS = 100


def monday(time: str) -> Column:
    return F.trunc(F.col(time).cast("date"), "week")


def words(text: str) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), 0), F.lower)


def ticket_flow(tickets: DataFrame) -> DataFrame:
    """``week_start, created, resolved, open_at_end`` for each week in which a ticket was created or resolved.

    ``tickets`` has ``created_at``, ``updated_at`` and whether each is ``resolved``.
    The running total goes over one row for each week.
    """
    created = F.struct(monday("created_at").alias("week_start"), F.lit(1).alias("created"), F.lit(0).alias("resolved"))
    resolved = F.struct(monday("updated_at").alias("week_start"), F.lit(0).alias("created"), F.lit(1).alias("resolved"))
    events = tickets.select(F.inline(F.when(F.col("resolved"), F.array(created, resolved)).otherwise(F.array(created))))
    weeks = events.groupBy("week_start").agg(F.sum("created").alias("created"), F.sum("resolved").alias("resolved"))
    return weeks.withColumn("open_at_end", F.sum(F.col("created") - F.col("resolved")).over(Window.orderBy("week_start")))


def possible_best(sentences: DataFrame, weights: DataFrame, group: str, n: int, n_frequent: int) -> DataFrame:
    """The distinct ``sentences`` that can be among the ``n`` best of their group, going by its most frequent words.

    Any other word weighs at least 1 and at most as much as the least of these.
    So each sentence gets a lowest and a highest score without a shuffle of its
    words, and is out if ``n`` sentences score more even at their lowest.
    """
    groups = weights.select(group).distinct().count()
    by_weight = Window.partitionBy(group).orderBy(F.desc("weight"), "word")
    frequent = weights.withColumn("place", F.row_number().over(by_weight)).where(F.col("place") <= n_frequent).drop("place")
    known = sentences.select(group, "sentence", F.explode_outer(words("sentence")).alias("word")).join(
        broadcast_bounded(frequent, groups * n_frequent), [group, "word"], "left")
    out_dir = new_run_dir(sentences.sparkSession, "sentences")
    known.groupBy(group, "sentence").agg(
        F.greatest(F.count("word"), F.lit(1)).alias("words"), F.coalesce(F.sum("weight"), F.lit(0)).alias("known"),
        (F.count("word") - F.count("weight")).alias("others")).write.parquet(out_dir)
    counted = sentences.sparkSession.read.parquet(out_dir)
    score = lambda weight_of_others: (F.col("known") + F.col("others") * weight_of_others) / F.col("words")
    by_lowest = Window.partitionBy(group).orderBy(F.desc("lowest"))
    nth = counted.select(group, score(F.lit(1)).alias("lowest")).withColumn("place", F.row_number().over(by_lowest)).where(F.col("place") == n)
    limits = nth.join(frequent.groupBy(group).agg(F.min("weight").alias("least")), group)
    possible = F.coalesce(score(F.col("least")) >= F.col("lowest"), F.lit(True))
    return counted.join(broadcast_bounded(limits, groups), group, "left").where(possible).select(group, "sentence")


def key_sentences(texts: DataFrame, group: str, n: int = 3, n_frequent: int = FREQUENT_WORDS) -> DataFrame:
    """``group, findings``: the ``n`` best distinct sentences of each group's ``cleaned_text``, best first.

    A word weighs as much as there are texts in the group that hold it, and a
    sentence scores the mean weight of its words.  Equal scores go by the
    sentences' characters.  Words and sentences are counted before they are
    shuffled, only sentences that can be among the best are scored, and each
    task passes on only its ``n`` best.
    """
    out_dir = new_run_dir(texts.sparkSession, "word-weights")
    held = texts.select(group, F.explode(F.array_distinct(words("cleaned_text"))).alias("word"))
    held.groupBy(group, "word").agg(F.count(F.lit(1)).alias("weight")).write.parquet(out_dir)
    weights = texts.sparkSession.read.parquet(out_dir)
    sentences = texts.select(group, F.explode(F.split("cleaned_text", SENTENCE_END)).alias("sentence")).select(group, strip_ws("sentence").alias("sentence"))
    sentences = sentences.where("sentence != ''").distinct()
    possible = possible_best(sentences, weights, group, n, n_frequent)
    weighed = possible.select(group, "sentence", F.explode_outer(words("sentence")).alias("word")).join(weights, [group, "word"], "left")
    scores = weighed.groupBy(group, "sentence").agg(F.coalesce(F.sum("weight") / F.count("weight"), F.lit(0.0)).alias("score"))
    place = F.row_number().over(Window.partitionBy(group).orderBy(F.desc("score"), "sentence"))
    best = scores.withColumn("place", place).where(F.col("place") <= n)
    return best.groupBy(group).agg(F.array_sort(F.collect_list(F.struct("place", "sentence")))["sentence"].alias("findings"))


def weekly_it_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each week's ticket flow, with three key sentences from the tickets created in it.

    Each ticket counts in its newest version.  One without a time of creation,
    or created after its last update, is left out.
    """
    raw = ensure_parallel(tables.tickets(spark, tables_dir))
    # Cleaned before the versions are reduced, so that only one text a ticket is shuffled.
    short = raw.select("ticket_key", "row_id", "created_at", "updated_at", F.coalesce(F.lower(strip_ws("status")).isin(*RESOLVED), F.lit(False)).alias("resolved"),
                       cleaned_text_column().alias("cleaned_text"))
    out_dir = new_run_dir(spark, "newest-tickets")
    latest_versions(short).where("created_at <= updated_at").write.parquet(out_dir)
    tickets = spark.read.parquet(out_dir)
    findings = key_sentences(tickets.select(monday("created_at").alias("week_start"), "cleaned_text"), "week_start")
    return ticket_flow(tickets).join(findings, "week_start", "left").select(
        "week_start", "created", "resolved", "open_at_end", F.coalesce("findings", F.array().cast("array<string>")).alias("findings"))
