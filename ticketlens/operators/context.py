"""From search hits to one context per question.

Hits are small (``k`` rows per question), so every step here is keyed by
``query_id`` with at most ``k`` rows per key: no group can grow with the
ticket table.  Ticket text is looked up only for the hits (late
materialisation): the hit rows are joined to the raw tickets first, and the
cleaning chain then runs on the joined rows alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions import text as tx
from ticketlens.operators.cleaning import cleaned_text_column
from ticketlens.operators.joins import broadcast_bounded

FALLBACK_CONTEXT = (
    "Incident descriptions are brief or contain limited text. Assume these involve hardware faults, "
    "network issues, or vendor delays causing camera outages in retail stores."
)


def fetch_hits(hits: DataFrame, tickets: DataFrame, payload: Sequence[str] = ("ticket_key",),
               max_hits: int | None = None) -> DataFrame:
    """Attach cleaned ticket text to hits, keeping rank; hits without text are dropped.

    A hit is dropped when its ``row_id`` is in no ticket (an orphan vector) or
    the ticket cleans to the empty string.  Ranks are not renumbered.  With
    ``max_hits`` (a bound on the hit rows) the hits are broadcast when small
    enough, so the tickets are scanned in place and never shuffled.
    """
    joined = tickets.join(broadcast_bounded(hits, max_hits), "row_id")
    return joined.select(
        *hits.columns, *payload, tx.non_empty_or_drop(cleaned_text_column()).alias("cleaned_text")
    )


def fetch_text(hits: DataFrame, docs: DataFrame, id_col: str, text_col: str = "text",
               max_hits: int | None = None) -> DataFrame:
    """Attach a document text to hits by id (no cleaning); unknown ids are dropped."""
    return docs.select(id_col, text_col).join(broadcast_bounded(hits, max_hits), id_col).select(
        *hits.columns, text_col
    )


def context_concat(questions: DataFrame, hits: DataFrame, text_col: str, out_col: str = "context") -> DataFrame:
    """One row per question: ``hits_used`` and the hit texts joined by single spaces in rank order.

    Questions without hits keep a row with ``hits_used = 0`` and an empty context.
    """
    per_question = hits.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("hits_used"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", text_col))), lambda s: s[text_col]),
            " ",
        ).alias(out_col),
    )
    return (
        questions.select("query_id")
        .join(per_question, "query_id", "left")
        .select(
            "query_id",
            F.coalesce("hits_used", F.lit(0)).cast("long").alias("hits_used"),
            F.coalesce(out_col, F.lit("")).alias(out_col),
        )
    )


def context_fallback(df: DataFrame, col: str = "context", min_chars: int = 100,
                     fallback: str = FALLBACK_CONTEXT) -> DataFrame:
    """Replace contexts shorter than ``min_chars`` once stripped, flagging them."""
    flagged = tx.with_computed(df, "used_fallback", F.length(tx.strip_ws(col)) < min_chars)
    return flagged.withColumn(col, F.when(F.col("used_fallback"), F.lit(fallback)).otherwise(F.col(col)))


def context_preview(df: DataFrame, col: str = "context", n: int = 800) -> DataFrame:
    """Audit columns: the first ``n`` characters and the full length; the context is unchanged."""
    return df.withColumn("preview", F.substring(col, 1, n)).withColumn(
        "context_chars", F.length(col).cast("long")
    )


def attach_cleaned_text(hits: DataFrame, tickets: DataFrame, max_hits: int | None = None) -> DataFrame:
    """Hits whose ticket exists, with its cleaned text (``""`` when it cleans to nothing).

    An inner join with the bounded hits as the broadcast side: the tickets are
    scanned in place, and the cleaning chain runs on the matched rows only.
    Hits of orphan vectors are absent.
    """
    joined = tickets.join(broadcast_bounded(hits, max_hits), "row_id")
    return tx.with_computed(joined, "cleaned_text", cleaned_text_column()).select(*hits.columns, "cleaned_text")


def executive_verdicts(fetched: DataFrame, min_letters: int = 10) -> DataFrame:
    """Cleaned hits with their text prepared for the executive context and the filter verdicts.

    ``has_text``: the cleaned text is not empty.  ``t``: that text with markup
    runs made one space.  ``symbol_only`` and ``few_letters`` are the two drop
    rules (the second only where the first did not fire); ``kept`` is a hit
    that survives both.
    """
    staged = tx.with_computed(
        fetched.withColumn("has_text", F.col("cleaned_text") != ""), "t",
        F.when(F.col("has_text"), tx.normalize_markup("cleaned_text")),
    )
    symbol = F.col("has_text") & tx.is_symbol_only("t")
    few = F.col("has_text") & ~symbol & (tx.ascii_letter_count("t") < min_letters)
    return (
        staged.withColumn("symbol_only", symbol)
        .withColumn("few_letters", few)
        .withColumn("kept", F.col("has_text") & ~F.col("symbol_only") & ~F.col("few_letters"))
    )


def executive_hits(hits: DataFrame, tickets: DataFrame, min_letters: int = 10,
                   max_hits: int | None = None) -> DataFrame:
    """``executive_verdicts`` of the hits whose ticket exists (orphans are counted by ``executive_audit``)."""
    return executive_verdicts(attach_cleaned_text(hits, tickets, max_hits), min_letters)


def executive_context(questions: DataFrame, staged_hits: DataFrame, min_chars: int = 100,
                      fallback: str = FALLBACK_CONTEXT) -> DataFrame:
    """One row per question: ``hits_used, joined, used_fallback, context``."""
    kept = staged_hits.where("kept")
    joined = context_concat(questions, kept, "t", out_col="joined")
    return context_fallback(joined.withColumn("context", F.col("joined")), "context", min_chars, fallback)


def executive_audit(questions: DataFrame, hits: DataFrame, staged_hits: DataFrame) -> DataFrame:
    """Per question, hits retrieved and how many each executive filter removed."""
    retrieved = hits.groupBy("query_id").agg(F.count(F.lit(1)).alias("retrieved"))
    counts = staged_hits.groupBy("query_id").agg(
        F.count_if("has_text").alias("with_text"),
        F.count_if("symbol_only").alias("symbol_only"),
        F.count_if("few_letters").alias("few_letters"),
        F.count_if("kept").alias("used"),
    )
    cols = ["retrieved", "with_text", "symbol_only", "few_letters", "used"]
    return (
        questions.select("query_id")
        .join(retrieved, "query_id", "left")
        .join(counts, "query_id", "left")
        .select("query_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols])
    )
