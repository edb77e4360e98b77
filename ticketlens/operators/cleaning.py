"""Ticket text operators: compose, clean, rewrite and filter, one projection each.

All of these are narrow transformations (no shuffle) built from the column
expressions in ``ticketlens.functions.text``; they chain with ``df.transform``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions import text as tx

# The columns a retrieval index keeps next to each cleaned text.
RETRIEVAL_COLUMNS = ["row_id", "ticket_key", "store_number", "status", "priority", "business_priority"]
LABEL_COLUMNS = ["store_number", "status", "priority", "business_priority", "blocked_status", "request_status"]


def compose_labeled_text(df: DataFrame) -> DataFrame:
    """``row_id, ticket_key, text``: text fields and labelled categories in one text."""
    return df.select("row_id", "ticket_key", tx.labeled_text().alias("text"))


def compose_narrative_text(df: DataFrame) -> DataFrame:
    """``row_id, combined_text``: summary, description and last comment."""
    return df.select("row_id", tx.narrative_text().alias("combined_text"))


def prepare_tickets(df: DataFrame) -> DataFrame:
    """Labelled text per ticket, dropping texts with no non-white-space character."""
    return compose_labeled_text(df).where(tx.has_non_ws("text"))


def cleaned_text_column(rules: Sequence[tuple[str, str]] = tx.CLEAN_RULES):
    """The narrative text of a ticket run through the cleaning chain."""
    return tx.clean_text(tx.narrative_text(), rules)


def clean_tickets(
    df: DataFrame,
    keep: Sequence[str] = RETRIEVAL_COLUMNS,
    rules: Sequence[tuple[str, str]] = tx.CLEAN_RULES,
) -> DataFrame:
    """Retrieval columns plus ``cleaned_text``; tickets that clean to ``""`` are dropped."""
    return df.select(*keep, tx.non_empty_or_drop(cleaned_text_column(rules)).alias("cleaned_text"))


def rewrite_column(df: DataFrame, col: str, out_col: str | None = None, null_as: str | None = "nan") -> DataFrame:
    """The literal rewrite of ``col`` (in place unless ``out_col`` is given); keeps every row."""
    return df.withColumn(out_col or col, tx.rewrite_text(col, null_as))


def filter_blank_text(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` holds a character that is not white space."""
    return df.where(tx.has_non_ws(col))


def filter_null_text(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNotNull())


def filter_symbol_only(df: DataFrame, col: str) -> DataFrame:
    """Drop non-null values made only of digits, underscores and symbols (once stripped)."""
    return df.where(F.col(col).isNotNull() & ~tx.is_symbol_only(col))


def filter_min_letters(df: DataFrame, col: str, n: int = 10) -> DataFrame:
    """Keep values with at least ``n`` ASCII letters."""
    return df.where(F.col(col).isNotNull() & (tx.ascii_letter_count(col) >= n))


def null_markers_to_null(df: DataFrame, cols: Sequence[str] = LABEL_COLUMNS,
                         markers: Sequence[str] = tx.NULL_MARKERS) -> DataFrame:
    """Exact null markers in ``cols`` become null."""
    return df.select(
        *[tx.null_markers_to_null(c, markers).alias(c) if c in cols else F.col(c) for c in df.columns]
    )
