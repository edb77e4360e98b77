"""Jobs over the raw ticket table: compose, clean, rewrite, filter, version.

Each job takes the session and the folder holding the tables and returns a
DataFrame.  Jobs whose output is a table also write it, under a folder of
their own in the shared working folder (see ``ticketlens.session``), and
log the written row count.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions import text as tx
from ticketlens.operators import cleaning, profile, versions
from ticketlens.operators.joins import ensure_parallel
from ticketlens.session import new_run_dir
from ticketlens.sources import csv_export, keyed_table, tables

log = logging.getLogger(__name__)


def _write_and_count(df: DataFrame, path: str, what: str) -> DataFrame:
    """Write ``df`` (replacing that folder), report its row count, and read it back."""
    df.write.mode("overwrite").parquet(path)
    written = df.sparkSession.read.parquet(path)
    log.info("%s: %d rows written to %s", what, written.count(), path)
    return written


def compose_labeled_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticket's text fields and labelled categories joined into one text."""
    return cleaning.compose_labeled_text(tables.tickets(spark, tables_dir))


def compose_narrative_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticket's summary, description and last comment as one narrative text."""
    return cleaning.compose_narrative_text(tables.tickets(spark, tables_dir))


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions with markup runs made one space, white space collapsed, ends stripped."""
    t = tables.tickets(spark, tables_dir)
    return t.select("row_id", tx.normalize_markup("description").alias("normalized"))


def expand_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions with Issue / Resolution / Status labels turned into phrases."""
    t = tables.tickets(spark, tables_dir)
    return t.select("row_id", tx.expand_label_phrases("description").alias("expanded"))


def strip_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions without URLs, Markdown links and wiki-style mailto links."""
    t = tables.tickets(spark, tables_dir)
    return t.select("row_id", tx.remove_links("description").alias("stripped"))


def strip_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last comments without sign-offs and greetings."""
    t = tables.tickets(spark, tables_dir)
    return t.select("row_id", tx.remove_boilerplate("last_comment").alias("stripped"))


def filter_blank_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets whose description holds a character that is not white space."""
    t = tables.tickets(spark, tables_dir).select("row_id", "description")
    return cleaning.filter_blank_text(t, "description")


def filter_symbol_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets whose description is more than digits, underscores and symbols."""
    t = tables.tickets(spark, tables_dir).select("row_id", "description")
    return cleaning.filter_symbol_only(t, "description")


def filter_min_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets whose description has at least ten ASCII letters."""
    t = tables.tickets(spark, tables_dir).select("row_id", "description")
    return cleaning.filter_min_letters(t, "description", 10)


def filter_null_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Knowledge-base documents that have a text."""
    return cleaning.filter_null_text(tables.kb_docs(spark, tables_dir), "text")


def null_marker_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label fields with the tool's textual null markers turned into nulls."""
    t = tables.tickets(spark, tables_dir).select("row_id", *cleaning.LABEL_COLUMNS)
    return cleaning.null_markers_to_null(t, cleaning.LABEL_COLUMNS)


def prepare_tickets(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled text per ticket, blank ones dropped; writes the prepared table."""
    out_dir = out_dir or new_run_dir(spark, "prepared-tickets")
    prepared = cleaning.prepare_tickets(tables.tickets(spark, tables_dir))
    return _write_and_count(prepared, out_dir, "prepared tickets")


def clean_tickets(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  csv_dir: str | None = None) -> DataFrame:
    """Cleaned retrieval text with the six retrieval columns; writes the cleaned table.

    With ``csv_dir`` the cleaned table is also exported as CSV with a header.
    """
    out_dir = out_dir or new_run_dir(spark, "cleaned-tickets")
    cleaned = cleaning.clean_tickets(ensure_parallel(tables.tickets(spark, tables_dir)))
    written = _write_and_count(cleaned, out_dir, "cleaned tickets")
    if csv_dir:
        csv_export.write_csv(written, csv_dir)
    return written


def rewrite_tickets(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Descriptions lightly rewritten by the literal rules; every row kept; writes the table."""
    out_dir = out_dir or new_run_dir(spark, "rewritten-tickets")
    rewritten = cleaning.rewrite_column(ensure_parallel(tables.tickets(spark, tables_dir)), "description")
    written = _write_and_count(rewritten, out_dir, "rewritten tickets")
    return written.select("row_id", "ticket_key", "description")


def rewrite_index_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The literal rewrite applied to the cleaned text the index stores."""
    cleaned = cleaning.clean_tickets(ensure_parallel(tables.tickets(spark, tables_dir)))
    return cleaning.rewrite_column(cleaned, "cleaned_text", "rewritten").select(
        "row_id", "ticket_key", "rewritten"
    )


def latest_ticket_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest version of every ticket key."""
    t = tables.tickets(spark, tables_dir)
    return versions.latest_versions(t, "ticket_key", ("updated_at", "row_id"))


CLEANED_BY_KEY = ["ticket_key", "row_id", "updated_at", "store_number", "status", "priority",
                  "business_priority", "cleaned_text"]


def cleaned_versions(tickets: DataFrame) -> DataFrame:
    """Tickets as rows of the by-key cleaned table (an empty text kept as a tombstone)."""
    return tickets.select(
        *CLEANED_BY_KEY[:-1], cleaning.cleaned_text_column().alias("cleaned_text")
    )


def merge_cleaned_batch(spark: SparkSession, table_root: str, batch: DataFrame, buckets: int = keyed_table.BUCKETS) -> list[int]:
    """Upsert one batch of raw tickets into the by-key cleaned table; returns the buckets rewritten.

    Every version is cleaned where it is read, before the reduction by key:
    the regex chain then runs at the scan's parallelism, and the shuffle
    carries the cleaned text and six small columns instead of the raw text
    fields.  A version that cleans to the empty string stays as a tombstone so
    that it still hides older versions; readers drop it.
    """

    def merge(now: DataFrame | None, incoming: DataFrame) -> DataFrame:
        merged = versions.latest_versions(incoming) if now is None else versions.merge_latest(now, incoming)
        return merged.select(*CLEANED_BY_KEY)

    return keyed_table.update(spark, table_root, cleaned_versions(ensure_parallel(batch)), merge, "ticket_key", buckets)


def read_cleaned_by_key(spark: SparkSession, table_root: str) -> DataFrame:
    current = keyed_table.read(spark, table_root)
    return current.where(F.col("cleaned_text") != "").select(*CLEANED_BY_KEY)


def merge_cleaned_tickets(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """The cleaned retrieval table kept by ticket key, newest version merged in."""
    table_root = table_root or new_run_dir(spark, "cleaned-by-key")
    merge_cleaned_batch(spark, table_root, tables.tickets(spark, tables_dir))
    return read_cleaned_by_key(spark, table_root)


def ticket_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys carried by more than one row, with how many distinct versions they have."""
    return profile.key_conflicts(tables.tickets(spark, tables_dir))


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the simpler jobs above return; the tests compare each job with it.
# Python's white space, as an RE2 class: tab to carriage return, the four
# separator controls, NEL and every Unicode separator.
_SQL_WS = r"\t-\r\x1c-\x1f\x{85}\p{Z}"

COMPOSE_LABELED_TEXT_SQL = """
SELECT row_id, ticket_key,
       coalesce(summary, '') || '. ' || coalesce(description, '') || '. ' || coalesce(last_comment, '')
       || '. Priority: ' || coalesce(priority, '') || ', Business Priority: ' || coalesce(business_priority, '')
       || ', Blocked Status: ' || coalesce(blocked_status, '') || ', Request Status: ' || coalesce(request_status, '')
       || '.' AS text
FROM tickets
"""

COMPOSE_NARRATIVE_TEXT_SQL = """
SELECT row_id,
       coalesce(summary, '') || '. ' || coalesce(description, '') || ' ' || coalesce(last_comment, '') AS combined_text
FROM tickets
"""

PREPARE_TICKETS_SQL = f"""
SELECT row_id, ticket_key, text
FROM ({COMPOSE_LABELED_TEXT_SQL}) AS composed
WHERE regexp_matches(text, '[^{_SQL_WS}]')
"""

FILTER_BLANK_TEXT_SQL = f"""
SELECT row_id, description FROM tickets
WHERE description IS NOT NULL AND regexp_matches(description, '[^{_SQL_WS}]')
"""

FILTER_SYMBOL_ONLY_SQL = f"""
SELECT row_id, description FROM tickets
WHERE description IS NOT NULL
  AND NOT (regexp_matches(description, '[^{_SQL_WS}]')
           AND NOT regexp_matches(description, '[\\pL\\p{{Nl}}\\p{{No}}]'))
"""

FILTER_MIN_LETTERS_SQL = """
SELECT row_id, description FROM tickets
WHERE description IS NOT NULL AND length(regexp_replace(description, '[^A-Za-z]', '', 'g')) >= 10
"""

FILTER_NULL_TEXT_SQL = "SELECT doc_id, text FROM kb_docs WHERE text IS NOT NULL"

NULL_MARKER_NORMALIZATION_SQL = "SELECT row_id, " + ", ".join(
    f"CASE WHEN {c} IN ('N/A', 'NA', 'null', '') THEN NULL ELSE {c} END AS {c}"
    for c in cleaning.LABEL_COLUMNS
) + " FROM tickets"

LATEST_TICKET_VERSIONS_SQL = """
SELECT ticket_key, row_id, store_number, status, priority, business_priority, blocked_status,
       request_status, summary, description, last_comment, resolution, created_at, updated_at
FROM tickets
QUALIFY row_number() OVER (PARTITION BY ticket_key ORDER BY updated_at DESC, row_id DESC) = 1
"""

TICKET_KEY_CONFLICTS_SQL = """
WITH versions AS (
  SELECT ticket_key, count(*) AS n, min(updated_at) AS lo, max(updated_at) AS hi
  FROM tickets
  GROUP BY ticket_key, store_number, status, priority, business_priority, blocked_status, request_status,
           summary, description, last_comment, resolution, created_at, updated_at
)
SELECT ticket_key, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_versions,
       min(lo) AS first_updated, max(hi) AS last_updated
FROM versions
GROUP BY ticket_key
HAVING sum(n) >= 2
"""
