"""Profiling jobs: what a table holds before anything is built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions import text as tx
from ticketlens.operators import cleaning, profile
from ticketlens.operators.joins import ensure_parallel
from ticketlens.sources import index_store, tables

TEXT_COLUMNS = ["description", "resolution", "summary", "last_comment"]


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticket column in order with its count of missing values."""
    return profile.profile_columns(tables.tickets(spark, tables_dir))


def profile_text_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean character length of the ticket text columns, a missing value counting as 0."""
    return profile.profile_text_length(tables.tickets(spark, tables_dir), TEXT_COLUMNS)


def ticket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets loaded, left after cleaning and left after preparing, in one pass."""
    t = ensure_parallel(tables.tickets(spark, tables_dir))
    return t.agg(
        F.count(F.lit(1)).cast("long").alias("loaded"),
        F.count_if(cleaning.cleaned_text_column() != "").cast("long").alias("cleaned"),
        F.count_if(tx.has_non_ws(tx.labeled_text())).cast("long").alias("prepared"),
    )


def preview_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five tickets in export order."""
    return profile.preview_rows(tables.tickets(spark, tables_dir), 5, "row_id")


def approx_text_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of description length."""
    return profile.approx_length_quantiles(tables.tickets(spark, tables_dir), "description")


def approx_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct non-null values of every ticket column."""
    return profile.approx_distinct_values(tables.tickets(spark, tables_dir))


def index_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored vectors per embedder model: counts, nulls, dimensions, distinct rows."""
    return profile.vector_stats(tables.ticket_vectors(spark, tables_dir))


def index_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets lacking a vector, index vectors lacking a ticket, rows with several vectors.

    One full outer join of ticket ids with per-row vector facts and one global
    aggregate: no cross join of separate counts.
    """
    vectors = tables.ticket_vectors(spark, tables_dir)
    valid = (F.col("model") == index_store.CURRENT_MODEL) & index_store.valid_vector(
        "embedding", index_store.CURRENT_DIM
    )
    per_row = vectors.groupBy("row_id").agg(
        F.count(F.lit(1)).alias("n_vectors"), F.max(F.coalesce(valid, F.lit(False))).alias("in_index")
    )
    ids = tables.tickets(spark, tables_dir).select("row_id", F.lit(True).alias("is_ticket"))
    both = ids.join(per_row, "row_id", "full_outer")
    ticket = F.coalesce(F.col("is_ticket"), F.lit(False))
    indexed = F.coalesce(F.col("in_index"), F.lit(False))
    return both.agg(
        F.count_if(ticket & ~indexed).cast("long").alias("tickets_without_vector"),
        F.count_if(~ticket & indexed).cast("long").alias("orphan_vectors"),
        F.count_if(F.coalesce(F.col("n_vectors"), F.lit(0)) >= 2).cast("long").alias("rebuilt_rows"),
    )


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the exact profiles above return; the tests compare each job with it.
_TICKET_COLUMNS = [f.name for f in tables.TICKETS_SCHEMA.fields]

PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS BIGINT) AS position, '{c}' AS column_name, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS null_count FROM tickets"
    for i, c in enumerate(_TICKET_COLUMNS)
)

PROFILE_TEXT_LENGTH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, avg(length(coalesce({c}, '')))::DOUBLE AS mean_length FROM tickets"
    for c in TEXT_COLUMNS
)

PREVIEW_TICKETS_SQL = "SELECT * FROM tickets ORDER BY row_id LIMIT 5"

INDEX_STATS_SQL = """
SELECT model,
       CAST(count(*) AS BIGINT) AS vectors,
       CAST(count(*) - count(embedding) AS BIGINT) AS null_vectors,
       CAST(min(len(embedding)) AS INTEGER) AS min_dim,
       CAST(max(len(embedding)) AS INTEGER) AS max_dim,
       CAST(count(DISTINCT row_id) AS BIGINT) AS distinct_rows
FROM ticket_vectors
GROUP BY model
"""

INDEX_COVERAGE_SQL = """
WITH idx AS (
  SELECT DISTINCT row_id FROM ticket_vectors
  WHERE model = 'enc-a384-v2' AND embedding IS NOT NULL AND len(embedding) = 384
    AND len(list_filter(embedding, lambda x: x IS NOT NULL)) = 384
)
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM tickets t WHERE t.row_id NOT IN (SELECT row_id FROM idx))
    AS tickets_without_vector,
  (SELECT CAST(count(*) AS BIGINT) FROM idx WHERE idx.row_id NOT IN (SELECT row_id FROM tickets))
    AS orphan_vectors,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT row_id FROM ticket_vectors GROUP BY row_id HAVING count(*) >= 2))
    AS rebuilt_rows
"""
