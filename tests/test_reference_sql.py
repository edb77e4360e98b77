"""Jobs against the reference SQL beside them, run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pytest

from ticketlens.plans import insight_jobs, profile_jobs, resolution_times, search_jobs, ticket_jobs

CASES = {
    "compose_labeled_text": (ticket_jobs.compose_labeled_text, ticket_jobs.COMPOSE_LABELED_TEXT_SQL),
    "compose_narrative_text": (ticket_jobs.compose_narrative_text, ticket_jobs.COMPOSE_NARRATIVE_TEXT_SQL),
    "prepare_tickets": (ticket_jobs.prepare_tickets, ticket_jobs.PREPARE_TICKETS_SQL),
    "filter_blank_text": (ticket_jobs.filter_blank_text, ticket_jobs.FILTER_BLANK_TEXT_SQL),
    "filter_symbol_only": (ticket_jobs.filter_symbol_only, ticket_jobs.FILTER_SYMBOL_ONLY_SQL),
    "filter_min_letters": (ticket_jobs.filter_min_letters, ticket_jobs.FILTER_MIN_LETTERS_SQL),
    "filter_null_text": (ticket_jobs.filter_null_text, ticket_jobs.FILTER_NULL_TEXT_SQL),
    "null_marker_normalization": (ticket_jobs.null_marker_normalization, ticket_jobs.NULL_MARKER_NORMALIZATION_SQL),
    "latest_ticket_versions": (ticket_jobs.latest_ticket_versions, ticket_jobs.LATEST_TICKET_VERSIONS_SQL),
    "ticket_key_conflicts": (ticket_jobs.ticket_key_conflicts, ticket_jobs.TICKET_KEY_CONFLICTS_SQL),
    "profile_columns": (profile_jobs.profile_columns, profile_jobs.PROFILE_COLUMNS_SQL),
    "profile_text_length": (profile_jobs.profile_text_length, profile_jobs.PROFILE_TEXT_LENGTH_SQL),
    "preview_tickets": (profile_jobs.preview_tickets, profile_jobs.PREVIEW_TICKETS_SQL),
    "index_stats": (profile_jobs.index_stats, profile_jobs.INDEX_STATS_SQL),
    "index_coverage": (profile_jobs.index_coverage, profile_jobs.INDEX_COVERAGE_SQL),
    "validate_ticket_index": (search_jobs.validate_ticket_index, search_jobs.VALIDATE_TICKET_INDEX_SQL),
    "knn_search": (search_jobs.knn_search, search_jobs.KNN_SEARCH_SQL),
    "knn_search_k10": (search_jobs.knn_search_k10, search_jobs.KNN_SEARCH_K10_SQL),
    "resolution_time_drivers": (resolution_times.resolution_time_drivers, resolution_times.RESOLUTION_TIME_DRIVERS_SQL),
    "insight_log_read": (insight_jobs.insight_log_read, insight_jobs.INSIGHT_LOG_READ_SQL),
    "insight_log_latest": (insight_jobs.insight_log_latest, insight_jobs.INSIGHT_LOG_LATEST_SQL),
}


def _duck(tables_dir, sql):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 9)) if not math.isnan(v) else ("nan",)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, tables_dir, name):
    job, sql = CASES[name]
    df = job(spark, tables_dir)
    cols, want = _duck(tables_dir, sql)
    got = [tuple(r[c] for c in cols) for r in df.collect()]
    assert sorted(df.columns) == sorted(cols)
    assert sorted(map(_norm, got), key=repr) == sorted((_norm(tuple(r)) for r in want), key=repr)
