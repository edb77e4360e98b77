"""Physical plans: text stays in the JVM, search merges partial top-k, hits (not tickets) are broadcast."""

from __future__ import annotations

import pytest

from ticketlens.operators import cleaning
from ticketlens.plans import insight_jobs, profile_jobs, search_jobs, ticket_jobs
from ticketlens.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    ticket_jobs.normalize_text, ticket_jobs.expand_labels, ticket_jobs.strip_links, ticket_jobs.strip_boilerplate,
    ticket_jobs.filter_blank_text, ticket_jobs.filter_symbol_only, ticket_jobs.filter_min_letters,
    ticket_jobs.compose_labeled_text, ticket_jobs.null_marker_normalization, ticket_jobs.latest_ticket_versions,
    ticket_jobs.ticket_key_conflicts, profile_jobs.profile_columns, profile_jobs.ticket_counts,
])
def test_text_and_profile_jobs_run_no_python(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas"):
        assert node not in plan


def test_cleaning_prunes_columns(spark, small_dir):
    plan = _plan(cleaning.clean_tickets(tables.tickets(spark, small_dir)))
    scan = plan[plan.index("FileScan"):]
    assert "resolution" not in scan.split("ReadSchema")[1].split("\n")[0]


def test_search_merges_partial_top_k(spark, small_dir):
    plan = _plan(search_jobs.knn_search_k10(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert node not in plan


def test_hits_are_broadcast_not_tickets(spark, small_dir):
    for df in (search_jobs.fetch_hits(spark, small_dir), insight_jobs.context_executive(spark, small_dir)):
        plan = _plan(df)
        assert "BroadcastHashJoin" in plan
        for block in plan.split("BroadcastExchange")[1:]:
            # The broadcast side is the hits, read from a search or a staged table, never the tickets.
            first_scan = block.split("FileScan")[1].split("\n")[0] if "FileScan" in block else ""
            assert "tickets.parquet" not in first_scan
