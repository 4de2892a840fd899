"""Plan shape: no Python evaluation, narrow scans, no per-key windows or
joins where an aggregation suffices."""

from __future__ import annotations

import pytest

from orderflow.plans import audit, reports, routing


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scan_reads_only_used_columns(spark, small):
    text = plan(reports.profit_by_dimension_over_input(spark, small))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("ProductName" not in s and "OrderDate" not in s for s in schemas)


def test_routing_has_no_window_per_key(spark, small):
    assert "Window" not in plan(routing.route_rows(spark, small))


def test_accepted_reports_need_no_join(spark, small):
    text = plan(reports.profit_by_region_accepted(spark, small))
    assert "SortMergeJoin" not in text and "ShuffledHashJoin" not in text
