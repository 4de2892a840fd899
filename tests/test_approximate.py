"""The approximate reports stay within their stated error of exact answers
computed by DuckDB from the routing expected-result SQL."""

from __future__ import annotations

import math

import pytest

from orderflow.plans import reports
from orderflow.plans.common import typed_cte
from tests.oracle import duckdb_rows


@pytest.fixture(scope="module", params=["small", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_distinct_orders_within_ten_percent(spark, base):
    _, exact = duckdb_rows(
        typed_cte() + "SELECT Region, count(*), count(DISTINCT OrderID) FROM routed WHERE status <> 'error' GROUP BY Region",
        base,
    )
    expected = {r[0]: (r[1], r[2]) for r in exact}
    got = {r["Region"]: (r["rows"], r["distinct_orders"]) for r in reports.approx_distinct_orders_by_region(spark, base).collect()}
    assert set(got) == set(expected)
    for region, (rows, estimate) in got.items():
        exact_rows, exact_distinct = expected[region]
        assert rows == exact_rows
        assert abs(estimate - exact_distinct) <= 0.1 * exact_distinct


def test_quantiles_within_rank_error(spark, base):
    _, exact = duckdb_rows(
        typed_cte() + "SELECT Region, list(Profit ORDER BY Profit) FROM routed WHERE status = 'inserted' GROUP BY Region",
        base,
    )
    groups = {r[0]: r[1] for r in exact}
    got = reports.profit_quantiles_by_region(spark, base).collect()
    assert {r["Region"] for r in got} == set(groups)
    for r in got:
        values = groups[r["Region"]]
        n = len(values)
        assert r["orders"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= slack
