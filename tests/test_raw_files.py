"""Raw CSV parsing against Python's csv module, line by line (brute force)."""

from __future__ import annotations

import csv
from collections import Counter

import duckdb
import pytest

from orderflow.contract import ORDER_CONTRACT as C
from orderflow.plans import raw_files


def _lines(base):
    return duckdb.sql(f"SELECT file_id, line_no, line FROM '{base}/feed_lines.parquet'").fetchall()


def _headers(lines):
    return {f: next(csv.reader([text])) for f, n, text in lines if n == 1}


def _parse(text):
    return next(csv.reader([text]))


@pytest.fixture(scope="module", params=["small", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_csv_scan(spark, base):
    lines = _lines(base)
    header = _headers(lines)
    expected = Counter()
    for f, n, text in lines:
        if n == 1 or text == "":
            continue
        fields = _parse(text)
        for i, name in enumerate(header[f]):
            v = fields[i] if i < len(fields) else None
            expected[(f, n, i + 1, name, v if v != "" else None)] += 1
    got = Counter(tuple(r) for r in raw_files.csv_scan(spark, base).collect())
    assert got == expected


def test_project_contract(spark, base):
    lines = _lines(base)
    header = _headers(lines)
    expected = Counter()
    for f, n, text in lines:
        if n == 1 or text == "":
            continue
        fields = _parse(text)
        names = [h.strip() for h in header[f]]
        row = [f, n]
        for c in C.columns:
            i = names.index(c) if c in names else None
            v = fields[i] if i is not None and i < len(fields) else None
            row.append(v if v != "" else None)
        expected[tuple(row)] += 1
    got = Counter(tuple(r) for r in raw_files.project_contract(spark, base).collect())
    assert got == expected


def test_schema_drift_and_ragged_lines(spark, base):
    lines = _lines(base)
    header = _headers(lines)
    drift = {r["file_id"]: r for r in raw_files.schema_drift_report(spark, base).collect()}
    for f, h in header.items():
        names = [x.strip() for x in h]
        r = drift[f]
        assert r["width"] == len(h)
        assert r["missing"] == sorted(c for c in C.columns if c not in names)
        assert r["extra"] == sorted(n for n in names if n not in C.columns)
        assert r["reordered"] == ([n for n in names if n in C.columns] != [c for c in C.columns if c in names])
        assert r["padded"] == any(a != b for a, b in zip(h, names))
    expected = {}
    for f, n, text in lines:
        if n == 1:
            continue
        e = expected.setdefault(f, [0, 0, 0, 0])
        e[0] += 1
        if text == "":
            e[1] += 1
            continue
        k, w = len(_parse(text)), len(header[f])
        e[2] += k < w
        e[3] += k > w
    got = {r[0]: list(r[1:]) for r in raw_files.ragged_line_report(spark, base).collect()}
    assert got == expected


def test_columns_present_and_headers(spark, base):
    lines = _lines(base)
    header = _headers(lines)
    expected = Counter()
    for f, n, text in lines:
        if n == 1 or text == "":
            continue
        names = [x.strip() for x in header[f]]
        missing = [c for c in C.required if c not in names]
        if missing:
            expected[(f, n, "absent:" + missing[0], f"[MISSING] Row {n} missing column {missing[0]}")] += 1
    assert Counter(tuple(r) for r in raw_files.check_columns_present(spark, base).collect()) == expected
    names = Counter((f, i + 1, r, r.strip()) for f, h in header.items() for i, r in enumerate(h))
    assert Counter(tuple(r) for r in raw_files.normalize_headers(spark, base).collect()) == names


def test_load_raw_csv_files_routes_like_the_typed_feed(spark, base):
    """Parse the lines with the csv module, route them with the expected-result SQL
    of the typed feed, and name absent columns where that SQL sees NULL."""
    import pandas as pd

    from orderflow.plans import loads
    from orderflow.plans.common import typed_cte
    from orderflow.plans.routing import ROUTE_ROWS_SQL

    lines = _lines(base)
    header = _headers(lines)
    rows, missing = [], {}
    for f, n, text in lines:
        if n == 1 or text == "":
            continue
        names = [h.strip() for h in header[f]]
        missing[f] = [c for c in C.columns if c not in names]
        fields = _parse(text)
        rec = {"file_id": f, "line_no": n}
        for c in C.columns:
            i = names.index(c) if c in names else None
            v = fields[i] if i is not None and i < len(fields) else None
            rec[c] = v if v != "" else None
        rows.append(rec)
    parsed = pd.DataFrame(rows, columns=["file_id", "line_no", *C.columns])
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    con.register("order_feed", parsed)
    con.sql(f"CREATE VIEW feed_files AS SELECT * FROM '{base}/feed_files.parquet'")
    expected = Counter()
    for f, n, key, status, reason in con.sql(typed_cte() + ROUTE_ROWS_SQL).fetchall():
        if reason and reason.startswith("null:") and reason[5:] in missing[f]:
            reason = "absent:" + reason[5:]
        expected[(f, n, key, status, reason)] += 1
    got = Counter(tuple(r) for r in loads.load_raw_csv_files(spark, base).collect())
    assert got == expected
