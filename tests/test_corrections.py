"""Corrections, withdrawn files, former rules and refused orders on small
invented feeds, with the expected rows written out."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from orderflow.contract import ORDER_CONTRACT as C
from orderflow.plans import corrections, withdrawals
from orderflow.plans.common import typed_arrivals
from orderflow.plans.load_jobs import load
from orderflow.sources.tables import read_feed_files, table_path
from tests.test_loads import make_base, new_tables

FILES = tuple((f, dt.datetime(2014, 1, 1) + dt.timedelta(hours=h)) for f, h in ((1, 0), (2, 50), (3, 51), (4, 20)))


def test_lost_corrections(spark):
    base = make_base(spark, [
        (1, 2, {}), (2, 2, {"OrderID": "12.0", "UnitCost": "1.50"}),  # only reformatted
        (1, 3, {"OrderID": "13"}), (2, 3, {"OrderID": "13", "Profit": "9"}), (3, 3, {"OrderID": "13", "Profit": "1", "City": ""}),
        (1, 4, {"OrderID": "14"}), (2, 4, {"OrderID": "14", "Sales": "8"}), (3, 4, {"OrderID": "14"}),  # changed back
        (1, 5, {"OrderID": "15"}), (2, 5, {"OrderID": "15", "Profit": "x"}),  # an error is no correction
    ], FILES)
    (row,) = corrections.lost_corrections(spark, base).collect()
    assert tuple(row) == (13, 1, 3, 3, 3, ["Profit", "City"], Decimal("-2"))


def test_profit_restatements(spark):
    may, june = dt.date(2020, 5, 1), dt.date(2020, 6, 1)
    base = make_base(spark, [
        (1, 2, {"Profit": "3"}), (1, 3, {"OrderID": "13", "Profit": "1"}), (1, 4, {"Profit": "100"}),
        (4, 2, {"OrderID": "14", "Profit": "2"}), (4, 3, {"OrderID": "15", "Profit": "-2"}),
        (2, 2, {"OrderID": "16", "Profit": "5"}), (2, 3, {"OrderID": "17", "OrderDate": "6/1/2020", "Profit": ".5"}),
        (3, 2, {"OrderID": "18", "Profit": "7."}),
    ], FILES)
    rows = corrections.profit_restatements(spark, base).collect()
    found = {(r.file_id, r.month): (r.orders, r.before, r.added, r.after) for r in rows}
    assert found == {
        (1, may): (2, 0, 4, 4), (4, may): (2, 4, 0, 4), (2, may): (1, 4, 5, 9), (3, may): (1, 9, 7, 16),
        (2, june): (1, 0, Decimal(".5"), Decimal(".5")),
    }


def test_compare_loader_rules(spark):
    base = make_base(spark, [
        (1, 2, {}), (2, 2, {}),                                              # stored alike
        (1, 3, {"OrderID": "13.0"}),                                         # gained
        (1, 4, {"OrderID": "14", "ProductName": "None"}),                    # lost: a placeholder
        (1, 5, {"OrderID": "15", "Country": " "}),                           # lost: a blank required text
        (1, 6, {"OrderID": "16", "City": "  "}),                             # blank text
        (1, 7, {"OrderID": "17.0"}), (2, 7, {"OrderID": "17"}),              # another line
        (1, 8, {"OrderID": "18", "OrderDate": ""}), (1, 9, {"OrderID": ""}), (1, 10, {"OrderID": "19", "Country": None}),
    ], FILES)
    found = {r.OrderID: tuple(r)[1:] for r in corrections.compare_loader_rules(spark, base).collect()}
    assert found == {
        13: (None, None, 1, 3, "gained"), 14: (1, 4, None, None, "lost"), 15: (1, 5, None, None, "lost"),
        16: (1, 6, 1, 6, "blank_text"), 17: (2, 7, 1, 7, "other_line"),
    }


def test_refused_orders_followup(spark):
    base = make_base(spark, [
        (1, 2, {"Sales": "x"}), (1, 3, {"City": "Rome"}), (1, 4, {"Sales": "x"}), (1, 5, {"Profit": None}),
        (1, 6, {"OrderID": "13", "Price": "-"}), (1, 7, {"OrderID": "99", "Price": "-"}),
    ], FILES)
    lines = [
        ("b", 1, "[ERROR] OrderID 12"), ("a", 1, "[ERROR] OrderID 12.0: bad "), ("a", 2, "[ERROR] OrderID 13"), ("a", 3, "[ERROR] OrderID 7"),
        ("a", 4, "[ERROR] OrderID None"), ("a", 5, "[ERROR] OrderID 7x"), ("a", 6, "[DUPLICATE] OrderID 99"),
    ]
    spark.createDataFrame(lines, "run_id string, line_no bigint, message string").write.parquet(table_path(base, "audit_log"))
    spark.createDataFrame([(13,), (55,)], "orderid bigint").write.parquet(table_path(base, "order_history"))
    found = {r.OrderID: tuple(r)[1:] for r in corrections.refused_orders_followup(spark, base).collect()}
    assert found == {
        12: (2, "a", "b", "supplied", ["bad_number:Sales", "null:Profit"]),
        13: (1, "a", "a", "stored", ["bad_number:Price"]), 7: (1, "a", "a", "missing", []),
    }


def _tables_without(spark, base, *gone):
    """The accepted and rejected rows of a load that never saw some files."""
    tables = new_tables(spark)
    load(spark, typed_arrivals(spark, base).where(f"file_id not in ({', '.join(map(str, gone))})"), tables, "20200101_000000")
    return _rows(spark.read.parquet(tables.accepted)), _rows(spark.read.parquet(tables.rejected))


def _rows(df) -> Counter:
    columns = ["file_id", "line_no", *C.columns, *[c for c in ("key_text", "status", "reason") if c in df.columns]]
    return Counter(map(tuple, df.select(*columns).collect()))


def _check_withdrawals(spark, base, *gone):
    tables = new_tables(spark)
    load(spark, typed_arrivals(spark, base), tables, "20200101_000000")
    for i, file_id in enumerate(gone):
        withdrawals.withdraw(spark, tables, read_feed_files(spark, base), file_id)
        accepted, rejected = _tables_without(spark, base, *gone[: i + 1])
        assert _rows(withdrawals.accepted_orders(spark, tables)) == accepted
        assert _rows(withdrawals.refused_rows(spark, tables)) == rejected


def test_withdrawn_files_leave_the_tables_of_a_load_without_them(spark):
    base = make_base(spark, [
        (1, 2, {}), (1, 3, {"OrderID": "13"}), (1, 4, {"OrderID": "x"}), (1, 5, {}),
        (4, 2, {"Sales": "9"}), (4, 2, {"Sales": "9"}),                     # a line delivered twice takes over
        (2, 2, {"OrderID": "12.0"}), (2, 3, {"OrderID": "14"}), (3, 2, {"Sales": "x"}), (3, 3, {"OrderID": "14", "City": None}),
    ], FILES)
    _check_withdrawals(spark, base, 1, 4, 2)


def test_withdrawing_a_given_file(spark, odd):
    first = read_feed_files(spark, odd).orderBy("received_at").first()[0]
    _check_withdrawals(spark, odd, first)


def test_unknown_file_is_refused(spark):
    base = make_base(spark, [(1, 2, {}), (2, 2, {"City": "Rome"})], FILES)
    with pytest.raises(ValueError, match="no file 3"):
        withdrawals.withdraw_file(spark, base, 3)
    (row,) = withdrawals.withdraw_file(spark, base).collect()
    assert (row.OrderID, row.file_id, row.City, row.replaced) == (12, 2, "Rome", True)
