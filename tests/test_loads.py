"""Load jobs on small invented feeds written as input tables (the order
values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from orderflow.contract import ORDER_CONTRACT as C
from orderflow.operators import audit as A
from orderflow.plans import loads
from orderflow.plans.common import typed_arrivals
from orderflow.plans.load_jobs import LoadTables, MalformedDate, load, stored_orders
from orderflow.session import shared_folder
from orderflow.sources.tables import feed_schema

VALID = {
    "OrderID": "12", "OrderDate": "5/7/2020", "UnitCost": "1.5", "Price": "2.50", "OrderQty": "3",
    "CostOfSales": "4.5", "Sales": "7.50", "Profit": "3.0", "Channel": "Online", "PromotionName": "Spring",
    "ProductName": "Lamp", "Manufacturer": "Acme", "ProductSubCategory": "Lamps",
    "ProductCategory": "Home", "Region": "Europe", "City": "Paris", "Country": "France",
}


def make_base(spark, rows, files=((1, dt.datetime(2014, 1, 1)), (2, dt.datetime(2016, 1, 1)))):
    """Write invented order_feed and feed_files tables to a fresh folder."""
    base = os.path.join(shared_folder(spark), "test-input", uuid.uuid4().hex)
    data = [(f, n, *[{**VALID, **change}[c] for c in C.columns]) for f, n, change in rows]
    spark.createDataFrame(data, feed_schema()).write.parquet(f"{base}/order_feed.parquet")
    spark.createDataFrame(
        [(f, f"orders_{f}.csv", at, None, 100) for f, at in files],
        "file_id long, file_name string, received_at timestamp, sender string, size_bytes long",
    ).write.parquet(f"{base}/feed_files.parquet")
    return base


def test_strict_load_aborts_before_writing(spark):
    base = make_base(spark, [(1, 2, {}), (1, 3, {"OrderID": "13", "OrderDate": "2/30/2020"})])
    tables = LoadTables(os.path.join(shared_folder(spark), "test-out", uuid.uuid4().hex))
    with pytest.raises(MalformedDate, match="2/30/2020"):
        load(spark, typed_arrivals(spark, base, keep_clean_text=True), tables, "20200101_000000", strict_dates=True)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(tables.root)
    assert not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def test_strict_report_over_all_input_rows(spark):
    base = make_base(spark, [
        (1, 2, {"Country": "France", "Profit": "3.0"}),
        (1, 3, {"Country": "France", "Profit": "2.0"}),          # duplicate key, still counted
        (2, 2, {"OrderID": "x", "Country": "Spain", "Profit": "9"}),  # error row, still counted
        (2, 3, {"OrderID": "14", "Country": "", "Profit": "1"}),
    ])
    rows = [tuple(r) for r in loads.load_orders_strict_report(spark, base, " country ").collect()]
    assert rows == [(1, "Spain", 9), (2, "France", 5), (3, None, 1)]
    with pytest.raises(ValueError):
        loads.load_orders_strict_report(spark, base, "Product")


def test_empty_feed_gives_zero_counts_and_empty_tables(spark):
    base = make_base(spark, [])
    (counts,) = loads.load_orders_tolerant(spark, base).collect()
    assert tuple(counts) == (0, 0, 0, 0, 0)


def new_tables(spark):
    return LoadTables(os.path.join(shared_folder(spark), "test-out", uuid.uuid4().hex))


def test_loading_the_same_batch_twice_inserts_nothing(spark):
    base = make_base(spark, [(1, 2, {}), (1, 3, {"OrderID": "13"}), (2, 2, {"OrderID": "13"})])
    tables, stored = new_tables(spark), spark.createDataFrame([], "orderid long")
    typed = typed_arrivals(spark, base)
    first = load(spark, typed, tables, "20200101_000000", stored=stored).first()
    assert first["inserted"] == 2 and first["duplicates"] == 1
    second = load(spark, typed, tables, "20200101_000001", stored=stored).first()
    assert second["inserted"] == 0 and second["duplicates"] == 3
    assert sorted(r.orderid for r in stored_orders(stored, tables).collect()) == [12, 13]


@pytest.mark.parametrize("step", ["staging", "accepted", "rejected", "audit", None])
def test_incremental_load_repeated_after_a_stop_equals_one_run(spark, step):
    base = make_base(spark, [(1, 2, {}), (1, 3, {"OrderID": "13"}), (2, 2, {"OrderID": "13"}), (2, 3, {"OrderID": "14"})])
    tables, stored = new_tables(spark), spark.createDataFrame([(14,)], "orderid long")
    typed = typed_arrivals(spark, base)
    load(spark, typed, tables, "20200101_000000", stored=stored, stop_after=step)
    counts = load(spark, typed, tables, "20200101_000000", stored=stored).first()
    assert (counts["inserted"], counts["duplicates"], counts["errors"]) == (2, 2, 0)
    assert sorted(r.orderid for r in stored_orders(stored, tables).collect()) == [12, 13, 14]
    assert sorted(r.key_text for r in spark.read.parquet(tables.rejected).collect()) == ["13", "14"]
    assert spark.read.parquet(tables.audit).count() == 2


def test_full_refresh_keeps_only_the_second_batch(spark):
    base = make_base(spark, [(1, 2, {"OrderID": "1"}), (2, 2, {"OrderID": "1"}), (2, 3, {"OrderID": "2"})])
    rows = sorted((r["OrderID"], r["file_id"]) for r in loads.full_refresh(spark, base).collect())
    assert rows == [(1, 2), (2, 2)]


def test_retention_counts_runs_without_lines(spark):
    runs = spark.createDataFrame([(f"2020010{d}_000000" if d < 10 else "20200110_000000",) for d in range(1, 11)], "run_id string")
    audit = spark.createDataFrame(
        [(r["run_id"], 1, "[ERROR] OrderID 1") for r in runs.collect() if r["run_id"] != "20200110_000000"],
        "run_id string, line_no long, message string",
    )
    kept = {r["run_id"] for r in A.retain_newest(audit, runs, 8).collect()}
    assert len(kept) == 7 and "20200102_000000" not in kept and "20200103_000000" in kept


def test_csv_files_load_like_the_feed(spark, tmp_path):
    """A headed CSV file (made up for the test) with padded names, a quoted
    comma, a doubled quote and a repeated key loads through the same routing."""
    from orderflow.operators.route import route, with_arrival
    from orderflow.operators.validate import type_feed
    from orderflow.session import prepare
    from orderflow.sources.csv_files import csv_files_table, read_csv_feed

    header = ",".join(f"  {c}  " for c in C.columns)
    row = {**VALID, "ProductName": '"Panel 9"" wide, white"'}
    lines = [header, ",".join(row[c] for c in C.columns), ",".join({**row, "Profit": "5"}[c] for c in C.columns),
             ",".join({**row, "OrderID": "x"}[c] for c in C.columns)]
    path = tmp_path / "orders.csv"
    path.write_text("\n".join(lines) + "\n")
    prepare(spark)
    feed = read_csv_feed(spark, str(path))
    routed = route(type_feed(with_arrival(feed.drop("received_at"), csv_files_table(feed)))).orderBy("line_no").collect()
    assert [r["status"] for r in routed] == ["inserted", "duplicate", "error"]
    assert routed[0]["ProductName"] == 'Panel 9" wide, white'
