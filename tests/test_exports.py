"""Exported order tables come back from their files with equal values."""

from __future__ import annotations

import datetime as dt
import shutil
from decimal import Decimal
from pathlib import Path

import pytest

from orderflow.plans.exports import export_orders, restore_orders, restore_orders_from_export
from orderflow.plans.load_jobs import LoadTables, MalformedDate
from orderflow.sources.tables import read_order_history

SCHEMA = (
    "orderid bigint, orderdate date, unitcost decimal(18,8), price decimal(12,2), orderqty int, "
    "costofsales decimal(18,8), sales decimal(14,2), profit decimal(18,8), channel string, promotionname string, "
    "productname string, manufacturer string, productsubcategory string, productcategory string, region string, "
    "city string, country string"
)


def _order(key, city, **changes):
    """An invented order."""
    row = dict(
        orderid=key, orderdate=dt.date(2020, 2, 9), unitcost=Decimal("0.00000001"), price=Decimal("9999999999.99"),
        orderqty=-3, costofsales=Decimal("-1234567890.12345678"), sales=Decimal("0.00"), profit=Decimal("-0.50000000"),
        channel=None, promotionname=None, productname="Pen", manufacturer="Acme", productsubcategory=None,
        productcategory=None, region=None, city=city, country="France",
    )
    return tuple((row | changes).values())


TEXTS = [
    "a,b", '"', 'say "hi"', '""', "\\", 'end\\"', "\\n", "a\tb", "a\nb", "a\r\nb", "a\rb", "a\n\n,\"\nb", "é 東京 🙂", "'", "#x", "a;b|c", "-", None,
]


def test_values_survive(spark, tmp_path):
    orders = [_order(i, text) for i, text in enumerate(TEXTS, 1)]
    export_orders(spark.createDataFrame(orders, SCHEMA), f"{tmp_path}/files", rows_per_file=3)
    restored = restore_orders(spark, f"{tmp_path}/files", LoadTables(f"{tmp_path}/tables"))
    assert [(f.name, f.dataType) for f in restored.schema] == [(f.name, f.dataType) for f in spark.createDataFrame([], SCHEMA).schema]
    assert sorted(map(tuple, restored.collect())) == orders


def test_refused_and_changed_rows(spark, tmp_path):
    orders = [
        _order(1, "  Rome "), _order(2, " "), _order(3, "x" * 151), _order(None, "Bern"), _order(5, "Oslo", orderdate=None), _order(6, "Kyiv"), _order(6, "Kyiv"),
    ]
    export_orders(spark.createDataFrame(orders, SCHEMA), f"{tmp_path}/files")
    tables = LoadTables(f"{tmp_path}/tables")
    assert sorted((r.orderid, r.city) for r in restore_orders(spark, f"{tmp_path}/files", tables).collect()) == [(1, "Rome"), (2, None), (6, "Kyiv")]
    refused = spark.read.parquet(tables.rejected).collect()
    assert sorted((r.key_text or "", r.status, r.reason is None) for r in refused) == [("", "error", False), ("3", "error", False), ("5", "error", False), ("6", "duplicate", True)]


def test_order_of_files_does_not_matter(spark, tmp_path):
    orders = [_order(key, city) for city in ("Rome", "Bern", "Oslo") for key in range(20)]
    export_orders(spark.createDataFrame(orders, SCHEMA).repartition(4), f"{tmp_path}/files")
    files = sorted(Path(f"{tmp_path}/files").glob("*.csv"))
    (tmp_path / "turned").mkdir()
    for number, file in enumerate(reversed(files)):
        shutil.copy(file, tmp_path / "turned" / f"{number}.csv")
    one, other = [
        sorted((r.orderid, r.city) for r in restore_orders(spark, f"{tmp_path}/{part}", LoadTables(f"{tmp_path}/{part}-tables")).collect())
        for part in ("files", "turned")
    ]
    assert len(files) > 1 and len(one) == 20 and one == other


def test_malformed_date_stops_before_any_write(spark, tmp_path):
    export_orders(spark.createDataFrame([_order(1, "Rome")], SCHEMA).coalesce(1), f"{tmp_path}/files")
    (file,) = Path(f"{tmp_path}/files").glob("*.csv")
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "orders.csv").write_text(file.read_text().replace("2/9/2020", "2020-02-09"))
    with pytest.raises(MalformedDate):
        restore_orders(spark, f"{tmp_path}/bad", LoadTables(f"{tmp_path}/tables"))
    assert not (tmp_path / "tables").exists()


def test_empty_table(spark, tmp_path):
    export_orders(spark.createDataFrame([], SCHEMA), f"{tmp_path}/files")
    assert restore_orders(spark, f"{tmp_path}/files", LoadTables(f"{tmp_path}/tables")).collect() == []


def test_given_table(spark, small):
    stored = {r.orderid: r for r in read_order_history(spark, small).collect()}
    restored = restore_orders_from_export(spark, small).collect()
    assert len(restored) == len({r.orderid for r in restored}) > 0
    kept = lambda v: (v.strip() or None) if isinstance(v, str) else v
    assert all(tuple(r) == tuple(map(kept, stored[r.orderid])) for r in restored)
    assert len(restored) == len(stored)
