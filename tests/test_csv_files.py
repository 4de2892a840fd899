"""Delivered CSV files with invented orders, read by several tasks."""

from __future__ import annotations

import csv
import datetime as dt
import io
import time

import pytest
from pyspark.sql import functions as F

from orderflow.contract import ORDER_CONTRACT as C
from orderflow.plans import loads
from orderflow.sources.csv_files import read_csv_lines
from orderflow.sources.csv_lines import fields_expr
from tests.test_loads import VALID


def _deliver(folder, file_id: int, text: str) -> None:
    path = folder / f"file_id={file_id}"
    path.mkdir()
    (path / "orders.csv").write_text(text, encoding="utf-8", newline="")


def _file_table(spark, *ids):
    rows = [(i, f"{i}.csv", dt.datetime(2020, 1, 1 + n)) for n, i in enumerate(ids)]
    return spark.createDataFrame(rows, "file_id bigint, file_name string, received_at timestamp")


def test_files_of_different_layouts(spark, tmp_path):
    line = lambda row: ",".join('"' + v.replace('"', '""') + '"' if set(v) & set(',"') else v for v in row)
    first = [line(C.columns), line({**VALID, "City": 'Pa"r,is \\ é'}.values()), "", line({**VALID, "OrderID": "x"}.values())]
    names = [c for c in reversed(C.columns) if c != "City"]
    second = [line([" " + n + " " for n in names] + ["Notes"]), line([{**VALID, "OrderID": i}[n] for n in names for i in ["13"]] + ["hi", "more"]), line([VALID[n] for n in names])]
    _deliver(tmp_path, 7, "\r\n".join(first) + "\r\n")
    _deliver(tmp_path, 5, "\n".join(second))
    rows = loads.load_csv_files(spark, str(tmp_path), _file_table(spark, 7, 5)).collect()
    found = {(r.file_id, r.line_no): (r.OrderID, r.City, r.status, r.reason) for r in rows}
    assert found == {
        (7, 2): (12, 'Pa"r,is \\ é', "inserted", None), (7, 4): (None, "Paris", "error", "bad_number:OrderID"),
        (5, 2): (13, None, "inserted", None), (5, 3): (12, None, "duplicate", None),
    }


def test_line_numbers_of_a_split_file(spark, tmp_path):
    lines = ["OrderID,City"] + [f"{i},{'x' * (i % 50)}" for i in range(20_000)]
    _deliver(tmp_path, 1, "\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 3
        assert {r.line_no: r.line for r in read_csv_lines(spark, str(tmp_path)).collect()} == dict(enumerate(lines, 1))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_file_without_header_fails(spark, tmp_path):
    _deliver(tmp_path, 1, "12,5/7/2020\n")
    with pytest.raises(Exception, match="no header line"):
        read_csv_lines(spark, str(tmp_path)).collect()


def test_fields_as_a_csv_reader_splits_them(spark):
    lines = ["", ",", "a", "a,", ",b,", '"a,b",c', '"a""b",', '"",x', '"a, ""b"", c","d"', 'é,"ü,""",\t']
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    for line, fields in df.select("line", F.expr(fields_expr("line"))).collect():
        assert [f or "" for f in fields] == (next(csv.reader(io.StringIO(line)), None) or [""])


def test_long_lines_split_quickly(spark):
    line = ",".join(['"a,b"'] * 50_000)
    df = spark.createDataFrame([(line,)], "line string")
    start = time.monotonic()
    assert df.select(F.size(F.expr(fields_expr("line")))).first()[0] == 50_000
    assert time.monotonic() - start < 20
