"""Inputs that the usual feeds do not hold: lone headers, quoted empty fields,
absent columns, very late files, runs without rejects.  All rows are made up."""

from __future__ import annotations

import dataclasses
import os
import time

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from orderflow.contract import ORDER_CONTRACT as C
from orderflow.operators.route import route
from orderflow.operators.validate import type_feed
from orderflow.plans import audit, raw_files, reports
from orderflow.sources import csv_lines, sinks
from orderflow.streaming import load_stream
from tests.test_edge_cases import feed
from tests.test_loads import make_base


def _lines(spark, *rows):
    return spark.createDataFrame(rows, "file_id long, line_no long, line string")


def test_quoted_empty_field_is_missing(spark):
    lines = _lines(spark, (1, 1, "a,b,c"), (1, 2, '"",,"x"""'))
    assert [r.value for r in csv_lines.scan_fields(lines).orderBy("field_no").collect()] == [None, None, 'x"']


def test_file_without_header_fails(spark):
    lines = _lines(spark, (1, 1, "a"), (1, 2, "x"), (2, 2, "y"))
    with pytest.raises(SparkRuntimeException, match="file 2 has no header line"):
        csv_lines.scan_fields(lines).collect()


def test_ragged_report_lists_files_with_only_a_header(spark, tmp_path):
    _lines(spark, (1, 1, "a,b"), (1, 2, "x"), (1, 3, ""), (2, 1, "a,b")).write.parquet(f"{tmp_path}/feed_lines.parquet")
    rows = raw_files.ragged_line_report(spark, str(tmp_path)).orderBy("file_id").collect()
    assert [tuple(r) for r in rows] == [(1, 2, 1, 1, 0), (2, 0, 0, 0, 0)]


def test_absent_required_column_is_the_reason(spark):
    assert type_feed(feed(spark, {}).drop("Price")).first()["reason"] == "absent:Price"


def test_no_placeholders_switch_the_check_off(spark):
    contract = dataclasses.replace(C, placeholders=())
    assert type_feed(feed(spark, {"ProductName": "\t"}), contract).first()["reason"] is None


def test_profit_can_be_its_own_dimension(spark):
    base = make_base(spark, [(1, 2, {"OrderID": "1", "Profit": "2"}), (1, 3, {"OrderID": "2", "Profit": "2"})])
    assert [float(r[-1]) for r in reports.profit_by_dimension(spark, base, "Profit").collect()] == [4.0]


def test_rerun_without_rejects_removes_old_audit_lines(spark, tmp_path):
    lines = spark.createDataFrame([("r1", 1, 2, "[ERROR] OrderID 5")], sinks.AUDIT_SCHEMA)
    for run, rows in (("r1", lines), ("r2", lines.withColumn("run_id", F.lit("r2"))), ("r1", lines.limit(0))):
        sinks.replace_run(rows, str(tmp_path), run)
    assert [r.run_id for r in spark.read.schema(sinks.AUDIT_SCHEMA).parquet(str(tmp_path)).collect()] == ["r2"]


def test_retention_with_a_clean_newest_run(spark, tmp_path):
    spark.createDataFrame([("a", 1, "[ERROR] OrderID 5")], "run_id string, line_no long, message string").write.parquet(f"{tmp_path}/audit_log.parquet")
    spark.createDataFrame([("a",), ("b",)], "run_id string").write.parquet(f"{tmp_path}/load_runs.parquet")
    assert audit.audit_retention(spark, str(tmp_path), 1).collect() == []
    assert len(audit.audit_retention(spark, str(tmp_path), 2).collect()) == 1


def test_hot_key_is_split_in_the_routing_join(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        ids = spark.range(0, 40_000, 1, 8)
        typed = ids.select(
            F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") + 10).cast("int").alias(C.key), F.lit(1).alias("file_id"),
            F.col("id").alias("line_no"), F.struct("id").alias("_arrival"), F.lit(None).cast("string").alias("reason"),
        )
        routed = route(typed)
        assert routed.where("status = 'inserted'").count() == 20_001
        routed.collect()
        assert "skew=true" in routed._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_stream_loads_very_late_files_and_batches_without_accepted_rows(spark, tmp_path):
    landing, tables = tmp_path / "landing", load_stream.StreamTables(str(tmp_path / "out"))
    files = spark.createDataFrame([(1, None), (2, None)], "file_id long, received_at timestamp")
    for file_id, change, age_days in ((1, {"Price": "abc"}, 0), (2, {}, 8)):
        folder = tmp_path / f"written{file_id}"
        feed(spark, change, file_id=file_id).coalesce(1).write.parquet(str(folder))
        landing.mkdir(exist_ok=True)
        part = next(folder.glob("part-*.parquet"))
        target = landing / f"{file_id}.parquet"
        target.write_bytes(part.read_bytes())
        then = time.time() - age_days * 86_400
        os.utime(target, (then, then))
        load_stream.start_load_stream(spark, load_stream.read_landing(spark, str(landing)), files, tables, "r").awaitTermination()
    totals = load_stream.outcome_totals(spark, tables).first()
    assert (totals["inserted"], totals["errors"]) == (1, 1)


def test_stream_takes_many_small_files_in_few_batches(spark, tmp_path):
    landing, tables = tmp_path / "landing", load_stream.StreamTables(str(tmp_path / "out"))
    files = spark.createDataFrame([(n, None) for n in range(6)], "file_id long, received_at timestamp")
    for file_id in range(6):
        feed(spark, {}, file_id=file_id).coalesce(1).write.mode("append").parquet(str(landing))
    size = max(f.stat().st_size for f in landing.glob("part-*.parquet"))
    source = load_stream.read_landing(spark, str(landing), max_bytes_per_trigger=3 * size)
    load_stream.start_load_stream(spark, source, files, tables, "r").awaitTermination()
    assert len(list((tmp_path / "out" / "counts").glob("_batch=*"))) == 2
    totals = load_stream.outcome_totals(spark, tables).first()
    assert (totals["rows"], totals["inserted"], totals["conflicts"]) == (6, 1, 5)
