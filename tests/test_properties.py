"""Laws of routing that hold on any feed."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from orderflow.plans import routing


def test_rows_are_conserved_and_inserted_keys_unique(spark, odd):
    routed = routing.route_rows(spark, odd).cache()
    counts = {r["status"]: r["count"] for r in routed.groupBy("status").count().collect()}
    total = spark.read.parquet(f"{odd}/order_feed.parquet").count()
    assert sum(counts.values()) == total
    inserted = routed.where(F.col("status") == "inserted")
    assert inserted.count() == inserted.select("OrderID").distinct().count()
    summary = routing.load_summary(spark, odd).first()
    assert summary["inserted"] == counts.get("inserted", 0)
    assert summary["rows"] == summary["inserted"] + summary["conflicts"] + summary["errors"]
    routed.unpersist()


def test_results_do_not_depend_on_partitioning(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = Counter(tuple(r) for r in routing.route_rows(spark, small).collect())
        b = Counter(tuple(r) for r in routing.duplicate_rows(spark, small).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        assert a == Counter(tuple(r) for r in routing.route_rows(spark, small).collect())
        assert b == Counter(tuple(r) for r in routing.duplicate_rows(spark, small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
