"""Shared steps of the jobs: read, type and attach arrival order."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from orderflow.contract import ORDER_CONTRACT, Contract
from orderflow.session import prepare
from orderflow.operators.route import with_arrival
from orderflow.operators.validate import type_feed
from orderflow.sources.tables import read_feed, read_feed_files


def typed_orders(spark: SparkSession, base: str, contract: Contract = ORDER_CONTRACT, keep_clean_text: bool = False) -> DataFrame:
    """The typed feed with ``reason``, without arrival order."""
    prepare(spark)
    return type_feed(read_feed(spark, base, contract), contract, keep_clean_text)


def typed_arrivals(spark: SparkSession, base: str, contract: Contract = ORDER_CONTRACT, keep_clean_text: bool = False) -> DataFrame:
    """The typed feed with ``received_at`` and the ``_arrival`` order key."""
    prepare(spark)
    feed = read_feed(spark, base, contract, with_identity=True)
    return type_feed(with_arrival(feed, read_feed_files(spark, base)), contract, keep_clean_text)


def sql_text(name: str) -> str:
    """An expected-result SQL file shipped next to the plans."""
    return resources.files("orderflow.plans").joinpath(f"{name}.sql").read_text()


def typed_cte() -> str:
    """``typed`` and ``routed`` as SQL common table expressions: the typed
    feed, and every row with its arrival and outcome.  Expected-result SQL of the
    queries below starts with these."""
    return (
        "WITH typed AS (\n" + sql_text("typed_feed") + "\n),\n"
        "arrived AS (\n"
        "  SELECT typed.*, ff.received_at FROM typed LEFT JOIN feed_files ff USING (file_id)\n"
        "),\n"
        "ranked AS (\n"
        "  SELECT *, CASE WHEN reason IS NULL THEN row_number() OVER (\n"
        "    PARTITION BY reason IS NULL, OrderID\n"
        "    ORDER BY received_at NULLS LAST, file_id, line_no) END AS copy\n"
        "  FROM arrived\n"
        "),\n"
        "routed AS (\n"
        "  SELECT *, CASE WHEN reason IS NOT NULL THEN 'error'\n"
        "    WHEN copy = 1 THEN 'inserted' ELSE 'duplicate' END AS status\n"
        "  FROM ranked\n"
        ")\n"
    )
