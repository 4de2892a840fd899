"""Load jobs and incremental-load reports over a folder of input tables.

Jobs write their tables under a fresh folder in the session's shared
``spark.checkpoint.dir`` and return what they report, read back from the
written tables.  Run ids default to the feed's latest arrival time, so a
job run on the same tables always uses the same id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.contract import DUPLICATE, ERROR, FILE_ID, INSERTED, LINE_NO, ORDER_CONTRACT, REASON, STATUS
from orderflow.operators import reports as R
from orderflow.operators.route import first_rows, is_valid, route, with_arrival
from orderflow.operators.validate import type_feed
from orderflow.plans.common import typed_arrivals
from orderflow.plans.load_jobs import LoadTables, load, stored_orders
from orderflow.session import new_output_folder, prepare, run_id_of
from orderflow.sources import csv_files, csv_lines, sinks
from orderflow.sources.tables import read_feed_files, read_feed_lines, read_order_history

C = ORDER_CONTRACT
KEY = C.key


def feed_run_id(spark: SparkSession, base: str) -> str:
    """A run id (yyyyMMdd_HHmmss) taken from the latest file arrival."""
    return _run_id(read_feed_files(spark, base))


def _run_id(files: DataFrame) -> str:
    latest = files.agg(F.date_format(F.max("received_at"), "yyyyMMdd_HHmmss")).first()[0]
    return latest or "19700101_000000"


def _tables(spark: SparkSession, job: str) -> LoadTables:
    return LoadTables(new_output_folder(spark, job))


def load_orders_tolerant(spark: SparkSession, base: str) -> DataFrame:
    """The tolerant load: malformed values only fail their row; both tables
    replaced; audit lines and a summary written.  Returns the run's counts."""
    tables = _tables(spark, "load_orders_tolerant")
    return load(spark, typed_arrivals(spark, base), tables, feed_run_id(spark, base), variant="modular")


def load_orders_strict_report(spark: SparkSession, base: str, dim: str = "Country") -> DataFrame:
    """The strict load: a malformed date aborts the run before any write; the
    rejected table gets duplicates only; then the ranked profit report over
    every cleaned input row."""
    (d,) = R.canonical_dims(dim, C.report_dimensions)
    typed = typed_arrivals(spark, base, keep_clean_text=True)
    tables = _tables(spark, "load_orders_strict_report")
    load(spark, typed, tables, feed_run_id(spark, base), strict_dates=True, rejected_statuses=(DUPLICATE,), variant="script")
    totals = R.profit_by(typed, d)
    return R.rank_totals(totals, d).select("rank", F.col(d).alias("value"), R.TOTAL)


def _incremental(spark: SparkSession, base: str, job: str) -> DataFrame:
    """The stored order table after the feed has been loaded into it; stored
    keys make later rows duplicates."""
    tables, stored = _tables(spark, job), read_order_history(spark, base)
    load(spark, typed_arrivals(spark, base), tables, feed_run_id(spark, base), stored=stored, variant="incremental")
    return stored_orders(stored, tables)


def load_orders_incremental(spark: SparkSession, base: str) -> DataFrame:
    """The stored order table after an incremental load of the feed: stored
    rows unchanged, new keys added."""
    return _incremental(spark, base, "load_orders_incremental")


def profit_by_dimension_history(spark: SparkSession, base: str) -> DataFrame:
    """Orders and total profit per country over the stored order table
    after an incremental load."""
    return _incremental(spark, base, "profit_by_dimension_history").groupBy("country").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("profit").alias(R.TOTAL)
    )


def insert_if_absent(spark: SparkSession, base: str) -> DataFrame:
    """Winning feed rows whose key the stored order table does not hold."""
    stored = read_order_history(spark, base).select("orderid")
    new = first_rows(typed_arrivals(spark, base), [KEY, FILE_ID, LINE_NO, "OrderDate", "Profit"], stored_keys=stored)
    return new.select(
        F.col(KEY).cast("bigint").alias("orderid"), FILE_ID, LINE_NO,
        F.col("OrderDate").alias("orderdate"), F.col("Profit").alias("profit"),
    )


def history_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Winning feed rows whose key is already stored, and whether every
    other value equals the stored one (NULL equal to NULL)."""
    winners = first_rows(typed_arrivals(spark, base), [*C.columns, FILE_ID, LINE_NO])
    stored = read_order_history(spark, base)
    feed = winners.select(
        F.col(KEY).cast("bigint").alias("orderid"), FILE_ID, LINE_NO,
        *[F.col(c).alias(f"_f_{c.lower()}") for c in C.columns if c != KEY],
    )
    joined = feed.join(stored, "orderid", "inner")
    same = F.lit(True)
    for c in C.columns:
        if c != KEY:
            same = same & F.col(f"_f_{c.lower()}").eqNullSafe(F.col(c.lower()))
    return joined.select("orderid", FILE_ID, LINE_NO, same.alias("same"))


def replay_runs_in_arrival_order(spark: SparkSession, base: str) -> DataFrame:
    """Per file in arrival order, the outcome counts of loading it after all
    earlier files into the stored order table.

    Loading file by file gives each valid key to its first valid row in
    arrival order unless the key is stored, which is exactly the one-pass
    routing with the stored keys; so the counts come from one aggregation
    instead of one job per file."""
    typed = typed_arrivals(spark, base)
    stored = read_order_history(spark, base).select("orderid")
    per_file = typed.groupBy(FILE_ID).agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~is_valid()).alias("errors"),
    )
    won = first_rows(typed, [KEY, FILE_ID], stored_keys=stored).groupBy(FILE_ID).agg(F.count(F.lit(1)).alias("inserted"))
    # One row per file: numbering the files is a window over a small table.
    order = Window.orderBy(F.col("received_at").asc_nulls_last(), F.col(FILE_ID))
    return per_file.join(won, FILE_ID, "left").select(
        F.row_number().over(order).cast("int").alias("run"),
        FILE_ID,
        F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"),
        (F.col("rows") - F.col("errors") - F.coalesce("inserted", F.lit(0))).cast("long").alias("duplicates"),
        F.col("errors").cast("long").alias("errors"),
    )


def full_refresh(spark: SparkSession, base: str, cutoff: str = "2015-01-01 00:00:00") -> DataFrame:
    """Load files received before ``cutoff`` (UTC), then the rest, into the
    same tables; the accepted table afterwards holds only the second batch's
    results."""
    prepare(spark)
    tables = _tables(spark, "full_refresh")
    typed = typed_arrivals(spark, base)
    at = F.col("received_at")
    edge = F.expr(f"to_timestamp('{cutoff}+00:00', 'yyyy-MM-dd HH:mm:ssXXX')")
    first, second = typed.where(at < edge), typed.where(~(at < edge) | at.isNull())
    first_run = run_id_of(dt.datetime.fromisoformat(cutoff) - dt.timedelta(seconds=1))
    load(spark, first, tables, first_run, variant="modular")
    load(spark, second, tables, feed_run_id(spark, base), variant="modular")
    return spark.read.parquet(tables.accepted).select(KEY, FILE_ID, LINE_NO, "OrderDate", "Profit")


def rerun_load_idempotent(spark: SparkSession, base: str) -> DataFrame:
    """Stop a tolerant load after its audit write, run it again under the
    same run id, and return that run's audit lines (written exactly once)."""
    tables = _tables(spark, "rerun_load_idempotent")
    typed = typed_arrivals(spark, base)
    run = feed_run_id(spark, base)
    load(spark, typed, tables, run, stop_after="audit")
    load(spark, typed, tables, run)
    return sinks.read_run(spark, tables.audit, run, sinks.AUDIT_SCHEMA).select(sinks.RUN_ID, FILE_ID, LINE_NO, "message")


def accepted_sink(spark: SparkSession, base: str) -> DataFrame:
    """The accepted table written by a tolerant load, read back."""
    tables = _tables(spark, "accepted_sink")
    load(spark, typed_arrivals(spark, base), tables, feed_run_id(spark, base))
    return spark.read.parquet(tables.accepted).select(*C.columns)


def rejected_sink(spark: SparkSession, base: str) -> DataFrame:
    """The rejected table written by a tolerant load, read back."""
    tables = _tables(spark, "rejected_sink")
    load(spark, typed_arrivals(spark, base), tables, feed_run_id(spark, base))
    return spark.read.parquet(tables.rejected).select(
        FILE_ID, LINE_NO, "key_text", KEY, "OrderDate", "Price", "Profit", "ProductName", STATUS, REASON
    )


def audit_sink(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Audit lines of one run, written twice under the same run id next to
    another run's lines, read back: the rewrite replaced only that run."""
    prepare(spark)
    tables = _tables(spark, "audit_sink")
    run = run_id or feed_run_id(spark, base)
    other = read_feed_files(spark, base).agg(F.date_format(F.min("received_at"), "yyyyMMdd_HHmmss")).first()[0]
    routed = route(typed_arrivals(spark, base))
    staging = tables.staging(run)
    routed.select(FILE_ID, LINE_NO, "key_text", STATUS, REASON).write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    sinks.replace_run(sinks.audit_rows(staged.where(F.col(STATUS) == ERROR), other), tables.audit, other)
    sinks.replace_run(sinks.audit_rows(staged, run), tables.audit, run)
    sinks.replace_run(sinks.audit_rows(staged, run), tables.audit, run)
    return sinks.read_run(spark, tables.audit, run, sinks.AUDIT_SCHEMA).select(sinks.RUN_ID, FILE_ID, LINE_NO, "message")


def _load_lines(spark: SparkSession, lines: DataFrame, files: DataFrame, job: str, source: str) -> DataFrame:
    """Load CSV lines: bind columns by header name, type, validate and route
    them as the tolerant load does; every data line's values and outcome."""
    prepare(spark)
    typed = type_feed(with_arrival(csv_lines.contract_rows(lines), files))
    tables = _tables(spark, job)
    load(spark, typed, tables, _run_id(files), variant="csv", input_path=source)
    accepted = spark.read.parquet(tables.accepted).select(
        FILE_ID, LINE_NO, *C.columns, F.lit(INSERTED).alias(STATUS), F.lit(None).cast("string").alias(REASON)
    )
    return accepted.unionByName(spark.read.parquet(tables.rejected).select(*accepted.columns))


def load_raw_csv_files(spark: SparkSession, base: str) -> DataFrame:
    """Load CSV files that were delivered as a table of lines."""
    rows = _load_lines(spark, read_feed_lines(spark, base), read_feed_files(spark, base), "load_raw_csv_files", base)
    return rows.select(FILE_ID, LINE_NO, KEY, STATUS, REASON)


def load_csv_files(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """Load delivered CSV files of any layouts from ``folder`` (see
    ``csv_files.read_csv_lines``); ``files`` tells when each one arrived."""
    return _load_lines(spark, csv_files.read_csv_lines(spark, folder), files, "load_csv_files", folder)


# Expected-result SQL (DuckDB dialect) stating what each job returns.
_RUN_ID = "(SELECT strftime(max(received_at), '%Y%m%d_%H%M%S') FROM feed_files)"
_HISTORY_COLUMNS = (
    "orderid, orderdate, unitcost, price, orderqty, costofsales, sales, profit, channel, promotionname, "
    "productname, manufacturer, productsubcategory, productcategory, region, city, country"
)
_FEED_COLUMNS = (
    "OrderDate, UnitCost, Price, OrderQty, CostOfSales, Sales, Profit, Channel, PromotionName, "
    "ProductName, Manufacturer, ProductSubCategory, ProductCategory, Region, City, Country"
)
LOAD_ORDERS_TOLERANT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE status = 'inserted') AS BIGINT) AS inserted,
  CAST(count(*) FILTER (WHERE status = 'duplicate') AS BIGINT) AS duplicates,
  CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS errors,
  CAST(count(*) FILTER (WHERE status <> 'inserted') AS BIGINT) AS rejected
FROM routed"""
_NEW_ROWS = "routed WHERE status = 'inserted' AND CAST(OrderID AS BIGINT) NOT IN (SELECT orderid FROM order_history)"
LOAD_ORDERS_INCREMENTAL_SQL = f"""
SELECT {_HISTORY_COLUMNS} FROM order_history
UNION ALL
SELECT CAST(OrderID AS BIGINT), {_FEED_COLUMNS} FROM {_NEW_ROWS}"""
PROFIT_BY_COUNTRY_HISTORY_SQL = f"""
SELECT country, CAST(count(*) AS BIGINT) AS orders, CAST(sum(profit) AS DECIMAL(28,8)) AS TotalProfit
FROM ({LOAD_ORDERS_INCREMENTAL_SQL}) GROUP BY country"""
INSERT_IF_ABSENT_SQL = f"""
SELECT CAST(OrderID AS BIGINT) AS orderid, file_id, line_no, OrderDate AS orderdate, Profit AS profit
FROM {_NEW_ROWS}"""
HISTORY_CONFLICTS_SQL = """
SELECT h.orderid, r.file_id, r.line_no,
  (r.OrderDate IS NOT DISTINCT FROM h.orderdate AND r.UnitCost IS NOT DISTINCT FROM h.unitcost
   AND r.Price IS NOT DISTINCT FROM h.price AND r.OrderQty IS NOT DISTINCT FROM h.orderqty
   AND r.CostOfSales IS NOT DISTINCT FROM h.costofsales AND r.Sales IS NOT DISTINCT FROM h.sales
   AND r.Profit IS NOT DISTINCT FROM h.profit AND r.Channel IS NOT DISTINCT FROM h.channel
   AND r.PromotionName IS NOT DISTINCT FROM h.promotionname
   AND r.ProductName IS NOT DISTINCT FROM h.productname
   AND r.Manufacturer IS NOT DISTINCT FROM h.manufacturer
   AND r.ProductSubCategory IS NOT DISTINCT FROM h.productsubcategory
   AND r.ProductCategory IS NOT DISTINCT FROM h.productcategory
   AND r.Region IS NOT DISTINCT FROM h.region AND r.City IS NOT DISTINCT FROM h.city
   AND r.Country IS NOT DISTINCT FROM h.country) AS same
FROM routed r JOIN order_history h ON CAST(r.OrderID AS BIGINT) = h.orderid
WHERE r.status = 'inserted'"""
REPLAY_RUNS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY min(received_at) NULLS LAST, file_id) AS INTEGER) AS run, file_id,
  CAST(count(*) FILTER (WHERE status = 'inserted'
    AND CAST(OrderID AS BIGINT) NOT IN (SELECT orderid FROM order_history)) AS BIGINT) AS inserted,
  CAST(count(*) FILTER (WHERE status = 'duplicate' OR (status = 'inserted'
    AND CAST(OrderID AS BIGINT) IN (SELECT orderid FROM order_history))) AS BIGINT) AS duplicates,
  CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS errors
FROM routed GROUP BY file_id"""
FULL_REFRESH_SQL = """
SELECT OrderID, file_id, line_no, OrderDate, Profit FROM (
  SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY received_at NULLS LAST, file_id, line_no) AS rn
  FROM arrived
  WHERE reason IS NULL AND (received_at >= TIMESTAMPTZ '2015-01-01 00:00:00+00' OR received_at IS NULL))
WHERE rn = 1"""
ACCEPTED_SINK_SQL = "SELECT OrderID, " + _FEED_COLUMNS + " FROM routed WHERE status = 'inserted'"
REJECTED_SINK_SQL = """
SELECT file_id, line_no, key_text, OrderID, OrderDate, Price, Profit, ProductName, status, reason
FROM routed WHERE status <> 'inserted'"""
RERUN_LOAD_IDEMPOTENT_SQL = f"""
SELECT {_RUN_ID} AS run_id, file_id, line_no,
  CASE WHEN status = 'duplicate' THEN '[DUPLICATE] OrderID ' ELSE '[ERROR] OrderID ' END
    || coalesce(key_text, 'None') AS message
FROM routed WHERE status <> 'inserted'"""
AUDIT_SINK_SQL = RERUN_LOAD_IDEMPOTENT_SQL
