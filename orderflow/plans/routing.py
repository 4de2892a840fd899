"""Routing results: every row's outcome, winners, duplicates and counts.

Counts are derived from aggregates rather than from the per-row labels where
possible: inserted rows are the distinct valid keys, duplicates are the other
valid rows, so summaries need one map-side-combined aggregation and no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.contract import (
    ARRIVAL,
    DUPLICATE,
    ERROR,
    FILE_ID,
    INSERTED,
    LINE_NO,
    ORDER_CONTRACT,
    REASON,
    STATUS,
)
from orderflow.functions.messages import outcome_message
from orderflow.operators.rank import positions_within_key
from orderflow.operators.route import first_rows, is_valid, route
from orderflow.operators.validate import KEY_TEXT
from orderflow.plans.common import typed_arrivals
from orderflow.sources.tables import read_feed_files

C = ORDER_CONTRACT
KEY = C.key


def routed_orders(spark: SparkSession, base: str, keep_clean_text: bool = False) -> DataFrame:
    return route(typed_arrivals(spark, base, keep_clean_text=keep_clean_text))


def route_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every feed row with exactly one outcome: inserted, duplicate or error."""
    return routed_orders(spark, base).select(FILE_ID, LINE_NO, KEY, STATUS, REASON)


def dedup_first_wins(spark: SparkSession, base: str) -> DataFrame:
    """The first valid row of each key in arrival order."""
    return first_rows(typed_arrivals(spark, base), [KEY, FILE_ID, LINE_NO, "Profit"])


def duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every later valid row of a key with its copy number (2 = first repeat).

    Positions come from ``positions_within_key``, which stays balanced when a
    single key holds a large share of the feed.  Invalid rows are ranked under
    a NULL key of their own and dropped afterwards."""
    typed = typed_arrivals(spark, base).select(
        FILE_ID, LINE_NO, F.when(is_valid(), F.col(KEY)).alias("_key"), ARRIVAL
    )
    ranked = positions_within_key(typed, "_key", ARRIVAL, out="copy")
    return ranked.where(F.col("_key").isNotNull() & (F.col("copy") >= 2)).select(
        FILE_ID, LINE_NO, F.col("_key").alias(KEY), "copy"
    )


def _counts(typed: DataFrame) -> DataFrame:
    """rows, inserted, duplicates, errors, rejected without per-row labels.

    Rows are grouped by their key (errors by a NULL key), combined map side,
    then summed: inserted is the number of distinct valid keys."""
    per_key = typed.groupBy(F.when(is_valid(), F.col(KEY)).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    has_key = F.col("_k").isNotNull()
    totals = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.count_if(has_key).alias("inserted"),
        F.coalesce(F.sum(F.when(has_key, F.col("_n"))), F.lit(0)).alias("_valid"),
        F.coalesce(F.sum(F.when(~has_key, F.col("_n"))), F.lit(0)).alias("errors"),
    )
    return totals.select(
        F.col("rows").cast("long").alias("rows"),
        F.col("inserted").cast("long").alias("inserted"),
        (F.col("_valid") - F.col("inserted")).cast("long").alias("duplicates"),
        F.col("errors").cast("long").alias("errors"),
        (F.col("rows") - F.col("inserted")).cast("long").alias("rejected"),
    )


def load_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row: rows, inserted, conflicts, errors and rejected."""
    return _counts(typed_arrivals(spark, base)).select(
        "rows", "inserted", F.col("duplicates").alias("conflicts"), "errors", "rejected"
    )


def reject_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    """Refused rows counted by outcome and reason code."""
    typed = typed_arrivals(spark, base)
    errors = typed.where(~is_valid()).groupBy(REASON).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(ERROR).alias(STATUS), REASON, "rows"
    )
    dup = _counts(typed).where(F.col("duplicates") > 0).select(
        F.lit(DUPLICATE).alias(STATUS), F.lit(None).cast("string").alias(REASON), F.col("duplicates").alias("rows")
    )
    return errors.unionByName(dup)


def outcomes_by_file(spark: SparkSession, base: str) -> DataFrame:
    """Per delivered file: rows inserted, duplicated and in error in one load
    of the whole feed."""
    typed = typed_arrivals(spark, base)
    per_file = typed.groupBy(FILE_ID).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~is_valid()).alias("errors")
    )
    won = first_rows(typed, [KEY, FILE_ID]).groupBy(FILE_ID).agg(F.count(F.lit(1)).alias("inserted"))
    files = read_feed_files(spark, base).select(FILE_ID, "file_name", "received_at")
    return (
        per_file.join(won, FILE_ID, "left")
        .join(files, FILE_ID, "left")
        .select(
            FILE_ID,
            "file_name",
            "received_at",
            "rows",
            F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"),
            (F.col("rows") - F.col("errors") - F.coalesce("inserted", F.lit(0))).cast("long").alias("duplicates"),
            F.col("errors").cast("long").alias("errors"),
        )
    )


def _payload_digest(columns: list[str]) -> Column:
    """32 bytes that rows share only if they agree in all ``columns``: each
    value is hashed with its length before it, and NULL as a dash."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def duplicate_key_report(spark: SparkSession, base: str) -> DataFrame:
    """Keys delivered validly more than once: copies, files, distinct payloads
    and the winning row.  Invalid rows feed NULLs into the aggregates.

    Payloads are told apart by SHA-256 digests, and equal rows of a file are
    counted first: counting distinct whole rows would sort each of them three
    times, in tasks as large as an input split."""
    typed = typed_arrivals(spark, base)
    valid = is_valid()
    arrival = F.struct(*[F.col(f"{ARRIVAL}.{c}") for c in ("at", "file", "line")])
    rows = typed.groupBy(KEY, FILE_ID, _payload_digest([c for c in C.columns if c != KEY]).alias("payload")).agg(
        F.count_if(valid).alias("copies"), F.min(F.when(valid, arrival)).alias("first")
    )
    return (
        rows.where("copies > 0")
        .groupBy(KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.count_distinct(FILE_ID).alias("files"),
            F.count_distinct("payload").alias("payloads"),
            F.min("first").alias("_first"),
        )
        .where(F.col("copies") >= 2)
        .select(
            KEY,
            "copies",
            "files",
            "payloads",
            F.col("_first.file").alias("winner_file_id"),
            F.col("_first.line").alias("winner_line_no"),
        )
    )


def audit_messages(spark: SparkSession, base: str, detail: bool = False) -> DataFrame:
    """One log line per refused row, naming the key as it was written."""
    routed = routed_orders(spark, base).where(F.col(STATUS) != INSERTED)
    message = outcome_message(F.col(STATUS), F.col(KEY_TEXT), F.col(REASON) if detail else None)
    return routed.select(FILE_ID, LINE_NO, message.alias("message"))


# Expected-result SQL (DuckDB dialect) stating what each query returns.
ROUTE_ROWS_SQL = "SELECT file_id, line_no, OrderID, status, reason FROM routed"
DEDUP_FIRST_WINS_SQL = "SELECT OrderID, file_id, line_no, Profit FROM routed WHERE status = 'inserted'"
DUPLICATE_ROWS_SQL = "SELECT file_id, line_no, OrderID, CAST(copy AS INTEGER) AS copy FROM routed WHERE status = 'duplicate'"
LOAD_SUMMARY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE status = 'inserted') AS BIGINT) AS inserted,
  CAST(count(*) FILTER (WHERE status = 'duplicate') AS BIGINT) AS conflicts,
  CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS errors,
  CAST(count(*) FILTER (WHERE status <> 'inserted') AS BIGINT) AS rejected
FROM routed"""
REJECT_REASON_COUNTS_SQL = """
SELECT status, reason, CAST(count(*) AS BIGINT) AS rows
FROM routed WHERE status <> 'inserted' GROUP BY status, reason"""
OUTCOMES_BY_FILE_SQL = """
SELECT r.file_id, ff.file_name, CAST(ff.received_at AS TIMESTAMP) AS received_at,
  CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE status = 'inserted') AS BIGINT) AS inserted,
  CAST(count(*) FILTER (WHERE status = 'duplicate') AS BIGINT) AS duplicates,
  CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS errors
FROM routed r LEFT JOIN feed_files ff USING (file_id)
GROUP BY r.file_id, ff.file_name, ff.received_at"""
DUPLICATE_KEY_REPORT_SQL = """
SELECT OrderID,
  CAST(count(*) AS BIGINT) AS copies,
  CAST(count(DISTINCT file_id) AS BIGINT) AS files,
  CAST(count(DISTINCT (OrderDate, UnitCost, Price, OrderQty, CostOfSales, Sales, Profit, Channel,
    PromotionName, ProductName, Manufacturer, ProductSubCategory, ProductCategory, Region, City,
    Country)) AS BIGINT) AS payloads,
  max(CASE WHEN status = 'inserted' THEN file_id END) AS winner_file_id,
  max(CASE WHEN status = 'inserted' THEN line_no END) AS winner_line_no
FROM routed WHERE status <> 'error'
GROUP BY OrderID HAVING count(*) >= 2"""
AUDIT_MESSAGES_SQL = """
SELECT file_id, line_no,
  CASE WHEN status = 'duplicate' THEN '[DUPLICATE] OrderID ' ELSE '[ERROR] OrderID ' END
    || coalesce(key_text, 'None') AS message
FROM routed WHERE status <> 'inserted'"""


def outcomes_by_sender(spark: SparkSession, base: str) -> DataFrame:
    """Per sending system (NULL for files without one): files delivered and
    their rows inserted, duplicated and in error in one load of the feed.

    Built from per-file counts (one row per file), so the sender join is
    over a table the size of the file list."""
    per_file = outcomes_by_file(spark, base)
    senders = read_feed_files(spark, base).select(FILE_ID, "sender")
    return (
        per_file.join(senders, FILE_ID, "left")
        .groupBy("sender")
        .agg(
            F.count(F.lit(1)).alias("files"),
            *[F.sum(c).cast("long").alias(c) for c in ("rows", "inserted", "duplicates", "errors")],
        )
    )


FILE_DATE_PATTERN = r"_([0-9]{8})_[0-9]+\.csv$"


def late_deliveries(spark: SparkSession, base: str, backdated_days: int = 60) -> DataFrame:
    """Per delivered file: the date in its name, when it arrived, the delay
    in days, and how many of its valid rows carry an order date more than
    ``backdated_days`` before the file date."""
    typed = typed_arrivals(spark, base)
    files = read_feed_files(spark, base).select(
        FILE_ID,
        "file_name",
        "received_at",
        F.try_to_date(F.nullif(F.regexp_extract("file_name", FILE_DATE_PATTERN, 1), F.lit("")), "yyyyMMdd").alias("file_date"),
    )
    per_file = typed.groupBy(FILE_ID).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_valid()).alias("valid"),
    )
    dated = typed.select(FILE_ID, "OrderDate", REASON).join(files.select(FILE_ID, "file_date"), FILE_ID, "left")
    backdated = dated.groupBy(FILE_ID).agg(
        F.count_if(is_valid() & (F.datediff(F.col("file_date"), F.col("OrderDate")) > backdated_days)).alias("backdated")
    )
    return (
        per_file.join(backdated, FILE_ID)
        .join(files, FILE_ID, "left")
        .select(
            FILE_ID,
            "file_name",
            "file_date",
            "received_at",
            F.datediff(F.to_date("received_at"), F.col("file_date")).alias("delay_days"),
            F.col("rows").cast("long").alias("rows"),
            F.col("valid").cast("long").alias("valid"),
            F.col("backdated").cast("long").alias("backdated"),
        )
    )


OUTCOMES_BY_SENDER_SQL = """
SELECT ff.sender, CAST(count(DISTINCT r.file_id) AS BIGINT) AS files,
  CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE status = 'inserted') AS BIGINT) AS inserted,
  CAST(count(*) FILTER (WHERE status = 'duplicate') AS BIGINT) AS duplicates,
  CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS errors
FROM routed r LEFT JOIN feed_files ff USING (file_id)
GROUP BY ff.sender"""
LATE_DELIVERIES_SQL = r"""
SELECT t.file_id, ff.file_name, f.file_date, CAST(ff.received_at AS TIMESTAMP) AS received_at,
  CAST(date_diff('day', f.file_date, CAST(ff.received_at AS DATE)) AS INTEGER) AS delay_days,
  CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS valid,
  CAST(count(*) FILTER (WHERE reason IS NULL AND date_diff('day', t.OrderDate, f.file_date) > 60) AS BIGINT) AS backdated
FROM typed t
LEFT JOIN feed_files ff USING (file_id)
LEFT JOIN (SELECT file_id, CAST(try_strptime(nullif(regexp_extract(file_name, '_([0-9]{8})_[0-9]+\.csv$', 1), ''), '%Y%m%d') AS DATE) AS file_date
           FROM feed_files) f USING (file_id)
GROUP BY t.file_id, ff.file_name, f.file_date, ff.received_at"""
