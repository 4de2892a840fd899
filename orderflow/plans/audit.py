"""Reports over earlier load runs and their audit logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import audit as A
from orderflow.session import new_output_folder
from orderflow.sources import sinks
from orderflow.sources.tables import read_audit_log, read_load_runs


def audit_log_parse(spark: SparkSession, base: str) -> DataFrame:
    """Every audit line split into kind, order key and detail."""
    return A.parse_messages(read_audit_log(spark, base)).select("run_id", "line_no", "kind", "order_key", "detail")


def audit_run_history(spark: SparkSession, base: str) -> DataFrame:
    """Per earlier run: its audit line counts by kind."""
    return A.run_history(read_audit_log(spark, base), read_load_runs(spark, base))


def audit_retention(spark: SparkSession, base: str, n: int = 8) -> DataFrame:
    """Keep the audit lines of the newest ``n`` runs.

    The kept lines are written as a new snapshot of the audit table
    (partitioned by run id) in the shared folder and read back; older runs'
    lines are not carried over."""
    kept = A.retain_newest(read_audit_log(spark, base), read_load_runs(spark, base), n)
    path = new_output_folder(spark, "audit_retention")
    sinks.replace_partitions(kept.select("run_id", "line_no", "message"), path)
    # With a declared schema, runs without any line read back as no rows.
    return spark.read.schema("line_no bigint, message string, run_id string").parquet(path).select("run_id", "line_no", "message")


# Expected-result SQL (DuckDB dialect) stating what each report returns.
AUDIT_LOG_PARSE_SQL = r"""
WITH m AS (SELECT run_id, line_no, regexp_replace(message, '\s+$', '') AS msg FROM audit_log),
k AS (SELECT *, nullif(regexp_extract(msg, '^\[([A-Z ]+)\]', 1), '') AS kind FROM m)
SELECT run_id, line_no, kind,
  CASE WHEN kind IN ('DUPLICATE', 'ERROR')
    THEN nullif(regexp_extract(msg, '^\[(?:DUPLICATE|ERROR)\] OrderID (.*?)(?:: |$)', 1), 'None') END AS order_key,
  CASE WHEN kind = 'ERROR' AND regexp_matches(msg, '^\[ERROR\] OrderID .*?: ')
      THEN regexp_extract(msg, '^\[ERROR\] OrderID .*?: (.*)$', 1)
    WHEN kind IN ('MISSING', 'REJECTED TABLE ERROR') THEN regexp_extract(msg, '^\[[A-Z ]+\] (.*)$', 1)
  END AS detail
FROM k"""
AUDIT_RUN_HISTORY_SQL = r"""
SELECT r.run_id, CAST(r.started_at AS TIMESTAMP) AS started_at, r.variant,
  CAST(count(a.run_id) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE starts_with(a.message, '[DUPLICATE]')) AS BIGINT) AS duplicates,
  CAST(count(*) FILTER (WHERE starts_with(a.message, '[ERROR]')) AS BIGINT) AS errors,
  CAST(count(*) FILTER (WHERE starts_with(a.message, '[MISSING]')) AS BIGINT) AS missing,
  CAST(count(*) FILTER (WHERE starts_with(a.message, '[REJECTED TABLE ERROR]')) AS BIGINT) AS reject_table_errors
FROM load_runs r LEFT JOIN audit_log a USING (run_id)
GROUP BY r.run_id, r.started_at, r.variant"""
AUDIT_RETENTION_SQL = """
SELECT run_id, line_no, message FROM audit_log
WHERE run_id IN (SELECT run_id FROM load_runs ORDER BY run_id DESC LIMIT 8)"""
