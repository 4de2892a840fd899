"""Reports over raw CSV files delivered as text lines (``feed_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.contract import FILE_ID, LINE_NO, ORDER_CONTRACT
from orderflow.functions.text import sql_text
from orderflow.operators.joins import broadcast_if_small
from orderflow.session import prepare
from orderflow.sources import csv_lines
from orderflow.sources.tables import read_feed_files, read_feed_lines

C = ORDER_CONTRACT
_CONTRACT_ARRAY = "array(" + ", ".join(sql_text(c) for c in C.columns) + ")"
_REQUIRED_ARRAY = "array(" + ", ".join(sql_text(c) for c in C.required) + ")"


def csv_scan(spark: SparkSession, base: str) -> DataFrame:
    """One row per data field: file_id, line_no, field_no, header, value."""
    return csv_lines.scan_fields(read_feed_lines(spark, base))


def normalize_headers(spark: SparkSession, base: str) -> DataFrame:
    """One row per header field with its name stripped of surrounding white
    space; the query fails when two names of one file collide."""
    header = csv_lines.refuse_colliding_names(csv_lines.headers(read_feed_lines(spark, base)))
    return header.selectExpr(FILE_ID, "posexplode(arrays_zip(raw_names, names)) AS (pos, n)").selectExpr(
        FILE_ID, "CAST(pos + 1 AS INT) AS position", "n.raw_names AS raw_name", "n.names AS name"
    )


def project_contract(spark: SparkSession, base: str) -> DataFrame:
    """The 17 contract columns of every data line, bound by header name."""
    prepare(spark)
    return csv_lines.contract_rows(read_feed_lines(spark, base)).select(FILE_ID, LINE_NO, *C.columns)


def check_columns_present(spark: SparkSession, base: str) -> DataFrame:
    """Every data line of a file lacking a required column, naming the first
    such column in required order."""
    lines = read_feed_lines(spark, base)
    header = csv_lines.headers(lines).selectExpr(
        FILE_ID, f"try_element_at(filter({_REQUIRED_ARRAY}, c -> NOT array_contains(names, c)), 1) AS missing_column"
    ).where("missing_column IS NOT NULL")
    data = csv_lines.data_lines(lines).select(FILE_ID, LINE_NO)
    return data.join(broadcast_if_small(header), FILE_ID).selectExpr(
        FILE_ID,
        LINE_NO,
        "concat('absent:', missing_column) AS reason",
        "format_string('[MISSING] Row %s missing column %s', line_no, missing_column) AS message",
    )


def schema_drift_report(spark: SparkSession, base: str) -> DataFrame:
    """Per file: how its header departs from the contract."""
    header = csv_lines.headers(read_feed_lines(spark, base))
    report = header.selectExpr(
        FILE_ID,
        "CAST(size(raw_names) AS INT) AS width",
        f"array_sort(filter({_CONTRACT_ARRAY}, c -> NOT array_contains(names, c))) AS missing",
        f"array_sort(filter(names, n -> NOT array_contains({_CONTRACT_ARRAY}, n))) AS extra",
        f"filter(names, n -> array_contains({_CONTRACT_ARRAY}, n)) <> "
        f"filter({_CONTRACT_ARRAY}, c -> array_contains(names, c)) AS reordered",
        "exists(arrays_zip(raw_names, names), z -> z.raw_names <> z.names) AS padded",
    )
    files = read_feed_files(spark, base).select(FILE_ID, "file_name")
    return report.join(files, FILE_ID, "left").select(
        FILE_ID, "file_name", "width", "missing", "extra", "reordered", "padded"
    )


def ragged_line_report(spark: SparkSession, base: str) -> DataFrame:
    """Per file: data lines that are empty, shorter or longer than the header."""
    lines = read_feed_lines(spark, base)
    widths = csv_lines.headers(lines).selectExpr(FILE_ID, "size(raw_names) AS width")
    data = lines.where(F.col(LINE_NO) > csv_lines.HEADER_LINE).selectExpr(
        FILE_ID,
        "line = '' AS empty",
        f"CASE WHEN line = '' THEN NULL ELSE size({csv_lines.fields_expr('line')}) END AS n_fields",
    )
    per_width = data.join(broadcast_if_small(widths), FILE_ID, "left").groupBy(FILE_ID).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("empty").alias("empty"),
        F.count_if(~F.col("empty") & (F.col("n_fields") < F.col("width"))).alias("short"),
        F.count_if(~F.col("empty") & (F.col("n_fields") > F.col("width"))).alias("long"),
    )
    # Files that hold only a header have no data line to count.
    return widths.select(FILE_ID).join(per_width, FILE_ID, "full").select(
        FILE_ID, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("lines", "empty", "short", "long")]
    )
