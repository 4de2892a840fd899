"""Parse CSV files delivered as text lines (one row per line).

Each file is identified by ``file_id``; its line 1 is the header.  Lines are
split into fields in one pass by a regular expression that takes quoted parts
whole, commas included, then quoted fields lose their enclosing quotes and
doubled quotes become one.  Empty fields, quoted or not, are NULL.  Lines never hold line
breaks, so no record spans two rows.

All of it is built-in SQL (``regexp_extract_all`` and the ``transform`` higher-order
function), so parsing runs inside generated code on the executors.  The
header of each file is joined to its data lines; headers are one row per
file and are broadcast when their count is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.contract import FILE_ID, LINE_NO, ORDER_CONTRACT, Contract
from orderflow.functions.text import EDGE_WHITE_SPACE, raw_pattern, sql_text
from orderflow.operators.joins import broadcast_if_small
from orderflow.sources.tables import SOURCE_ROW

# A comma and the field after it: unquoted text and quoted parts.  The last
# quote of a line may be missing.  Nothing is read twice.
FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'
HEADER_LINE = 1


def fields_expr(line: str) -> str:
    """SQL expression: the fields of a CSV line as array<string>."""
    return (
        f"transform(regexp_extract_all(concat(',', {line}), {raw_pattern(FIELD)}, 1), f -> nullif("
        "CASE WHEN char_length(f) >= 2 AND startswith(f, '\"') AND endswith(f, '\"') "
        "THEN replace(substring(f, 2, char_length(f) - 2), '\"\"', '\"') "
        "ELSE f END, ''))"
    )


def _stripped(names: str) -> str:
    return f"transform({names}, f -> regexp_replace(f, {raw_pattern(EDGE_WHITE_SPACE)}, ''))"


def stripped_names(line: str) -> str:
    """SQL expression: the column names in a header line, without surrounding
    white space."""
    return _stripped(f"transform({fields_expr(line)}, f -> coalesce(f, ''))")


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``raw_names`` as written and ``names`` stripped of
    surrounding white space (case kept).  A file without a header line fails
    the query: its data could not be named."""
    files = lines.groupBy(FILE_ID).agg(F.min(LINE_NO).alias("_first")).where(
        f"CASE WHEN _first > {HEADER_LINE} "
        f"THEN raise_error(concat('file ', CAST({FILE_ID} AS STRING), ' has no header line')) ELSE true END"
    )
    # The condition is repeated inside the names, so that checks of them never
    # see another line, wherever the optimizer moves these checks.
    header = f"CASE WHEN {LINE_NO} = {HEADER_LINE} THEN line END"
    return lines.where(F.col(LINE_NO) == HEADER_LINE).join(files.select(FILE_ID), FILE_ID).selectExpr(
        FILE_ID,
        f"transform({fields_expr(header)}, f -> coalesce(f, '')) AS raw_names",
    ).selectExpr(
        FILE_ID,
        "raw_names",
        f"{_stripped('raw_names')} AS names",
    )


def refuse_colliding_names(header: DataFrame) -> DataFrame:
    """Fail any plan over ``header`` when two names of one file are equal
    after stripping."""
    return header.where(
        "CASE WHEN size(array_distinct(names)) < size(names) "
        "THEN raise_error(concat('file ', CAST(file_id AS STRING), "
        "' has columns that are equal once stripped: ', array_join(raw_names, ','))) ELSE true END"
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-empty data lines with their parsed ``fields``."""
    return lines.where((F.col(LINE_NO) > HEADER_LINE) & (F.col("line") != "")).selectExpr(
        FILE_ID, LINE_NO, f"{fields_expr('line')} AS fields"
    )


def with_header(data: DataFrame, header: DataFrame) -> DataFrame:
    """Join each data line to its file's header (one row per file)."""
    return data.join(broadcast_if_small(header), FILE_ID, "inner")


def scan_fields(lines: DataFrame) -> DataFrame:
    """One row per data line and header position: file_id, line_no,
    field_no (1-based), header (as written) and value (NULL when empty or
    missing).  Fields beyond the header's width are dropped."""
    joined = with_header(data_lines(lines), headers(lines))
    return joined.selectExpr(FILE_ID, LINE_NO, "fields", "posexplode(raw_names) AS (pos, header)").selectExpr(
        FILE_ID,
        LINE_NO,
        "CAST(pos + 1 AS INT) AS field_no",
        "header",
        "try_element_at(fields, pos + 1) AS value",
    )


def contract_rows(lines: DataFrame, contract: Contract = ORDER_CONTRACT) -> DataFrame:
    """One row per non-empty data line with the contract columns bound by
    stripped header name (order free, extras dropped, absent ones NULL) and
    ``_missing``, the contract columns the file lacks."""
    header = refuse_colliding_names(headers(lines))
    contract_array = "array(" + ", ".join(sql_text(c) for c in contract.columns) + ")"
    header = header.selectExpr(
        FILE_ID,
        *[f"CAST(array_position(names, {sql_text(c)}) AS INT) AS `_idx_{c}`" for c in contract.columns],
        f"filter({contract_array}, c -> NOT array_contains(names, c)) AS _missing",
    )
    joined = with_header(data_lines(lines), header)
    # A file line is delivered once, so (file_id, line_no) already identifies
    # the row and its physical position is constant.
    return joined.selectExpr(
        FILE_ID,
        LINE_NO,
        *[f"CASE WHEN `_idx_{c}` > 0 THEN try_element_at(fields, `_idx_{c}`) END AS `{c}`" for c in contract.columns],
        "_missing",
        f"CAST(0 AS BIGINT) AS {SOURCE_ROW}",
    )
