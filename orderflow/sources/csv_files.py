"""Read headed CSV files from storage as a text feed.

Files are parsed by Spark's CSV reader with RFC 4180 quoting (``escape='"'``,
so a doubled quote inside a quoted field is one quote), every column as
text, no schema inference, and no trimming (cleaning is a later, explicit
step).  Header names lose surrounding white space and are bound to the
contract by name; missing contract columns are listed in ``_missing`` so a
missing required column fails its rows.

All files of one ``read_csv_feed`` must share a header layout (Spark takes one
header per read); ``read_csv_lines`` reads files of any layouts together, as
numbered lines for ``csv_lines``.  Arrival order: file modification time, file
path, then the row's position within its split, taken directly on the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.contract import FILE_ID, LINE_NO, ORDER_CONTRACT, Contract
from orderflow.functions.text import sql_text
from orderflow.operators.clean import normalize_headers
from orderflow.operators.joins import broadcast_if_small
from orderflow.operators.validate import MISSING
from orderflow.session import new_output_folder
from orderflow.sources.csv_lines import HEADER_LINE, stripped_names

RECEIVED_AT = "received_at"


def read_csv_feed(spark: SparkSession, paths: str | list[str], contract: Contract = ORDER_CONTRACT, **options: str) -> DataFrame:
    """Headed CSV files as a text feed with ``file_id`` (a hash of the path),
    ``line_no`` (position in arrival order within the file), ``received_at``
    (modification time) and the contract columns."""
    reader = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    raw = reader.csv(paths)
    positioned = raw.select(
        "*",
        F.xxhash64(F.col("_metadata.file_path")).alias(FILE_ID),
        F.col("_metadata.file_modification_time").alias(RECEIVED_AT),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    named = normalize_headers(positioned)
    present = set(named.columns)
    missing = [c for c in contract.columns if c not in present]
    return named.select(
        FILE_ID,
        (F.col("_block") * F.lit(1 << 20) + F.col("_row")).alias(LINE_NO),
        RECEIVED_AT,
        *[F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in contract.columns],
        F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias(MISSING),
    )


def csv_files_table(feed: DataFrame) -> DataFrame:
    """The file table (file_id, received_at) of a CSV feed, one row per file."""
    return feed.groupBy(FILE_ID).agg(F.min(RECEIVED_AT).alias(RECEIVED_AT))


def read_csv_lines(spark: SparkSession, folder: str, contract: Contract = ORDER_CONTRACT) -> DataFrame:
    """The lines of delivered files as ``file_id``, ``line_no`` (from 1) and
    ``line``.  ``folder`` holds one folder ``file_id=<id>`` with one file for
    each delivery; their layouts may differ.

    Several tasks read the parts of a large file.  Each part numbers its own
    lines, after those of the parts before it, so no file is gathered in one
    task.  The lines are kept in the session's shared folder: row numbers of a
    scan hold only within that scan.  A file whose first line names no contract column has no header and
    fails the query."""
    scanned = (
        spark.read.schema(f"value string, {FILE_ID} bigint").option("lineSep", "\n").text(folder)
        .select(
            FILE_ID,
            F.expr("CASE WHEN endswith(value, '\\r') THEN left(value, char_length(value) - 1) ELSE value END").alias("line"),
            F.col("_metadata.file_block_start").alias("_part"),
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    staged = new_output_folder(spark, "csv-lines")
    scanned.write.parquet(staged)
    lines = spark.read.schema(scanned.schema).parquet(staged)
    earlier = Window.partitionBy(FILE_ID).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy(FILE_ID, "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines")).select(
        FILE_ID, "_part", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_offset")
    )
    names = ", ".join(sql_text(c) for c in contract.columns)
    return (
        lines.join(broadcast_if_small(parts), [FILE_ID, "_part"])
        .select(FILE_ID, (F.col("_row") + F.col("_offset")).alias(LINE_NO), "line")
        .where(
            f"CASE WHEN {LINE_NO} = {HEADER_LINE} AND NOT arrays_overlap({stripped_names('line')}, array({names})) "
            f"THEN raise_error(concat('file ', {FILE_ID}, ' has no header line')) ELSE true END"
        )
    )
