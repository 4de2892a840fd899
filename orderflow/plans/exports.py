"""Export the stored order table as CSV files, and rebuild a lost one from them.

The files have the loader's layout, so a restore is a plain strict load: it
stops before any write when a date is malformed, and refuses rows as any other
load does."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.contract import ARRIVAL, DATE, FILE_ID, LINE_NO, MONEY, ORDER_CONTRACT
from orderflow.operators.validate import type_feed
from orderflow.plans.load_jobs import LoadTables, history_layout, load
from orderflow.session import new_output_folder, prepare
from orderflow.sources.csv_files import read_csv_feed
from orderflow.sources.tables import read_order_history

C = ORDER_CONTRACT
# A quoted field may hold line breaks, so one task reads a whole file.
ROWS_PER_FILE = 250_000
RESTORE_RUN = "restore"


def _as_text(name: str, kind: str):
    column = F.col(name.lower())
    if kind == DATE:
        return F.date_format(column, "M/d/yyyy")
    if kind == MONEY:  # a plain cast may write small amounts as 1E-8
        return F.call_function("format_number", column, F.lit("0.########"))
    return column.cast("string")


def export_orders(stored: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write stored orders as CSV files with a header: dates as M/d/yyyy, NULL
    as an empty field, text as it is."""
    texts = stored.select(*[_as_text(f.name, f.kind).alias(f.name) for f in C.fields])
    (
        texts.write.option("header", "true").option("escape", '"').option("maxRecordsPerFile", rows_per_file)
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .csv(folder)
    )


def restore_orders(spark: SparkSession, folder: str, tables: LoadTables) -> DataFrame:
    """Load exported files into empty ``tables`` and return the order table.

    Exported rows have no order of arrival.  Should a key repeat, the row that
    stays depends on the rows' values alone, not on the order of the files."""
    prepare(spark)
    feed = read_csv_feed(spark, folder, multiLine="true", lineSep="\n")
    rank = F.struct(F.xxhash64(*C.columns).alias("values"), F.col(FILE_ID), F.col(LINE_NO))
    typed = type_feed(feed.withColumn(ARRIVAL, rank), keep_clean_text=True)
    load(spark, typed, tables, RESTORE_RUN, strict_dates=True, variant="restore", input_path=folder)
    return history_layout(spark.read.parquet(tables.accepted))


def restore_orders_from_export(spark: SparkSession, base: str) -> DataFrame:
    """Export the stored order table and rebuild it from the files alone."""
    folder = new_output_folder(spark, "order-export")
    export_orders(read_order_history(spark, base), f"{folder}/files")
    return restore_orders(spark, f"{folder}/files", LoadTables(f"{folder}/tables"))
