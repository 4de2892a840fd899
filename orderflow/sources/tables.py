"""Read the loader's input tables from a folder of Parquet tables.

Tables are ``<base>/<name>.parquet``.  The feed is read with its declared text
schema (no inference), and every reader selects only the columns a caller
asks for so the scan's ReadSchema stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.contract import FILE_ID, LINE_NO, ORDER_CONTRACT, Contract

# Physical identity of a feed row: a hash of the Parquet file it sits in and
# its row index there.  Two deliveries of one line are identical in every
# column, and this pair is what tells them apart.
SOURCE_FILE = "_src_file"
SOURCE_ROW = "_src_row"
# Contract columns that the source of a row lacks.
MISSING = "_missing"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def feed_schema(contract: Contract = ORDER_CONTRACT) -> T.StructType:
    return T.StructType(
        [T.StructField(FILE_ID, T.LongType()), T.StructField(LINE_NO, T.LongType())]
        + list(contract.text_schema().fields)
    )


def read_feed_path(spark: SparkSession, path: str, contract: Contract = ORDER_CONTRACT, with_identity: bool = False) -> DataFrame:
    """Read an order feed stored as Parquet text columns.

    With ``with_identity`` the rows also carry their physical position
    (file hash and row index), taken from the scan's metadata, which stays the
    same when a task is retried.  Contract columns that the files lack read as
    NULL and are listed in an extra array column ``_missing``."""
    df = spark.read.schema(feed_schema(contract)).parquet(path)
    stored = spark.read.parquet(path).columns
    lacking = [F.lit(c) for c in contract.columns if c not in stored]
    position = F.col("_metadata.row_index")
    if with_identity:
        df = df.select(
            "*",
            F.xxhash64(F.col("_metadata.file_path")).alias(SOURCE_FILE),
            position.alias(SOURCE_ROW),
        )
    if lacking:
        df = df.withColumn(MISSING, F.array(*lacking))
    return spread(df, position)


def spread(df: DataFrame, position) -> DataFrame:
    """Spread a scan that yields fewer partitions than the session has cores.

    Typing a feed costs far more CPU than reading it, so a feed stored as a
    few large row groups would otherwise be typed by a few tasks.  Rows are
    hashed on their position in the file, which is unique, so no key or
    repeated line can crowd a partition.  Inputs already split into enough
    partitions are returned untouched, so a large feed pays no extra
    shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, position)
    return df


def read_feed(spark: SparkSession, base: str, contract: Contract = ORDER_CONTRACT, with_identity: bool = False) -> DataFrame:
    return read_feed_path(spark, table_path(base, "order_feed"), contract, with_identity)


def read_feed_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feed_files")


def read_feed_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feed_lines").select(FILE_ID, LINE_NO, "line")


def read_order_history(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_history")


def read_load_runs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "load_runs")


def read_audit_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "audit_log")
