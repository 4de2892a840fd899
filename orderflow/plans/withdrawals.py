"""Take a wrongly delivered file out of loaded tables.

The tables of a load stay as they are.  A withdrawal writes only the orders that
it changes, next to them: for each order stored from the file, the valid row
that takes its place, or none.  ``accepted_orders`` and ``refused_rows`` read
the tables as they are after all withdrawals.

A withdrawal counts once its last, smallest table is written.  One that was
stopped before can be repeated and then replaces what it had begun."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.contract import DUPLICATE, FILE_ID, LINE_NO, ORDER_CONTRACT, STATUS
from orderflow.operators.route import LATEST_ARRIVAL
from orderflow.plans.common import typed_arrivals
from orderflow.plans.load_jobs import LoadTables, load
from orderflow.plans.loads import feed_run_id
from orderflow.session import new_output_folder
from orderflow.sources import sinks
from orderflow.sources.tables import read_feed, read_feed_files

C = ORDER_CONTRACT
KEY = C.key
LINE = [KEY, FILE_ID, LINE_NO]
STORED = [KEY, FILE_ID, LINE_NO, *[c for c in C.columns if c != KEY]]


def _folder(tables: LoadTables, part: str, number: int) -> str:
    return f"{tables.root}/withdrawn/{part}/{number}"


def _withdrawn(spark: SparkSession, tables: LoadTables) -> list[int]:
    """The files withdrawn so far, in order: a few, each taken out by hand."""
    files = []
    while sinks.table_exists(spark, f"{_folder(tables, 'files', len(files))}/_SUCCESS"):
        files.append(spark.read.parquet(_folder(tables, "files", len(files))).first()[0])
    return files


def _parts(spark: SparkSession, tables: LoadTables, part: str, count: int) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(_folder(tables, part, n)).withColumn("number", F.lit(n)) for n in range(count)
    ])


def accepted_orders(spark: SparkSession, tables: LoadTables) -> DataFrame:
    """The accepted orders after all withdrawals; ``replaced`` tells those
    whose first row was withdrawn."""
    loaded = spark.read.parquet(tables.accepted).select(*STORED, F.lit(False).alias("replaced"))
    count = len(_withdrawn(spark, tables))
    if not count:
        return loaded
    rows = F.struct("number", *[c for c in STORED if c != KEY])
    latest = _parts(spark, tables, "orders", count).groupBy(KEY).agg(F.max_by(rows, "number").alias("row"))
    current = latest.where(f"row.{FILE_ID} is not null").select(KEY, *[F.col(f"row.{c}") for c in STORED if c != KEY], F.lit(True).alias("replaced"))
    return loaded.join(latest, KEY, "left_anti").unionByName(current)


def refused_rows(spark: SparkSession, tables: LoadTables) -> DataFrame:
    """The rejected rows after all withdrawals: without the files' own rows and
    those that took an order's place."""
    loaded, files = spark.read.parquet(tables.rejected), _withdrawn(spark, tables)
    if not files:
        return loaded
    promoted = _parts(spark, tables, "orders", len(files)).where(f"{FILE_ID} is not null").select(*LINE).distinct()
    copies = _parts(spark, tables, "copies", len(files)).drop("number")
    return loaded.join(promoted, LINE, "left_anti").select(*loaded.columns).unionByName(copies).where(~F.col(FILE_ID).isin(files))


def withdraw(spark: SparkSession, tables: LoadTables, files: DataFrame, file_id: int) -> None:
    """Take the rows of ``file_id`` out of loaded tables.  Each order stored
    from it passes to its next valid row in arrival order (``files`` tells when
    files arrived), until now a duplicate, or disappears."""
    number = len(_withdrawn(spark, tables))
    orders = accepted_orders(spark, tables).where(F.col(FILE_ID) == file_id).select(KEY)
    refused = refused_rows(spark, tables)
    copies = refused.where((F.col(STATUS) == DUPLICATE) & (F.col(FILE_ID) != file_id)).join(orders, KEY, "left_semi")
    arrival = F.coalesce("received_at", F.lit(LATEST_ARRIVAL).cast("timestamp"))
    values = [c for c in STORED if c != KEY]
    following = copies.join(files.select(FILE_ID, "received_at"), FILE_ID, "left").groupBy(KEY).agg(F.min(F.struct(arrival.alias("at"), *values)).alias("row"))
    changed = orders.join(following, KEY, "left").select(KEY, *[F.col(f"row.{c}") for c in values])
    sinks.overwrite(changed, _folder(tables, "orders", number))
    # A line delivered twice gives up one of its copies only.
    changed = spark.read.schema(changed.schema).parquet(_folder(tables, "orders", number))
    left = copies.join(changed.select(*LINE), LINE, "left_semi").groupBy(*refused.columns).count().where("count > 1")
    sinks.overwrite(left.select(*refused.columns, F.explode(F.sequence(F.lit(2), "count")).alias("copy")).drop("copy"), _folder(tables, "copies", number))
    sinks.overwrite(spark.createDataFrame([(file_id,)], f"{FILE_ID} bigint"), _folder(tables, "files", number))


def withdraw_file(spark: SparkSession, base: str, file_id: int | None = None) -> DataFrame:
    """Load the feed, withdraw one of its files (by default the one that
    arrived first), and return the accepted orders."""
    files = read_feed_files(spark, base)
    delivered = read_feed(spark, base).select(FILE_ID)
    if file_id is None:
        first = files.join(delivered, FILE_ID, "left_semi").orderBy("received_at", FILE_ID).first()
        if first is None:
            raise ValueError("the feed holds no file")
        file_id = first[FILE_ID]
    elif delivered.where(F.col(FILE_ID) == file_id).isEmpty():
        raise ValueError(f"the feed holds no file {file_id}")
    tables = LoadTables(new_output_folder(spark, "withdraw_file"))
    load(spark, typed_arrivals(spark, base), tables, feed_run_id(spark, base), variant="modular")
    withdraw(spark, tables, files, file_id)
    return accepted_orders(spark, tables)
