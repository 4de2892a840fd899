"""Streaming load: order files are routed as they land, exactly once.

The source is Structured Streaming's file source over a landing folder of
Parquet order files (text columns plus ``file_id``), which records in its
checkpoint which files each micro-batch read.  Every micro-batch runs
through ``foreachBatch``:

1. type the batch and attach arrival order from the file table, and write the
   typed rows once to the batch's staging folder;
2. route it against the keys accepted by all earlier batches (a key seen
   before makes every later valid row a duplicate; no key is ever
   forgotten);
3. write the routed rows once to the same folder;
4. replace the batch's partition (``_batch=<id>``) of the accepted,
   rejected, audit, outcome-count and profit tables.

A batch that is replayed after a failure reads the same files, sees the same
earlier keys (those of batches with a smaller id) and replaces its own
partitions, so restarts neither lose nor repeat rows.  The running totals
(outcome counts, profit per region) are kept as one small partial row set
per batch and summed by the readers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.contract import FILE_ID, LINE_NO, ORDER_CONTRACT, STATUS
from orderflow.operators.joins import broadcast_if_small
from orderflow.operators.route import outcome_counts, route, with_arrival
from orderflow.operators.validate import type_feed
from orderflow.plans.load_jobs import remove_own_folder
from orderflow.session import prepare
from orderflow.sources import sinks
from orderflow.sources.tables import SOURCE_FILE, SOURCE_ROW, feed_schema

C = ORDER_CONTRACT
BATCH = "_batch"
COUNTS = ["rows", "inserted", "duplicates", "errors", "rejected"]
BATCH_KEYS_BROADCAST_ROWS = 5_000_000


@dataclass(frozen=True)
class StreamTables:
    """Locations of the streaming load's tables under ``root``."""

    root: str

    @property
    def accepted(self) -> str:
        return f"{self.root}/accepted"

    @property
    def rejected(self) -> str:
        return f"{self.root}/rejected"

    @property
    def audit(self) -> str:
        return f"{self.root}/audit"

    @property
    def counts(self) -> str:
        return f"{self.root}/counts"

    @property
    def file_counts(self) -> str:
        return f"{self.root}/file_counts"

    @property
    def region_profit(self) -> str:
        return f"{self.root}/region_profit"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def staging(self, batch_id: int) -> str:
        return f"{self.root}/_staging/{batch_id}"


# By default a file more than a week older than the newest one is skipped for
# good.  Late files must load, so Spark has to remember every file name.
NO_AGE_LIMIT = "36500d"


# A micro-batch costs seconds however little it holds, and reads all stored keys.
BATCH_BYTES = 128 * 1024 * 1024


def read_landing(
    spark: SparkSession, landing: str, max_files_per_trigger: int = 1, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Stream the order files of ``landing`` in arrival (modification time)
    order, carrying each row's physical position.

    With ``max_bytes_per_trigger`` a micro-batch takes as many waiting files as
    fit that size, so a backlog of many small files needs few batches."""
    schema = feed_schema(C)
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_bytes_per_trigger is None else ("maxBytesPerTrigger", max_bytes_per_trigger)
    return (
        spark.readStream.schema(schema)
        .option(*limit)
        .option("maxFileAge", NO_AGE_LIMIT)
        .parquet(landing)
        .select(
            "*",
            F.xxhash64(F.col("_metadata.file_path")).alias(SOURCE_FILE),
            F.col("_metadata.row_index").alias(SOURCE_ROW),
        )
    )


def _replace_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Overwrite the batch's own folder.  A batch without rows writes an empty
    file with the columns, so later batches can always read the table."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, files: DataFrame, tables: StreamTables, run_id: str) -> None:
    """Route one micro-batch and replace its partitions of every table."""
    prepare(spark)
    staging = tables.staging(batch_id)
    # Routing reads the typed rows several times; typing costs far more than reading.
    typed = type_feed(with_arrival(batch, files))
    typed.write.mode("overwrite").parquet(f"{staging}/typed")
    typed = spark.read.schema(typed.schema).parquet(f"{staging}/typed")
    stored = None
    if sinks.table_exists(spark, tables.accepted):
        # Only keys this batch carries can conflict: filter the stored keys
        # with the batch's distinct keys (bounded by the trigger size) before
        # they meet the batch, so the stored table is scanned, not shuffled.
        batch_keys = broadcast_if_small(typed.select(C.key).where(F.col(C.key).isNotNull()).distinct(), BATCH_KEYS_BROADCAST_ROWS)
        stored = (
            spark.read.parquet(tables.accepted)
            .where(F.col(BATCH) < batch_id)
            .select(C.key)
            .join(batch_keys, C.key, "left_semi")
        )
    routed = route(typed, stored_keys=stored).select(FILE_ID, LINE_NO, "key_text", *C.columns, "reason", STATUS)
    routed.write.mode("overwrite").parquet(f"{staging}/routed")
    staged = spark.read.schema(routed.schema).parquet(f"{staging}/routed")
    _replace_batch(sinks.accepted_rows(staged), tables.accepted, batch_id)
    _replace_batch(sinks.rejected_rows(staged), tables.rejected, batch_id)
    _replace_batch(sinks.audit_rows(staged, run_id).drop(sinks.RUN_ID), f"{tables.audit}/{sinks.RUN_ID}={run_id}", batch_id)
    _replace_batch(staged.agg(*outcome_counts(F.col(STATUS))), tables.counts, batch_id)
    _replace_batch(staged.groupBy(FILE_ID).agg(*outcome_counts(F.col(STATUS))), tables.file_counts, batch_id)
    inserted = staged.where(F.col(STATUS) == "inserted")
    _replace_batch(
        inserted.groupBy("Region").agg(F.count(F.lit(1)).alias("orders"), F.sum("Profit").alias("TotalProfit")),
        tables.region_profit,
        batch_id,
    )
    remove_own_folder(spark, staging)


def start_load_stream(
    spark: SparkSession,
    source: DataFrame,
    files: DataFrame,
    tables: StreamTables,
    run_id: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming load of ``source`` (see ``read_landing``) against
    the file table ``files``; progress is kept in ``tables.checkpoint``."""
    files = files.select(FILE_ID, "received_at")
    writer = source.writeStream.foreachBatch(
        lambda batch, batch_id: process_batch(spark, batch, batch_id, files, tables, run_id)
    ).option("checkpointLocation", tables.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def accepted_orders(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """The accepted orders so far: one row per key with its winning row."""
    return spark.read.parquet(tables.accepted).select(C.key, FILE_ID, LINE_NO, *[c for c in C.columns if c != C.key])


def outcome_totals(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Running outcome counts over all committed batches."""
    counts = spark.read.parquet(tables.counts)
    return counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNTS]).select(
        "rows", "inserted", F.col("duplicates").alias("conflicts"), "errors", "rejected"
    )


def outcomes_by_file(spark: SparkSession, tables: StreamTables, files: DataFrame) -> DataFrame:
    """Outcome counts of every file loaded so far, with its name and arrival.
    A file belongs to one batch, so a late one changes no other's counts."""
    counts = ["rows", "inserted", "duplicates", "errors"]
    totals = spark.read.parquet(tables.file_counts).groupBy(FILE_ID).agg(*[F.sum(c).alias(c) for c in counts])
    return totals.join(files.select(FILE_ID, "file_name", "received_at"), FILE_ID, "left").select(FILE_ID, "file_name", "received_at", *counts)


def audit_lines(spark: SparkSession, tables: StreamTables, run_id: str) -> DataFrame:
    return sinks.read_run(spark, tables.audit, run_id, sinks.AUDIT_SCHEMA).select(sinks.RUN_ID, FILE_ID, LINE_NO, "message")


def profit_by_region(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Orders and total profit per region, summed over the batches' partial
    totals."""
    return spark.read.parquet(tables.region_profit).groupBy("Region").agg(
        F.sum("orders").cast("long").alias("orders"), F.sum("TotalProfit").cast("decimal(28,8)").alias("TotalProfit")
    )
