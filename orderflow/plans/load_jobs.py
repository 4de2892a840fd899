"""Load jobs: route a feed and write the accepted, rejected, audit and run
tables.

One run:

1. (strict dates) abort before any write when a date is malformed;
2. route every row and write the routed rows once to a staging table in the
   run's folder, partitioned by outcome; every later step reads that table,
   so routing runs once and a retried step sees the same rows;
3. replace the accepted table (for incremental loads, the run's own folder of
   new rows beside the stored table) and the rejected table;
4. replace the run's partition of the audit table;
5. write the run's summary row last, so a summary only exists for a run
   whose tables are complete.

Every step replaces what the run owns, so running it again with the same
run id, after a stop at any point, yields the same tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.contract import DUPLICATE, ERROR, FILE_ID, LINE_NO, ORDER_CONTRACT, REASON, STATUS, Contract
from orderflow.operators.route import outcome_counts, route
from orderflow.operators.validate import KEY_TEXT, clean_name
from orderflow.session import prepare
from orderflow.sources import sinks

C = ORDER_CONTRACT
COUNT_COLUMNS = ["rows", "inserted", "duplicates", "errors", "rejected"]


@dataclass(frozen=True)
class LoadTables:
    """Locations of one loader's tables under ``root``."""

    root: str

    @property
    def accepted(self) -> str:
        return f"{self.root}/accepted"

    @property
    def added(self) -> str:
        """New rows of incremental loads, one folder per run."""
        return f"{self.root}/added"

    @property
    def rejected(self) -> str:
        return f"{self.root}/rejected"

    @property
    def audit(self) -> str:
        return f"{self.root}/audit"

    @property
    def runs(self) -> str:
        return f"{self.root}/runs"

    def staging(self, run_id: str) -> str:
        return f"{self.root}/_staging/{run_id}"


class MalformedDate(ValueError):
    """A strict load found a date that is not M/d/yyyy."""


def require_valid_dates(typed: DataFrame, contract: Contract = ORDER_CONTRACT) -> None:
    """Raise ``MalformedDate`` when any non-empty date text does not parse.

    ``typed`` must carry the cleaned text (``type_feed(keep_clean_text=True)``).
    Reads only the date columns and stops at the first bad value."""
    for f in contract.fields:
        if f.kind != "date":
            continue
        clean = F.col(clean_name(f.name))
        bad = typed.where(clean.isNotNull() & F.col(f.name).isNull()).select(FILE_ID, LINE_NO, clean.alias("text")).limit(1).collect()
        if bad:
            r = bad[0]
            raise MalformedDate(f"malformed {f.name} {r['text']!r} in file {r[FILE_ID]} line {r[LINE_NO]}")


def history_layout(accepted: DataFrame, contract: Contract = ORDER_CONTRACT) -> DataFrame:
    """Accepted rows in the stored order table's layout: lower-case names,
    the key widened to bigint."""
    return accepted.select(
        *[
            (F.col(c).cast("bigint") if c == contract.key else F.col(c)).alias(c.lower())
            for c in contract.columns
        ]
    )


def stored_orders(stored: DataFrame, tables: LoadTables, without_run: str | None = None) -> DataFrame:
    """The stored order table together with the rows that incremental loads
    added to it, those of ``without_run`` left out."""
    spark = stored.sparkSession
    if not sinks.table_exists(spark, tables.added):
        return stored
    schema = T.StructType([*stored.schema.fields, T.StructField(sinks.RUN_ID, T.StringType())])
    added = spark.read.schema(schema).parquet(tables.added)
    if without_run is not None:
        added = added.where(F.col(sinks.RUN_ID) != without_run)
    return stored.unionByName(added.drop(sinks.RUN_ID))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (its staging table)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def load(
    spark: SparkSession,
    typed: DataFrame,
    tables: LoadTables,
    run_id: str,
    *,
    strict_dates: bool = False,
    rejected_statuses: tuple[str, ...] = (DUPLICATE, ERROR),
    stored: DataFrame | None = None,
    variant: str = "tolerant",
    input_path: str | None = None,
    detail: bool = False,
    stop_after: str | None = None,
) -> DataFrame:
    """Run one load of ``typed`` (the typed feed with arrival order; with
    ``strict_dates`` it must keep the cleaned text) and return its counts.

    ``stored``: for an incremental load, the stored order table, which is
    only read.  Valid rows whose key it or another run's new rows hold are
    duplicates; ``stored_orders`` reads the table with all new rows.  Without
    it the accepted table is replaced.
    ``stop_after`` ends the run after the named step ("staging",
    "accepted", "rejected" or "audit"), as an interrupted run would."""
    prepare(spark)
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if strict_dates:
        require_valid_dates(typed)
    # A repeated run must not take its own earlier rows for stored ones.
    keys = None if stored is None else stored_orders(stored, tables, without_run=run_id).select(C.key.lower())
    routed = route(typed, stored_keys=keys).select(
        FILE_ID, LINE_NO, KEY_TEXT, *C.columns, REASON, STATUS
    )
    staging = tables.staging(run_id)
    routed.write.mode("overwrite").partitionBy(STATUS).parquet(staging)
    # Read with the routed schema: an empty feed writes no partition folder.
    staged = spark.read.schema(routed.schema).parquet(staging)
    if stop_after == "staging":
        return _counts_of(staged)

    if stored is not None:
        sinks.replace_run(history_layout(sinks.accepted_rows(staged, lineage=False)), tables.added, run_id)
    else:
        sinks.overwrite(sinks.accepted_rows(staged), tables.accepted)
    if stop_after == "accepted":
        return _counts_of(staged)
    sinks.overwrite(sinks.rejected_rows(staged, rejected_statuses), tables.rejected)
    if stop_after == "rejected":
        return _counts_of(staged)
    sinks.replace_run(sinks.audit_rows(staged, run_id, detail=detail), tables.audit, run_id)
    if stop_after == "audit":
        return _counts_of(staged)

    summary = _counts_of(staged).select(
        F.lit(run_id).alias(sinks.RUN_ID),
        F.lit(started).cast("timestamp").alias("started_at"),
        F.lit(variant).alias("variant"),
        F.lit(input_path).cast("string").alias("input_path"),
        *COUNT_COLUMNS,
    )
    sinks.replace_run(summary, tables.runs, run_id)
    remove_own_folder(spark, staging)
    return sinks.read_run(spark, tables.runs, run_id).select(*COUNT_COLUMNS)


def _counts_of(staged: DataFrame) -> DataFrame:
    return staged.agg(*outcome_counts(F.col(STATUS))).select(
        *[F.col(c).cast("long").alias(c) for c in COUNT_COLUMNS]
    )

