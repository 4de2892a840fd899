"""Arrival order, first-valid-row-wins deduplication and row routing.

Semantics: a row with a failure reason is an ``error`` and claims no key.
Among valid rows, keys compare as typed integers; the first valid row of a
key in arrival order is ``inserted`` and every later one is a
``duplicate``.  A key already held by a stored table makes all of its valid
rows duplicates.

Plan shape, chosen for skewed keys: the first arrival of every key comes
from an aggregation (``min`` of the arrival struct), which Spark combines map
side, so a key holding a third of all rows costs one partial row per input
partition rather than one giant task.  Per-row labels then come from one
left join of all rows with those firsts, whose skewed partitions adaptive
execution can split.  Error rows join on spread negative keys that never match, so
rows without a usable key do not crowd one partition.  Reports that only
need the winning rows take them from ``min(struct(arrival, columns...))``
per key and need no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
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
    Contract,
)
from orderflow.operators.joins import broadcast_if_small
from orderflow.sources.tables import SOURCE_FILE, SOURCE_ROW

RECEIVED_AT = "received_at"
# Up to about 32 MB of (file_id, received_at) pairs.
FILE_TABLE_BROADCAST_ROWS = 2_000_000
FIRST = "_first"
STORED = "_stored"
# Files missing from the file table sort after every known arrival.
LATEST_ARRIVAL = "9999-12-31 23:59:59"


def with_arrival(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Attach ``received_at`` from the file table and the arrival key
    ``_arrival`` = (received_at, file_id, line_no, physical position).

    The file table has one row per delivered file (16 bytes here); it is
    broadcast when it has at most ``FILE_TABLE_BROADCAST_ROWS`` rows and
    joined by shuffle beyond that.

    The physical position tells apart two deliveries of the same line.  Feeds
    read with ``read_feed(with_identity=True)`` carry it from the Parquet
    scan; for other inputs a row id is assigned here, which is stable only
    when ``feed`` recomputes to the same partitions (a scan or a local
    relation), so stage such inputs first when their lines can repeat."""
    files = broadcast_if_small(files.select(FILE_ID, RECEIVED_AT), FILE_TABLE_BROADCAST_ROWS)
    if SOURCE_ROW not in feed.columns:
        feed = feed.withColumn(SOURCE_ROW, F.monotonically_increasing_id())
    df = feed.join(files, FILE_ID, "left")
    src_file = F.col(SOURCE_FILE) if SOURCE_FILE in feed.columns else F.lit(0).cast("long")
    src_row = F.col(SOURCE_ROW)
    return df.withColumn(
        ARRIVAL,
        F.struct(
            F.coalesce(F.col(RECEIVED_AT), F.lit(LATEST_ARRIVAL).cast("timestamp")).alias("at"),
            F.col(FILE_ID).alias("file"),
            F.col(LINE_NO).alias("line"),
            src_file.alias("src"),
            src_row.alias("row"),
        ),
    )


def is_valid() -> Column:
    return F.col(REASON).isNull()


def first_rows(
    typed: DataFrame,
    columns: list[str],
    contract: Contract = ORDER_CONTRACT,
    stored_keys: DataFrame | None = None,
) -> DataFrame:
    """The winning (inserted) row of every valid key, restricted to ``columns``.

    Computed as ``min(struct(arrival, columns...))`` over valid rows per key,
    so only partial aggregates cross the shuffle and no join is needed.  Keys
    present in ``stored_keys`` (a one-column frame of keys) are left out."""
    key = contract.key
    payload = [c for c in columns if c != key]
    winner = F.struct(F.col(ARRIVAL), *[F.col(c) for c in payload])
    firsts = (
        typed.groupBy(key)
        .agg(F.min(F.when(is_valid(), winner)).alias("_w"))
        .where(F.col("_w").isNotNull())
        .select(key, *[F.col(f"_w.{c}").alias(c) for c in payload])
    )
    if stored_keys is not None:
        firsts = firsts.join(stored_keys.select(F.col(stored_keys.columns[0]).alias(key)), key, "left_anti")
    return firsts.select(*columns) if key in columns else firsts.select(key, *payload)


# Invalid rows join on keys below every 32-bit key, spread over this many
# values, so they never match and never crowd into one partition.
_ERROR_KEY_SPREAD = 1 << 20
_ERROR_KEY_BASE = -(1 << 40)


def route(
    typed: DataFrame,
    contract: Contract = ORDER_CONTRACT,
    stored_keys: DataFrame | None = None,
) -> DataFrame:
    """Give every row exactly one ``status``: inserted, duplicate or error.

    ``typed`` is the output of ``type_feed`` with ``_arrival`` attached.  With
    ``stored_keys`` (a one-column frame of keys already in the target table,
    unique), valid rows of stored keys are duplicates too.  Repeated rows stay
    repeated; output columns are those of ``typed`` plus ``status``.

    Plan: one aggregation for the first arrivals, then one left join of all
    rows on ``_join_key``: the key for valid rows, a spread negative value for
    invalid ones."""
    key = contract.key
    # Cast after grouping: the join then deals out both sides itself, which
    # lets adaptive execution split a hot key.
    firsts = (
        typed.groupBy(key)
        .agg(F.min(F.when(is_valid(), F.col(ARRIVAL))).alias(FIRST))
        .where(F.col(FIRST).isNotNull())
        .select(F.col(key).cast("long").alias("_join_key"), FIRST)
    )
    if stored_keys is not None:
        stored = stored_keys.select(F.col(stored_keys.columns[0]).cast("long").alias("_join_key"))
        firsts = firsts.join(stored.withColumn(STORED, F.lit(True)), "_join_key", "left")
        new_key = F.col(STORED).isNull()
    else:
        new_key = F.lit(True)
    spread_key = F.lit(_ERROR_KEY_BASE) - F.pmod(
        F.xxhash64(F.col(FILE_ID), F.col(LINE_NO), F.col(ARRIVAL)), F.lit(_ERROR_KEY_SPREAD)
    )
    keyed = typed.withColumn("_join_key", F.when(is_valid(), F.col(key).cast("long")).otherwise(spread_key))
    status = (
        F.when(~is_valid(), F.lit(ERROR))
        .when(new_key & (F.col(ARRIVAL) == F.col(FIRST)), F.lit(INSERTED))
        .otherwise(F.lit(DUPLICATE))
    )
    return keyed.join(firsts, "_join_key", "left").select(*typed.columns, status.alias(STATUS))


def outcome_counts(routed_status: Column) -> list[Column]:
    """Aggregates counting rows by outcome; 0 (never NULL) on empty input."""
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(routed_status == INSERTED).alias("inserted"),
        F.count_if(routed_status == DUPLICATE).alias("duplicates"),
        F.count_if(routed_status == ERROR).alias("errors"),
        F.count_if(routed_status != INSERTED).alias("rejected"),
    ]
