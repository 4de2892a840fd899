"""Orders that were delivered again, refused, or stored under other rules, and
how reported profit changes with them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.contract import ARRIVAL, FILE_ID, FORMER_RULES, ORDER_CONTRACT, REASON, Contract
from orderflow.functions.convert import to_key
from orderflow.functions.text import blank_to_null
from orderflow.operators.audit import parse_messages
from orderflow.operators.joins import broadcast_if_small
from orderflow.operators.route import first_rows, is_valid, with_arrival
from orderflow.operators.validate import type_feed
from orderflow.plans.common import typed_arrivals, typed_orders
from orderflow.session import prepare
from orderflow.sources.tables import read_audit_log, read_feed, read_feed_files, read_order_history

C = ORDER_CONTRACT
KEY = C.key
VALUES = [c for c in C.columns if c != KEY]


def lost_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Orders whose last valid row differs from the first one, which is stored:
    both lines, the columns that changed, and the profit not reported.

    First and last row come from one aggregation, combined before the shuffle,
    so an order that was delivered very often needs no sorting."""
    row = F.when(is_valid(), F.struct(ARRIVAL, *VALUES))
    ends = typed_arrivals(spark, base).groupBy(KEY).agg(F.min(row).alias("a"), F.max(row).alias("b")).where("a is not null")
    differs = lambda c: ~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    changed = F.filter(F.array(*[F.when(differs(c), F.lit(c)) for c in VALUES]), lambda c: c.isNotNull())
    return ends.withColumn("changed", changed).where(F.size("changed") > 0).select(
        KEY,
        F.col(f"a.{ARRIVAL}.file").alias("accepted_file_id"), F.col(f"a.{ARRIVAL}.line").alias("accepted_line_no"),
        F.col(f"b.{ARRIVAL}.file").alias("latest_file_id"), F.col(f"b.{ARRIVAL}.line").alias("latest_line_no"),
        "changed", (F.col("b.Profit") - F.col("a.Profit")).alias("profit_change"),
    )


def profit_restatements(spark: SparkSession, base: str) -> DataFrame:
    """For each file and order month that it added accepted orders to: the
    month's profit before and after the file arrived."""
    won = first_rows(typed_arrivals(spark, base), [KEY, FILE_ID, "received_at", "OrderDate", "Profit"])
    added = won.groupBy(FILE_ID, "received_at", F.trunc("OrderDate", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("Profit").alias("added")
    ).withColumn("day", F.coalesce(F.to_date("received_at"), F.lit("9999-12-31").cast("date")))
    # Files of earlier days count through one total a day, so that a month of
    # very many files is not added up in one task.
    days = added.groupBy("month", "day").agg(F.sum("added").alias("total"))
    ahead = Window.partitionBy("month").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = days.select("month", "day", F.coalesce(F.sum("total").over(ahead), F.lit(0)).alias("opening"))
    same_day = Window.partitionBy("month", "day").orderBy(F.col("received_at").asc_nulls_last(), FILE_ID).rowsBetween(Window.unboundedPreceding, -1)
    money = lambda c: c.cast("decimal(28,8)")
    # Sums of wider decimals would lose digits.
    before = money(F.col("opening")) + money(F.coalesce("earlier", F.lit(0)))
    return added.withColumn("earlier", F.sum("added").over(same_day)).join(opening, ["month", "day"]).select(
        FILE_ID, "month", "received_at", "orders",
        money(before).alias("before"), money(F.col("added")).alias("added"), money(before + F.col("added")).alias("after"),
    )


def _typed_by_both(feed: DataFrame, former: Contract, current: Contract) -> DataFrame:
    """The feed typed by ``current``, with ``former_valid`` (whether ``former``
    accepts the row) and ``has_blank`` (whether some text is blank)."""
    raw = {c: f"_raw_{c}" for c in current.columns}
    doubled = feed.select("*", *[F.col(c).alias(name) for c, name in raw.items()])
    blank = F.lit(False)
    for c in current.text_columns:
        blank = blank | F.coalesce(F.trim(raw[c]) == "", F.lit(False))
    again = type_feed(doubled, former).select(ARRIVAL, is_valid().alias("former_valid"), blank.alias("has_blank"), *[F.col(n).alias(c) for c, n in raw.items()])
    return type_feed(again, current)


def compare_loader_rules(spark: SparkSession, base: str, former: Contract = FORMER_RULES, current: Contract = C) -> DataFrame:
    """Orders that a load by the ``former`` rules would store otherwise than
    one by the ``current`` rules: not at all, from another line, or with blank
    text for missing text.  One scan types every row by both."""
    prepare(spark)
    feed = with_arrival(read_feed(spark, base, current, with_identity=True), read_feed_files(spark, base))
    stored = _typed_by_both(feed, former, current).groupBy(KEY).agg(
        F.min(F.when(F.col("former_valid"), F.struct(ARRIVAL, "has_blank"))).alias("old"), F.min(F.when(is_valid(), F.col(ARRIVAL))).alias("new")
    )
    line = lambda row: F.struct(row["file"], row["line"])
    change = (
        F.when(F.col("new").isNull(), "lost").when(F.col("old").isNull(), "gained")
        .when(line(F.col(f"old.{ARRIVAL}")) != line(F.col("new")), "other_line").when(F.col("old.has_blank"), "blank_text")
    )
    return stored.where("old is not null or new is not null").select(
        KEY,
        F.col(f"old.{ARRIVAL}.file").alias("old_file_id"), F.col(f"old.{ARRIVAL}.line").alias("old_line_no"),
        F.col("new.file").alias("new_file_id"), F.col("new.line").alias("new_line_no"), change.alias("change"),
    ).where("change is not null")


def _key_of(text: str) -> Column:
    return F.expr(to_key(blank_to_null(text)))


def refused_orders_followup(spark: SparkSession, base: str) -> DataFrame:
    """What became of the orders that earlier runs logged as errors: stored by
    now, supplied by the feed, or still missing, and why the feed's own rows
    of that order fail."""
    lines = parse_messages(read_audit_log(spark, base)).where("kind = 'ERROR'").select("run_id", _key_of("order_key").alias(KEY))
    logged = lines.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("errors"), F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run")
    )
    # Few orders were ever refused: the feed and the stored table are reduced to these before anything is grouped.
    wanted = broadcast_if_small(logged.select(KEY), 1_000_000)
    delivered = typed_orders(spark, base).select(KEY, REASON).join(wanted, KEY, "left_semi").groupBy(KEY).agg(
        F.bool_or(is_valid()).alias("supplied"), F.sort_array(F.collect_set(REASON)).alias("reasons")
    )
    stored = read_order_history(spark, base).select(F.col("orderid").cast("int").alias(KEY), F.lit(True).alias("stored")).join(wanted, KEY, "left_semi")
    state = F.when(F.col("stored"), "stored").when(F.col("supplied"), "supplied").otherwise("missing")
    return logged.join(delivered, KEY, "left").join(stored, KEY, "left").select(
        KEY, "errors", "first_run", "last_run", state.alias("state"), F.coalesce("reasons", F.array().cast("array<string>")).alias("reasons")
    )


# Expected-result SQL (DuckDB dialect); 'typed' and 'routed' are those of plans.common.
LOST_CORRECTIONS_SQL = """
SELECT * FROM (
  SELECT a.OrderID, a.file_id AS accepted_file_id, a.line_no AS accepted_line_no,
    b.file_id AS latest_file_id, b.line_no AS latest_line_no,
    list_filter([""" + ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in VALUES) + """], lambda c: c IS NOT NULL) AS changed,
    CAST(b.Profit - a.Profit AS DECIMAL(19,8)) AS profit_change
  FROM (SELECT * FROM routed WHERE status = 'inserted') a
  JOIN (SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY received_at DESC NULLS FIRST, file_id DESC, line_no DESC) AS back
        FROM routed WHERE reason IS NULL) b ON a.OrderID = b.OrderID AND b.back = 1)
WHERE len(changed) > 0"""
PROFIT_RESTATEMENTS_SQL = """
SELECT file_id, month, received_at, orders, CAST(after - added AS DECIMAL(28,8)) AS before, added, CAST(after AS DECIMAL(28,8)) AS after
FROM (SELECT *, sum(added) OVER (PARTITION BY month ORDER BY received_at NULLS LAST, file_id) AS after FROM (
  SELECT file_id, CAST(date_trunc('month', OrderDate) AS DATE) AS month, received_at, count(*) AS orders, CAST(sum(Profit) AS DECIMAL(28,8)) AS added
  FROM routed WHERE status = 'inserted' GROUP BY ALL))"""
