"""Profit reports over the feed.

Reports over accepted orders read the winning row of each key straight from
the winner aggregation (``first_rows``), which carries only the columns the
report needs: one scan, one map-side-combined shuffle, no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.contract import ORDER_CONTRACT
from orderflow.operators import reports as R
from orderflow.operators.route import first_rows, is_valid
from orderflow.plans.common import typed_arrivals, typed_orders

C = ORDER_CONTRACT
KEY = C.key


def accepted_orders(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    """Inserted rows (first valid row per key) restricted to ``columns``."""
    return first_rows(typed_arrivals(spark, base), list(dict.fromkeys([KEY, *columns])))


def profit_by_region_accepted(spark: SparkSession, base: str) -> DataFrame:
    """Total profit per region over accepted orders, highest first."""
    totals = R.profit_by(accepted_orders(spark, base, ["Region", "Profit"]), "Region")
    return R.rank_totals(totals, "Region").select("rank", "Region", R.TOTAL)


def profit_by_dimension(spark: SparkSession, base: str, dim: str = "Manufacturer") -> DataFrame:
    """Total profit per value of any contract column over accepted orders."""
    if dim not in C.columns:
        raise ValueError(f"unknown column {dim!r}")
    return R.profit_by(accepted_orders(spark, base, [dim, "Profit"]), dim)


def profit_ranked(spark: SparkSession, base: str, dim: str = "Channel") -> DataFrame:
    """Profit totals of one dimension, ranked highest first."""
    return R.rank_totals(profit_by_dimension(spark, base, dim), dim).select("rank", dim, R.TOTAL)


def profit_all_dimensions(spark: SparkSession, base: str, dims: list[str] | None = None) -> DataFrame:
    """Profit per value of each requested menu dimension, in one answer."""
    wanted = R.canonical_dims(dims if dims is not None else list(C.report_dimensions), C.report_dimensions)
    return R.profit_by_dimensions(accepted_orders(spark, base, [*wanted, "Profit"]), wanted)


def profit_by_dimension_over_input(spark: SparkSession, base: str, dim: str = "Country") -> DataFrame:
    """Profit per value of a menu dimension over every cleaned input row,
    duplicates and errors included, ranked highest first."""
    (d,) = R.canonical_dims(dim, C.report_dimensions)
    totals = typed_orders(spark, base).groupBy(d).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("Profit").alias(R.TOTAL)
    )
    return R.rank_totals(totals, d).select("rank", d, "rows", R.TOTAL)


def profit_geo_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Profit and order counts rolled up along region, country and city."""
    return R.profit_rollup(accepted_orders(spark, base, ["Region", "Country", "City", "Profit"]), ["Region", "Country", "City"])


def profit_quantiles_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of order profit per region."""
    return R.quantiles_by(accepted_orders(spark, base, ["Region", "Profit"]), "Region", "Profit", [0.5, 0.9], ["p50", "p90"])


def approx_distinct_orders_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Valid rows per region and an estimate of their distinct order keys."""
    typed = typed_arrivals(spark, base)
    return (
        typed.groupBy("Region")
        .agg(
            F.count_if(is_valid()).alias("rows"),
            F.approx_count_distinct(F.when(is_valid(), F.col(KEY)), 0.02).cast("double").alias("distinct_orders"),
        )
        .where(F.col("rows") > 0)
    )


# Expected-result SQL (DuckDB dialect) stating what each report returns.
PROFIT_BY_REGION_ACCEPTED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY TotalProfit DESC NULLS LAST, Region ASC NULLS LAST) AS INTEGER) AS rank,
  Region, TotalProfit
FROM (SELECT Region, CAST(sum(Profit) AS DECIMAL(28,8)) AS TotalProfit
      FROM routed WHERE status = 'inserted' GROUP BY Region)"""
PROFIT_BY_MANUFACTURER_SQL = """
SELECT Manufacturer, CAST(sum(Profit) AS DECIMAL(28,8)) AS TotalProfit
FROM routed WHERE status = 'inserted' GROUP BY Manufacturer"""
PROFIT_RANKED_BY_CHANNEL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY TotalProfit DESC NULLS LAST, Channel ASC NULLS LAST) AS INTEGER) AS rank,
  Channel, TotalProfit
FROM (SELECT Channel, CAST(sum(Profit) AS DECIMAL(28,8)) AS TotalProfit
      FROM routed WHERE status = 'inserted' GROUP BY Channel)"""
PROFIT_ALL_DIMENSIONS_SQL = """
SELECT 'Channel' AS dimension, Channel AS value, CAST(sum(Profit) AS DECIMAL(28,8)) AS TotalProfit
  FROM routed WHERE status = 'inserted' GROUP BY Channel
UNION ALL
SELECT 'Manufacturer', Manufacturer, CAST(sum(Profit) AS DECIMAL(28,8))
  FROM routed WHERE status = 'inserted' GROUP BY Manufacturer
UNION ALL
SELECT 'Region', Region, CAST(sum(Profit) AS DECIMAL(28,8))
  FROM routed WHERE status = 'inserted' GROUP BY Region
UNION ALL
SELECT 'City', City, CAST(sum(Profit) AS DECIMAL(28,8))
  FROM routed WHERE status = 'inserted' GROUP BY City
UNION ALL
SELECT 'Country', Country, CAST(sum(Profit) AS DECIMAL(28,8))
  FROM routed WHERE status = 'inserted' GROUP BY Country"""
PROFIT_BY_COUNTRY_OVER_INPUT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY TotalProfit DESC NULLS LAST, Country ASC NULLS LAST) AS INTEGER) AS rank,
  Country, rows, TotalProfit
FROM (SELECT Country, CAST(count(*) AS BIGINT) AS rows, CAST(sum(Profit) AS DECIMAL(28,8)) AS TotalProfit
      FROM typed GROUP BY Country)"""
PROFIT_GEO_ROLLUP_SQL = """
SELECT CAST(grouping(Region) + grouping(Country) + grouping(City) AS INTEGER) AS level,
  Region, Country, City, CAST(count(*) AS BIGINT) AS orders,
  CAST(sum(Profit) AS DECIMAL(28,8)) AS TotalProfit
FROM routed WHERE status = 'inserted'
GROUP BY ROLLUP (Region, Country, City)"""


def profit_trend_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Accepted orders and total profit per order month and region, to follow
    the feed over time once late files have been applied."""
    accepted = accepted_orders(spark, base, ["OrderDate", "Region", "Profit"])
    return accepted.groupBy(F.trunc("OrderDate", "month").alias("month"), "Region").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("Profit").alias(R.TOTAL)
    )


PROFIT_TREND_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', OrderDate) AS DATE) AS month, Region, CAST(count(*) AS BIGINT) AS orders,
  CAST(sum(Profit) AS DECIMAL(28,8)) AS TotalProfit
FROM routed WHERE status = 'inserted' GROUP BY 1, 2"""
