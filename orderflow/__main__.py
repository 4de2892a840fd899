"""Run one job or report from the command line.

    spark-submit --py-files orderflow.zip -m orderflow load_orders_tolerant /data/feeds/current
    python -m orderflow profit_by_region_accepted /data/feeds/current --out /data/reports/region

Without ``--out`` the first rows are printed; with it the result is written
as Parquet (replacing that folder).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from orderflow.plans import audit, feed_checks, loads, raw_files, reports, routing

MODULES = (feed_checks, routing, reports, raw_files, audit, loads)


def find(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job or report: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="orderflow", description=__doc__.splitlines()[0])
    parser.add_argument("name", help="job or report, e.g. load_orders_tolerant or profit_ranked")
    parser.add_argument("base", help="folder holding the input tables (order_feed.parquet, feed_files.parquet, ...)")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--rows", type=int, default=50, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"orderflow-{args.name}").getOrCreate()
    result = find(args.name)(spark, args.base)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
