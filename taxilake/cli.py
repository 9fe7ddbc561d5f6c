"""Command-line entry point for the refresh jobs, for use with ``spark-submit``.

    spark-submit taxilake/cli.py refresh --landing s3a://bucket/landing --month 2024-01
    spark-submit taxilake/cli.py rebuild-silver --landing s3a://bucket/landing
    spark-submit taxilake/cli.py append-month --landing s3a://bucket/landing --month 2024-02
    spark-submit taxilake/cli.py publish-gold --landing s3a://bucket/landing

The session comes from the cluster's configuration; nothing here changes its settings.
Each command prints the summary rows of what it wrote.
"""

from __future__ import annotations

import argparse
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="taxilake", description="Bronze and silver refresh jobs for taxi trips.")
    parser.add_argument("command", choices=["refresh", "rebuild-silver", "append-month", "publish-gold"])
    parser.add_argument("--landing", required=True, help="folder holding the landing files")
    parser.add_argument("--month", help="landing month YYYY-MM (refresh, append-month)")
    parser.add_argument("--catalog", default="spark_catalog")
    parser.add_argument("--bronze", default="bronze")
    parser.add_argument("--silver", default="silver")
    parser.add_argument("--gold", default="gold")
    parser.add_argument("--location", default=None, help="optional root folder for the schemas' storage")
    args = parser.parse_args(argv)
    if args.command in ("refresh", "append-month") and not args.month:
        parser.error(f"{args.command} needs --month")
    return args


def main(argv: list[str] | None = None) -> None:
    from pyspark.sql import SparkSession

    from taxilake.plans import loads, pipeline
    from taxilake.sources.catalog import Layout

    args = parse_args(argv)
    layout = Layout(args.landing, args.catalog, args.bronze, args.silver, args.gold, args.location)
    spark = SparkSession.builder.appName(f"taxilake-{args.command}").getOrCreate()
    if args.command == "refresh":
        result = pipeline.refresh_tables(spark, layout, args.month)
    elif args.command == "rebuild-silver":
        result = pipeline.rebuild_silver(spark, layout)
    elif args.command == "append-month":
        result = loads.append_trip_month(spark, layout, args.month).groupBy("source_month").count()
    else:
        loads.publish_daily_trip_summary(spark, layout)
        loads.publish_daily_zone_revenue(spark, layout)
        result = pipeline.summarize(spark, layout, "gold", ("daily_trip_summary", "daily_zone_revenue"))
    result.show(truncate=False)


if __name__ == "__main__":
    main()
