"""Stored tables beyond the full refresh: partitioned trips, monthly slices, keyed zones,
quarantine and gold tables.

Every write here is safe to repeat: a rerun, or a run restarted after a stop, leaves the
same table as a single run.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.operators.conform import union_by_name
from taxilake.plans import estimates, fleet, gold, quality, silver, zone_history
from taxilake.sources.catalog import Layout, ensure_schemas, overwrite_slice, overwrite_table, recover_table, scan_table
from taxilake.sources.files import scan_csv, scan_trip_month

_MONTH = re.compile(r"^\d{4}-\d{2}$")


def _table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def store_trips_by_date(
    spark: SparkSession, layout: Layout, table: str = "trips_by_date", rows_per_file: int = 1_000_000
) -> DataFrame:
    """Store silver ``trips_all`` as a table partitioned by ``trip_date`` and count rows per partition.

    A day's rows go to one task, or are cut by time of day if there are more than
    ``rows_per_file``. Days are dealt out by a hash: late pickups make thousands of days with a
    few rows each, and opening a file for each takes longer than writing the rows, so
    neighbouring days must not meet in one task. Rewriting fully replaces the table.
    """
    ensure_schemas(spark, layout, ("silver",))
    trips = scan_table(spark, layout.silver_table("trips_all"))
    name = layout.silver_table(table)
    days = trips.groupBy("trip_date").agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias("_files"))
    second = F.hour("pickup_ts") * 3600 + F.minute("pickup_ts") * 60 + F.second("pickup_ts")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = trips.join(F.broadcast(days), "trip_date", "left").repartition(tasks, "trip_date", F.floor(second * F.col("_files") / 86400))
    overwrite_table(spark, dealt.select(trips.columns), name, partition_by=("trip_date",))
    return scan_table(spark, name).groupBy("trip_date").agg(F.count(F.lit(1)).alias("rows"))


def month_slice(spark: SparkSession, layout: Layout, month: str) -> DataFrame:
    """The combined silver trips of one landing month's files."""
    green = silver.conform_green(scan_trip_month(spark, layout.landing, "green", month))
    yellow = silver.conform_yellow(scan_trip_month(spark, layout.landing, "yellow", month))
    return silver.all_trips(green, yellow)


def append_trip_month(spark: SparkSession, layout: Layout, month: str, table: str = "trips_monthly") -> DataFrame:
    """Load one landing month into a table with a slice for each ``source_month``, replacing only that slice.

    ``source_month`` is the landing month of the file, not the pickup month, so late
    pickups stay in the slice of the file that brought them. The first load creates the
    table. Other months are untouched, a reload never doubles rows, and readers see the
    month's old rows until its new ones are complete.
    """
    if not _MONTH.match(month):
        raise ValueError(f"month must be YYYY-MM, got {month!r}")
    ensure_schemas(spark, layout, ("silver",))
    name = layout.silver_table(table)
    overwrite_slice(spark, month_slice(spark, layout, month), name, "source_month", month)
    return scan_table(spark, name).select(*silver.TRIP_COLUMNS, "source_month")


def merge_zone_dimension(current: DataFrame | None, lookup: DataFrame) -> DataFrame:
    """Merge a zone lookup into a keyed dimension ``(location_id, borough, zone, service_zone)``.

    Ids from the file (trimmed, integer; NULL ids ignored; for a repeated id the row with
    the smallest Zone) replace or add rows; ids the file omits keep their current row.
    """
    incoming = silver.zone_attributes(lookup)
    if current is None:
        return incoming
    kept = current.join(incoming.select("location_id"), "location_id", "left_anti")
    return union_by_name(incoming, kept.select(*incoming.columns))


def upsert_zone_dimension(spark: SparkSession, layout: Layout, lookup_path: str, table: str = "dim_zone") -> DataFrame:
    """Merge the zone CSV at ``lookup_path`` into the keyed silver zone dimension and return it.

    The merged rows are written through a staging table, so the dimension read by the merge
    can be replaced safely; repeating a merge changes nothing.
    """
    ensure_schemas(spark, layout, ("silver",))
    name = layout.silver_table(table)
    recover_table(spark, name)
    current = scan_table(spark, name) if _table_exists(spark, name) else None
    overwrite_table(spark, merge_zone_dimension(current, scan_csv(spark, lookup_path)), name)
    return scan_table(spark, name)


def build_quarantine(spark: SparkSession, layout: Layout, table: str = "trips_quarantine") -> DataFrame:
    """Store the raw trips the silver rule drops, mapped like silver rows and tagged with reasons.

    Written beside the silver tables; the silver tables themselves are not touched.
    """
    ensure_schemas(spark, layout, ("silver",))
    feeds = [
        (scan_table(spark, layout.bronze_table("green_tripdata")), silver.GREEN),
        (scan_table(spark, layout.bronze_table("yellow_tripdata")), silver.YELLOW),
    ]
    name = layout.silver_table(table)
    overwrite_table(spark, quality.quarantine_trips(feeds), name)
    return scan_table(spark, name)


def publish_daily_trip_summary(spark: SparkSession, layout: Layout, table: str = "daily_trip_summary") -> DataFrame:
    """Gold daily totals per service, from silver ``trips_all``; the table is fully replaced."""
    ensure_schemas(spark, layout, ("gold",))
    name = layout.gold_table(table)
    overwrite_table(spark, gold.daily_trip_summary(scan_table(spark, layout.silver_table("trips_all"))), name)
    return scan_table(spark, name)


def publish_daily_zone_revenue(spark: SparkSession, layout: Layout, table: str = "daily_zone_revenue") -> DataFrame:
    """Gold trips and revenue per day, pickup zone and service, from the bronze feeds.

    Built from bronze because silver publishes yellow zone ids as NULL; the rows are the
    same valid trips. The table is fully replaced.
    """
    ensure_schemas(spark, layout, ("gold",))
    trips = silver.zone_trips(
        scan_table(spark, layout.bronze_table("green_tripdata")),
        scan_table(spark, layout.bronze_table("yellow_tripdata")),
    )
    name = layout.gold_table(table)
    overwrite_table(spark, gold.daily_zone_revenue(trips), name)
    return scan_table(spark, name)


def publish_zone_hourly_pickups(
    spark: SparkSession, layout: Layout, month: str, table: str = "zone_hourly_pickups"
) -> DataFrame:
    """Gold pickups per zone and hour of a month, from the bronze feeds; the table is fully replaced."""
    ensure_schemas(spark, layout, ("gold",))
    trips = silver.zone_trips(
        scan_table(spark, layout.bronze_table("green_tripdata")),
        scan_table(spark, layout.bronze_table("yellow_tripdata")),
    )
    name = layout.gold_table(table)
    overwrite_table(spark, fleet.zone_hourly_pickups(trips, month), name)
    return scan_table(spark, name)


def store_zone_history(
    spark: SparkSession, layout: Layout, lookups: DataFrame, table: str = "dim_taxi_zone_history"
) -> DataFrame:
    """Silver dimension with every version of each zone, from the lookups of all months; fully replaced."""
    ensure_schemas(spark, layout, ("silver",))
    name = layout.silver_table(table)
    overwrite_table(spark, zone_history.zone_dimension_history(lookups), name)
    return scan_table(spark, name)


def publish_zone_day_summaries(spark: SparkSession, layout: Layout, table: str = "zone_day_summaries") -> DataFrame:
    """Gold summaries per day and pickup zone, from the bronze feeds; the table is fully replaced."""
    ensure_schemas(spark, layout, ("gold",))
    trips = silver.zone_trips(
        scan_table(spark, layout.bronze_table("green_tripdata")),
        scan_table(spark, layout.bronze_table("yellow_tripdata")),
    )
    name = layout.gold_table(table)
    overwrite_table(spark, estimates.zone_day_summaries(trips), name)
    return scan_table(spark, name)


def weekly_zone_summaries(spark: SparkSession, layout: Layout, table: str = "zone_day_summaries") -> DataFrame:
    """Trips, dropoff zones and usual totals per pickup zone and week (from Monday), from the stored summaries."""
    week = F.date_trunc("week", F.col("trip_date").cast("timestamp_ntz")).cast("date").alias("week_start")
    return estimates.summarize_range(scan_table(spark, layout.gold_table(table)), "pickup_location_id", week)


def _count_and_edges(trips: DataFrame, values: Sequence[Column], parts: int) -> tuple[int, list[list]]:
    """The number of trips and, for each of ``values``, what cuts them into ``parts`` groups of about the same size.

    A frequent value may cut once only. The trips are read once for all of it.
    """
    shares = [i / parts for i in range(1, parts)]
    count, *found = trips.agg(F.count(F.lit(1)), *(F.percentile_approx(value, shares, 10 * parts) for value in values)).first()
    return count, [sorted(set(edges or [])) for edges in found]


def store_trips_by_zone_and_time(
    spark: SparkSession, layout: Layout, table: str = "trips_by_zone_and_time", rows_per_file: int = 2_000_000, least_parts: int = 12
) -> DataFrame:
    """Store zone trips so that readers of one pickup zone, or of one hour, open few files.

    Trips are cut into ranges of zones and ranges of time, of about equal size each, and every pair of
    ranges becomes one file. Parquet keeps the smallest and largest value of each file, by which
    readers skip the others: of n x n files, a zone or an hour needs about n. The table is fully
    replaced. Returns it with ``data_file``, the name of each row's file.
    """
    ensure_schemas(spark, layout, ("silver",))
    trips = silver.zone_trips(
        scan_table(spark, layout.bronze_table("green_tripdata")),
        scan_table(spark, layout.bronze_table("yellow_tripdata")),
    )
    seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("pickup_ts"))
    zone = F.coalesce("pickup_location_id", F.lit(-1))
    count, edges = _count_and_edges(trips, (zone, seconds), least_parts)
    parts = max(least_parts, math.ceil((count / rows_per_file) ** 0.5))
    if parts > least_parts:
        _, edges = _count_and_edges(trips, (zone, seconds), parts)
    # The number of edges at or below a value is the number of its range.
    place = lambda value, edges: F.size(F.filter(F.array(*map(F.lit, edges)).cast("array<long>"), lambda edge: edge <= value))
    file = place(zone, edges[0]) * parts + place(seconds, edges[1])
    name = layout.silver_table(table)
    overwrite_table(spark, trips.repartitionById(parts * parts, file).sortWithinPartitions("pickup_location_id", "pickup_ts"), name)
    return scan_table(spark, name).withColumn("data_file", F.substring_index(F.input_file_name(), "/", -1))
