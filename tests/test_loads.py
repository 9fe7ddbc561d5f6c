"""Keyed merge of a zone lookup into a dimension, and trips stored for lookups by zone or time."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from taxilake.plans import loads, silver
from taxilake.plans.loads import merge_zone_dimension
from taxilake.sources.catalog import Layout, ensure_schemas, overwrite_table
from taxilake.sources.files import RawTables

LOOKUP = "LocationID string, Borough string, Zone string, service_zone string"
DIM = "location_id int, borough string, zone string, service_zone string"


def test_merge_updates_inserts_and_keeps(spark):
    # Zone rows made up for the test.
    current = spark.createDataFrame(
        [(1, "Old", "Old Zone", "Boro Zone"), (2, "Kept", "Kept Zone", "Core Zone")], DIM
    )
    lookup = spark.createDataFrame(
        [
            (" 1 ", "New", "B Zone", "Boro Zone"),
            ("1", "New", "A Zone", "Airports"),
            ("3", "Added", "C Zone", None),
            (None, "Ignored", "No Id", "N/A"),
        ],
        LOOKUP,
    )
    got = sorted(merge_zone_dimension(current, lookup).collect())
    assert [tuple(r) for r in got] == [
        (1, "New", "A Zone", "Airports"),
        (2, "Kept", "Kept Zone", "Core Zone"),
        (3, "Added", "C Zone", None),
    ]
    twice = merge_zone_dimension(merge_zone_dimension(current, lookup), lookup)
    assert sorted(twice.collect()) == got


def test_quiet_days_are_written_by_all_tasks(spark, scratch_dir):
    layout = Layout("unused", silver="quiet_silver", location=scratch_dir)
    ensure_schemas(spark, layout, ("silver",))
    # Trips made up for the test: 200 days with one trip each, then a day with 20,000, and one without a time.
    seconds = F.when(F.col("id") < 200, F.col("id") * 86400).otherwise(200 * 86400 + F.col("id") * 4)
    trips = spark.range(20_200).select(F.when(F.col("id") > 0, F.timestamp_seconds(seconds)).cast("timestamp_ntz").alias("pickup_ts"), "id")
    trips = trips.select("id", F.to_date("pickup_ts").alias("trip_date"), "pickup_ts")
    overwrite_table(spark, trips, layout.silver_table("trips_all"))
    days = {r.trip_date: r.rows for r in loads.store_trips_by_date(spark, layout, rows_per_file=5_000).collect()}
    assert len(days) == 201 and max(days.values()) == 20_000 and days[None] == 1
    stored = spark.table(layout.silver_table("trips_by_date"))
    assert stored.select(trips.columns).exceptAll(trips).isEmpty()
    files = stored.select("trip_date", F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).alias("task")).distinct().collect()
    assert max(Counter(r.task for r in files).values()) < 100
    assert max(Counter(r.trip_date for r in files).values()) > 1


def test_a_zone_or_an_hour_opens_few_files(spark, data_dir, scratch_dir):
    layout = Layout("unused", bronze="few_bronze", silver="few_silver", location=scratch_dir)
    ensure_schemas(spark, layout, ("bronze", "silver"))
    raw = RawTables(spark, os.path.join(data_dir, "sf0.1"))
    overwrite_table(spark, raw.green(), layout.bronze_table("green_tripdata"))
    overwrite_table(spark, raw.yellow(), layout.bronze_table("yellow_tripdata"))
    stored = loads.store_trips_by_zone_and_time(spark, layout).persist()
    expected = silver.zone_trips(raw.green(), raw.yellow())
    assert stored.count() == expected.count()
    assert stored.drop("data_file").exceptAll(expected).isEmpty()
    hour = F.floor(F.timestamp_diff("SECOND", F.lit("2024-01-01").cast("timestamp_ntz"), F.col("pickup_ts")) / 3600)
    for value, wanted in ((F.col("pickup_location_id"), None), (hour, range(744))):
        trips = Counter(dict(map(tuple, stored.groupBy(value).count().collect())))
        files = stored.groupBy("data_file").agg(F.min(value).alias("low"), F.max(value).alias("high"), F.count("*").alias("n")).collect()
        inside = {(r.data_file, r[1]): r[2] for r in stored.groupBy("data_file", value).count().collect()}
        for one in wanted or trips:
            opened = [f for f in files if f.low <= one <= f.high]
            others = sum(f.n - inside.get((f.data_file, one), 0) for f in opened)
            assert others <= (sum(trips.values()) - trips[one]) / 4
    stored.unpersist()
    for schema in ("few_bronze", "few_silver", "few_bronze__data", "few_silver__data"):
        spark.sql(f"DROP SCHEMA {schema} CASCADE")


@pytest.mark.parametrize(("rows_per_file", "reads"), [(2_000_000, 1), (25, 2)])
def test_trips_are_read_once_to_find_the_ranges(spark, scratch_dir, monkeypatch, rows_per_file, reads):
    tag = f"ranges_{reads}"
    layout = Layout("unused", bronze=f"{tag}_bronze", silver=f"{tag}_silver", location=scratch_dir)
    ensure_schemas(spark, layout, ("bronze", "silver"))
    # Trips made up for the test; some have no zone, every second one comes twice.
    trip = "timestamp_seconds(1704067200 + (id - id % 4) * 60)::timestamp_ntz"
    raw = spark.range(4_000).selectExpr(
        "'1' AS VendorID", f"{trip} AS lpep_pickup_datetime", f"{trip} AS lpep_dropoff_datetime", f"{trip} AS tpep_pickup_datetime",
        f"{trip} AS tpep_dropoff_datetime", "nullif((id - id % 4) % 50, 0) AS PULocationID", "7 AS DOLocationID", "1 AS passenger_count",
        "1.5D AS trip_distance", "id % 2 AS fare_amount", "1 AS tip_amount", "9 AS total_amount", "1 AS payment_type",
    )
    overwrite_table(spark, raw, layout.bronze_table("green_tripdata"))
    overwrite_table(spark, raw.limit(0), layout.bronze_table("yellow_tripdata"))
    seen = []
    for action in ("count", "first"):
        kept = getattr(type(raw), action)
        monkeypatch.setattr(type(raw), action, lambda df, kept=kept: (seen.extend([df] if df.inputFiles() else []), kept(df))[1])
    stored = loads.store_trips_by_zone_and_time(spark, layout, rows_per_file=rows_per_file)
    monkeypatch.undo()
    assert len(seen) == reads
    expected = silver.zone_trips(raw, raw.limit(0))
    assert stored.count() == 4_000
    assert stored.drop("data_file").exceptAll(expected).isEmpty()
