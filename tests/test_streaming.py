"""Streaming jobs across restarts, on small trips built here (made up for the test)."""

import datetime as dt

import pytest

from taxilake.streaming import trips

GREEN = (
    "VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "PULocationID int, DOLocationID int, passenger_count double, trip_distance double, "
    "fare_amount double, tip_amount double, total_amount double, payment_type double"
)


def trip(day, hour, total, vendor=2):
    start = dt.datetime(2024, 1, day, hour, 10)
    return (vendor, start, start + dt.timedelta(minutes=12), 10, 20, 1.0, 2.0, total - 1.0, 1.0, total, 1.0)


@pytest.fixture
def feed(spark, scratch_dir):
    schema = spark.createDataFrame([], GREEN).schema
    bronze = f"{scratch_dir}/bronze/green"

    def arrive(rows):
        spark.createDataFrame(rows, GREEN).write.mode("append").parquet(bronze)

    return arrive, {"green": (bronze, schema)}, scratch_dir


def test_copies_arriving_after_a_restart_are_dropped(spark, feed):
    arrive, sources, root = feed
    a, b = trip(3, 8, 20.0), trip(3, 9, 30.0)
    arrive([a, a])
    trips.dedupe_trips(spark, sources, f"{root}/out", f"{root}/ck")
    arrive([a, b, b])
    out = trips.dedupe_trips(spark, sources, f"{root}/out", f"{root}/ck")
    assert sorted((r["pickup_ts"], r["total_amount"]) for r in out.collect()) == [(a[1], 20.0), (b[1], 30.0)]


def test_late_rows_update_old_days_once(spark, feed):
    arrive, sources, root = feed
    arrive([trip(3, 8, 20.0), trip(5, 9, 10.0)])
    trips.daily_revenue_upsert(spark, sources, f"{root}/out", f"{root}/ck")
    arrive([trip(3, 23, 5.0)])
    out = trips.daily_revenue_upsert(spark, sources, f"{root}/out", f"{root}/ck")
    got = {r["trip_date"]: (r["trips"], r["total_sum"]) for r in out.collect()}
    assert got == {dt.date(2024, 1, 3): (2, 25.0), dt.date(2024, 1, 5): (1, 10.0)}
    # Running again with nothing new changes nothing.
    again = trips.daily_revenue_upsert(spark, sources, f"{root}/out", f"{root}/ck")
    assert {r["trip_date"]: (r["trips"], r["total_sum"]) for r in again.collect()} == got


def test_hourly_windows_count_late_rows(spark, feed):
    arrive, sources, root = feed
    arrive([trip(4, 8, 20.0), trip(4, 9, 10.0)])
    trips.hourly_pickups(spark, sources, f"{root}/out", f"{root}/ck")
    arrive([trip(2, 8, 7.0), trip(4, 8, 1.0)])
    out = trips.hourly_pickups(spark, sources, f"{root}/out", f"{root}/ck")
    got = {r["window_start"]: (r["trips"], r["revenue"]) for r in out.collect()}
    assert got == {
        dt.datetime(2024, 1, 4, 8): (2, 21.0),
        dt.datetime(2024, 1, 4, 9): (1, 10.0),
        dt.datetime(2024, 1, 2, 8): (1, 7.0),
    }


def test_late_audit_uses_the_previous_batches_watermark(spark, feed):
    arrive, sources, root = feed
    arrive([trip(10, 12, 20.0)])
    trips.late_trip_audit(spark, sources, f"{root}/out", f"{root}/ck")
    arrive([trip(10, 11, 5.0), trip(9, 8, 6.0)])
    late = trips.late_trip_audit(spark, sources, f"{root}/out", f"{root}/ck").collect()
    # Watermark: latest earlier pickup (10th, 12:10) minus one hour = 10th, 11:10.
    assert [(r["pickup_ts"], r["watermark"]) for r in late] == [
        (dt.datetime(2024, 1, 9, 8, 10), dt.datetime(2024, 1, 10, 11, 10))
    ]


def test_a_file_with_an_old_modification_time_is_still_ingested(spark, scratch_dir):
    import os

    schema = spark.createDataFrame([], GREEN).schema
    landing = f"{scratch_dir}/landing"
    spark.createDataFrame([trip(3, 8, 20.0)], GREEN).write.parquet(f"{landing}/green_tripdata_2024-01-a.parquet")
    trips.ingest_feed(spark, landing, "green", schema, f"{scratch_dir}/bronze", f"{scratch_dir}/ck")
    late = f"{landing}/green_tripdata_2023-06-b.parquet"
    spark.createDataFrame([trip(4, 9, 30.0)], GREEN).write.parquet(late)
    # Give the late file a modification time a year in the past.
    old = dt.datetime(2023, 1, 1).timestamp()
    for dirpath, _, names in os.walk(late):
        for name in names:
            os.utime(os.path.join(dirpath, name), (old, old))
    trips.ingest_feed(spark, landing, "green", schema, f"{scratch_dir}/bronze", f"{scratch_dir}/ck")
    assert spark.read.parquet(f"{scratch_dir}/bronze").count() == 2


def test_dropped_rows_go_to_the_optional_quarantine(spark, feed):
    arrive, sources, root = feed
    good = trip(3, 8, 20.0)
    no_pickup = (2, None, dt.datetime(2024, 1, 3, 9), 10, 20, 1.0, 2.0, 9.0, 1.0, 10.0, 1.0)
    negative = (2, dt.datetime(2024, 1, 3, 9), dt.datetime(2024, 1, 3, 9, 9), 10, 20, 1.0, -3.0, 9.0, 1.0, 10.0, 1.0)
    arrive([good, no_pickup])
    trips.conform_trips(spark, sources, f"{root}/out", f"{root}/ck", quarantine=(f"{root}/q", f"{root}/qck"))
    arrive([negative])
    kept = trips.conform_trips(spark, sources, f"{root}/out", f"{root}/ck", quarantine=(f"{root}/q", f"{root}/qck"))
    dropped = spark.read.parquet(f"{root}/q").collect()
    assert kept.count() == 1
    assert sorted(tuple(r["reasons"]) for r in dropped) == [("distance_negative",), ("pickup_null",)]


def test_a_crash_after_writing_a_batch_does_not_double_count(spark, feed, monkeypatch):
    arrive, sources, root = feed
    real = trips._replace_partitions
    crashed = []

    def crash_once_after_writing(target, keys):
        write = real(target, keys)

        def wrapped(batch, batch_id):
            write(batch, batch_id)
            if not crashed:
                crashed.append(batch_id)
                raise RuntimeError("simulated crash after the write, before the batch commits")

        return wrapped

    monkeypatch.setattr(trips, "_replace_partitions", crash_once_after_writing)
    arrive([trip(3, 8, 20.0), trip(3, 9, 5.0)])
    with pytest.raises(Exception, match="simulated crash"):
        trips.daily_revenue_upsert(spark, sources, f"{root}/out", f"{root}/ck")
    out = trips.daily_revenue_upsert(spark, sources, f"{root}/out", f"{root}/ck")
    assert crashed
    assert [(r["trips"], r["total_sum"]) for r in out.collect()] == [(2, 25.0)]


def test_dedupe_replayed_after_a_crash_keeps_each_row_once(spark, feed, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    arrive, sources, root = feed
    target = f"{root}/out"
    real_parquet = DataFrameWriter.parquet
    crashed = []

    def parquet_then_crash(self, path, *args, **kwargs):
        real_parquet(self, path, *args, **kwargs)
        if path == target and not crashed:
            crashed.append(path)
            raise RuntimeError("simulated crash after the write, before the batch commits")

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_then_crash)
    a, b = trip(3, 8, 20.0), trip(3, 9, 30.0)
    arrive([a, a, b])
    with pytest.raises(Exception, match="simulated crash"):
        trips.dedupe_trips(spark, sources, target, f"{root}/ck")
    arrive([b, a])
    out = trips.dedupe_trips(spark, sources, target, f"{root}/ck")
    assert crashed
    assert sorted(r["total_amount"] for r in out.collect()) == [20.0, 30.0]
