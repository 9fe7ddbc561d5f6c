"""Vendor silences as trips stream in: late trips, repeated ones, and a crash."""

import datetime

from taxilake.streaming import trips

COLUMNS = (
    "VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int, "
    "passenger_count double, trip_distance double, fare_amount double, tip_amount double, total_amount double, payment_type double"
)


def test_late_trips_split_and_end_silences(spark, scratch_dir):
    at = lambda hour, minute=0: datetime.datetime(2024, 1, 31, hour, minute)
    schema = spark.createDataFrame([], COLUMNS).schema

    def arrive(*times):
        rows = [(vendor, t, t, 1, 1, 1.0, 1.0, 1.0, 0.0, 1.0, 1.0) for vendor, t in times]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/green")
        found = trips.vendor_silences(spark, {"green": (f"{scratch_dir}/green", schema)}, "2024-01", f"{scratch_dir}/out", f"{scratch_dir}/log")
        return sorted((r.vendor_id, r.silent_from.hour, r.silent_until.hour, r.silent_minutes) for r in found.collect())

    # Exactly an hour is no silence, and one vendor's trips do not end another's silence.
    assert arrive((1, at(0)), (1, at(1)), (1, at(9)), (2, at(4)), (None, at(5))) == [("1", 1, 9, 480.0)]
    assert arrive((1, at(5)), (1, at(5))) == [("1", 1, 5, 240.0), ("1", 5, 9, 240.0)]
    assert arrive((1, at(2)), (1, at(3)), (1, at(4))) == [("1", 5, 9, 240.0)]
    # Trips of other months do not count.
    assert arrive((1, datetime.datetime(2024, 2, 1, 5)), (2, at(23, 59))) == [("1", 5, 9, 240.0), ("2", 4, 23, 1199.0)]
