"""Gold report boundaries on small trips built here (made up for the test)."""

import datetime as dt

from taxilake.plans import gold

TRIPS = (
    "service_type string, vendor_id string, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, "
    "pickup_location_id int, dropoff_location_id int, passenger_count int, trip_distance double, "
    "fare_amount double, tip_amount double, total_amount double, payment_type string, trip_date date"
)


def trip(day, minutes=10.0, service="green", total=10.0):
    start = dt.datetime(2024, 1, day, 12, 0)
    end = start + dt.timedelta(minutes=minutes)
    return (service, "1", start, end, 1, 2, 1, 2.0, 5.0, 1.0, total, "1", start.date())


def test_duration_buckets_include_the_lower_bound(spark):
    rows = [trip(2, m) for m in (-0.5, 0.0, 4.999, 5.0, 180.0)]
    got = {
        (r["service_type"], r["bucket"]): r["trips"]
        for r in gold.trip_duration_histogram(spark.createDataFrame(rows, TRIPS)).collect()
    }
    assert len(got) == 16
    assert got[("green", "negative")] == 1
    assert got[("green", "0-5")] == 2
    assert got[("green", "5-10")] == 1
    assert got[("green", "180+")] == 1
    assert got[("yellow", "0-5")] == 0


def test_rolling_window_counts_calendar_days_not_rows(spark):
    rows = [trip(1), trip(2), trip(9), trip(9), trip(15)]
    got = {r["trip_date"].day: r["trips_7d"] for r in gold.rolling_7day_trips(spark.createDataFrame(rows, TRIPS)).collect()}
    assert got == {1: 1, 2: 2, 9: 2, 15: 3}


def test_pivot_revenue_is_null_only_without_trips(spark):
    rows = [trip(3, total=12.0), trip(4, service="yellow", total=7.0), trip(4, total=None)]
    got = {r["trip_date"].day: tuple(r)[1:] for r in gold.service_daily_pivot(spark.createDataFrame(rows, TRIPS)).collect()}
    assert got[3] == (1, 0, 12.0, None)
    assert got[4] == (1, 1, None, 7.0)
