"""Hot keys: one zone and one group of copies each hold a large share of the trips.

Rows are made up for the test. Results must be exact; plans must combine map-side or split
the hot key instead of sending it whole to one task.
"""

import contextlib
import datetime as dt
import io
from collections import Counter

import pytest
from pyspark.sql import functions as F

from taxilake.operators.joins import size_checked_join
from taxilake.plans import gold, silver

GREEN = (
    "VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "PULocationID int, DOLocationID int, passenger_count double, trip_distance double, "
    "fare_amount double, tip_amount double, total_amount double, payment_type double"
)


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def skewed(spark):
    start = dt.datetime(2024, 1, 5, 7, 0)
    hot_copy = (2, start, start + dt.timedelta(minutes=9), 132, 7, 1.0, 2.5, 12.0, 2.0, 15.0, 1.0)
    rows = [hot_copy] * 4000
    for i in range(4000):
        t = start + dt.timedelta(minutes=i)
        rows.append((1, t, t + dt.timedelta(minutes=15), 132, 1 + i % 50, 1.0, 1.0 + i % 7, 10.0 + i % 9, 1.0, 13.0 + i % 9, 1.0))
    for i in range(4000):
        t = start + dt.timedelta(minutes=3 * i)
        rows.append((2, t, t + dt.timedelta(minutes=20), 1 + i % 200, 1 + i % 60, 2.0, 3.0, 20.0, 0.0, 22.0 + i % 5, 2.0))
    raw = spark.createDataFrame(rows, GREEN).repartition(8)
    return rows, silver.conform_green(raw)


def test_hot_zone_revenue_is_exact(skewed):
    rows, trips = skewed
    want = Counter(r[3] for r in rows)
    got = {r["pickup_location_id"]: r["trips"] for r in gold.daily_zone_revenue(trips).groupBy("pickup_location_id").agg(F.sum("trips").alias("trips")).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("how", ["left", "inner", "left_anti", "left_semi"])
def test_salted_join_equals_the_broadcast_join(spark, skewed, how):
    _, trips = skewed
    dim = spark.createDataFrame([(z, f"zone {z}") for z in range(1, 120)] * 2, "pickup_location_id int, name string")
    broadcast = size_checked_join(trips, dim, "pickup_location_id", how, dim_rows=0)
    salted = size_checked_join(trips, dim, "pickup_location_id", how, max_broadcast_rows=0)
    assert "BroadcastHashJoin" in plan_of(broadcast)
    assert "_salt" in plan_of(salted)
    assert salted.columns == broadcast.columns
    assert broadcast.exceptAll(salted).count() == 0 and salted.exceptAll(broadcast).count() == 0
