"""Comparing deliveries, and daily totals through late, repeated, corrected and stopped deliveries."""

import datetime

import pytest
from pyspark.sql import functions as F

from taxilake.plans import deliveries
from taxilake.sources.catalog import Layout
from tests.test_recovery import stop_at_each_statement

TRIPS = "service_type string, trip_date date, total_amount double"


@pytest.fixture
def layout(spark, scratch_dir):
    yield Layout("unused", gold="delivery_gold", location=scratch_dir)
    for schema in ("delivery_gold", "delivery_gold__data"):
        spark.sql(f"DROP SCHEMA IF EXISTS {schema} CASCADE")


def trips(spark, *rows):
    return spark.createDataFrame([("green", day, amount) for day, amount in rows], "service_type string, day string, total_amount double").select(
        "service_type", F.to_date("day").alias("trip_date"), "total_amount"
    )


def rows(totals):
    return {str(r.trip_date): (r.trips, r.revenue, r.last_changed) for r in totals.collect()}


def test_only_changed_days_change(spark, layout):
    january = trips(spark, ("2024-01-01", 5.0), ("2024-01-01", 5.0), ("2024-01-02", 7.0), ("2024-01-03", 1.0))
    apply = lambda name, files: rows(deliveries.apply_delivery(spark, layout, name, files))
    first = apply("a", {"jan": january})
    assert first == {"2024-01-01": (2, 10.0, "a"), "2024-01-02": (1, 7.0, "a"), "2024-01-03": (1, 1.0, "a")}
    assert apply("again", {"jan": january.orderBy("total_amount")}) == first
    late = apply("b", {"feb": trips(spark, ("2024-01-02", 3.0), ("2024-02-01", 2.0))})
    assert late == first | {"2024-01-02": (2, 10.0, "b"), "2024-02-01": (1, 2.0, "b")}
    # The same sum from other amounts is a change; a day without trips goes, and can come back.
    corrected = trips(spark, ("2024-01-01", 4.0), ("2024-01-01", 6.0), ("2024-01-02", 7.0))
    after = apply("c", {"jan": corrected})
    assert after == {"2024-01-01": (2, 10.0, "c"), "2024-01-02": (2, 10.0, "b"), "2024-02-01": (1, 2.0, "b")}
    assert apply("d", {"jan": corrected}) == after
    assert apply("e", {"jan": january})["2024-01-03"] == (1, 1.0, "e")


def test_a_stopped_delivery_counts_once(spark, layout, monkeypatch):
    deliveries.apply_delivery(spark, layout, "a", {"jan": trips(spark, ("2024-01-01", 5.0))})
    files = {"feb": trips(spark, ("2024-01-01", 1.0), ("2024-02-01", 2.0))}
    for _ in stop_at_each_statement(spark, monkeypatch, lambda: deliveries.apply_delivery(spark, layout, "b", files)):
        pass
    found = rows(deliveries.apply_delivery(spark, layout, "b", files))
    assert found == {"2024-01-01": (2, 6.0, "b"), "2024-02-01": (1, 2.0, "b")}


def test_file_changes_count_copies_and_know_null_and_negative_zero(spark):
    schema = "at timestamp_ntz, x double, s string"
    day = lambda d: datetime.datetime(2024, 1, d)
    first = spark.createDataFrame([(day(1), 0.0, None), (day(1), 1.0, "a"), (day(2), 1.0, "b"), (None, None, "c"), (None, None, "c")], schema)
    second = spark.createDataFrame([(day(1), 1.0, "a"), (day(1), -0.0, None), (day(2), 2.0, "b"), (None, None, "c")], schema)
    found = {(r.x, r.s): (r.first_copies, r.reissued_copies) for r in deliveries.file_changes(first, second, "at").collect()}
    assert found == {(1.0, "b"): (1, 0), (2.0, "b"): (0, 1), (None, "c"): (2, 1)}
    assert deliveries.file_changes(first, first, "at").count() == 0
