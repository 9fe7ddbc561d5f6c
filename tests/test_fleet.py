"""Trips under way: the count per hour on odd rows, and how often the trips are shuffled for it."""

import contextlib
import datetime as dt
import io
import re

import pytest

from taxilake.plans import fleet

TRIPS = "service_type string, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, total_amount double, trip_date date"


@pytest.fixture(scope="module")
def trips(spark):
    at = lambda day, hour, minute=0, second=0: dt.datetime(2024, 1, 1) + dt.timedelta(day - 1, second, hours=hour, minutes=minute)
    # Trips made up for the test.
    rows = [
        ("green", at(-3, 0), at(1, 0), 1.0),  # ends as the month begins
        ("green", at(-3, 0), at(1, 0, 30), 1.0),  # began before the month
        ("green", at(1, 0, 15), at(1, 1), 2.0),  # ends at a full hour
        ("green", at(1, 0, 15), at(1, 1), 2.0),  # the same trip again
        ("green", at(1, 0, 15), at(1, 1), 3.0),  # another one at the same time
        ("green", at(1, 1), at(1, 3, 30), 2.0),  # lasts for several hours
        ("green", at(1, 5), at(1, 5), 2.0),
        ("green", at(1, 5, 10), at(1, 5), 2.0),
        ("yellow", at(31, 23, 59, 59), at(35, 0), 2.0),  # ends after the month
        ("yellow", at(32, 0), at(32, 1), 2.0),
        ("yellow", None, at(1, 1), 2.0),
        ("yellow", at(1, 1), None, 2.0),
        (None, at(1, 0), at(1, 1), 2.0),
        ("other", at(1, 0), at(1, 1), 2.0),
    ]
    return spark.createDataFrame([(*r, r[1] and r[1].date()) for r in rows], TRIPS)


def test_every_hour_has_its_peak_and_mean(trips):
    hours = fleet.trips_in_progress(trips, "2024-01").collect()
    assert len(hours) == len({(r.service_type, r.hour_start) for r in hours}) == 2 * 744
    busy = {(r.service_type, r.hour_start.day, r.hour_start.hour): (r.peak_trips, pytest.approx(r.mean_trips)) for r in hours if r.peak_trips or r.mean_trips}
    assert busy == {
        ("green", 1, 0): (3, 2.0),
        ("green", 1, 1): (1, 1.0),
        ("green", 1, 2): (1, 1.0),
        ("green", 1, 3): (1, 0.5),
        ("yellow", 31, 23): (1, 1 / 3600),
    }


def test_changes_of_the_count_are_shuffled_once(trips):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        fleet.trips_in_progress(trips, "2024-01").explain()
    # Once to find repeated rows, once by minute, and a row per minute to add them up.
    dealt = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", out.getvalue())
    assert len(dealt) == 3 and not any(re.search(r"\bat#", keys) for keys in dealt)
