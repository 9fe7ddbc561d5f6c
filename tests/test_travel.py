"""Turnarounds at cell borders and busy places, chained travel times and demand shifts, by brute force."""

import datetime
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxilake.plans import shifts, travel

LEGACY = (
    "vendor_name string, Trip_Pickup_DateTime string, Trip_Dropoff_DateTime string, Passenger_Count bigint, Trip_Distance double, "
    "Start_Lon double, Start_Lat double, End_Lon double, End_Lat double, Payment_Type string, Fare_Amt double, Tip_Amt double, Total_Amt double"
)


def metres(lon1, lat1, lon2, lat2):
    lon1, lat1, lon2, lat2 = map(math.radians, (lon1, lat1, lon2, lat2))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * travel.EARTH_RADIUS * math.asin(math.sqrt(h))


@pytest.mark.parametrize("lon, lat, spread", [(-73.98, 40.75, 0.02), (180.0, 0.0, 0.02), (0.0, -78.0, 0.03), (20.0, 89.995, 60.0)])
def test_turnarounds_equal_comparing_all_trips(spark, lon, lat, spread):
    draw = random.Random(4)
    start = datetime.datetime(2009, 1, 5, 8)
    place = lambda: ((lon + draw.uniform(-spread, spread) + 180) % 360 - 180, lat + draw.uniform(-0.004, 0.004))
    trips = []
    for i in range(400):
        # A third of all trips are at one corner; some end before they begin.
        a, b = ((-73.0, 40.0) if i % 3 == 0 else place() for _ in range(2))
        pickup = start + datetime.timedelta(minutes=draw.randrange(400))
        trips.append((pickup, pickup + datetime.timedelta(minutes=draw.randrange(-5, 40)), *a, *b))
    trips += [(start, start, 0.0, 0.0, 0.0, 0.0), (start, start + datetime.timedelta(hours=3), 0.0, 5.0, 0.0, 5.0)]
    rows = [("CMT", str(p), str(d), 1, 1.0, x, y, u, v, "Cash", float(i), 0.0, 1.0) for i, (p, d, x, y, u, v) in enumerate(trips)]
    found = travel.legacy_turnarounds(spark.createDataFrame(rows + rows[:50], LEGACY))
    expected = {}
    for i, (_, dropoff, _, _, x, y) in enumerate(trips):
        if (x, y) == (0, 0):
            continue
        follows = any(
            i != j and (u, v) != (0, 0) and 0 <= (pickup - dropoff).total_seconds() <= 900 and metres(x, y, u, v) <= 500
            for j, (pickup, _, u, v, _, _) in enumerate(trips)
        )
        old = expected.get(dropoff.replace(minute=0), (0, 0))
        expected[dropoff.replace(minute=0)] = (old[0] + 1, old[1] + follows)
    assert {r.dropoff_hour: (r.dropoffs, r.followed) for r in found.collect()} == expected
    assert sum(f for _, f in expected.values()) > 50


def test_travel_times_equal_a_plain_shortest_path_search(spark):
    draw = random.Random(8)
    # A long chain of zones, some shortcuts, and two zones that nothing leads to.
    pairs = [(z, z + 1) for z in range(1, 30)] + [(draw.randrange(1, 30), draw.randrange(1, 30)) for _ in range(25)] + [(77, 1), (5, 5)]
    start, rows = datetime.datetime(2024, 1, 1), []
    for a, b in pairs:
        for _ in range(draw.randrange(1, 4)):
            rows.append((a, b, start, start + datetime.timedelta(seconds=draw.randrange(60, 4000))))
    rows += [(1, 99, start, start), (None, 3, start, start + datetime.timedelta(hours=1))]
    trips = spark.createDataFrame(rows, "pickup_location_id int, dropoff_location_id int, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz")
    times = {}
    for a, b, since, until in rows:
        if a and a != b and until > since:
            times.setdefault((a, b), []).append((until - since).total_seconds() / 60)
    direct = {pair: float(np.median(own)) for pair, own in times.items()}
    best, zones = dict(direct), {z for pair in direct for z in pair}
    for via, a, b in itertools.product(zones, zones, zones):
        if a != b and (a, via) in best and (via, b) in best:
            best[a, b] = min(best.get((a, b), math.inf), best[a, via] + best[via, b])
    found = {(r[0], r[1]): (r.direct_minutes, r.fastest_minutes) for r in travel.zone_travel_times(trips).collect()}
    assert found.keys() == best.keys()
    for pair, (own, fastest) in found.items():
        assert own == (pytest.approx(direct[pair]) if pair in direct else None)
        assert fastest == pytest.approx(best[pair])


def cheapest_cut(series, penalty):
    """The best of all cuts of a short series."""
    found = []
    for n in range(len(series)):
        for cuts in itertools.combinations(range(1, len(series)), n):
            edges = [0, *cuts, len(series)]
            cost = sum(float(((series[a:b] - series[a:b].mean()) ** 2).sum()) + penalty for a, b in zip(edges, edges[1:]))
            found.append((cost, edges))
    least = min(cost for cost, _ in found)
    return min((len(e), e) for cost, e in found if cost <= least * (1 + 1e-9))[1][:-1]


def test_cuts_equal_trying_all_of_them():
    draw = np.random.default_rng(6)
    for _ in range(60):
        series = draw.integers(0, 4, 9) + np.repeat(draw.integers(0, 12, 3), 3)
        penalty = float(draw.choice([0.5, 3, 10, 40]))
        assert shifts.cut_series(series, penalty) == cheapest_cut(series, penalty)
    assert shifts.cut_series(np.array([1, 2, 1, 2]), 0.25) == cheapest_cut(np.array([1, 2, 1, 2]), 0.25)


def test_a_planted_shift_is_found(spark):
    first = datetime.date(2024, 1, 1)
    level = lambda day: 40 if day < 20 else 12
    rows = [(7, first + datetime.timedelta(day)) for day in range(60) for _ in range(level(day) + day % 3)]
    rows += [(8, first), (None, first), (9, datetime.date(2023, 12, 31))]
    trips = spark.createDataFrame(rows, "pickup_location_id int, trip_date date")
    found = shifts.zone_demand_shifts(trips, first, datetime.date(2024, 2, 29)).where(F.col("pickup_location_id") == 7).collect()
    assert [(r.first_date, r.last_date) for r in sorted(found, key=lambda r: r.first_date)] == [
        (first, datetime.date(2024, 1, 20)), (datetime.date(2024, 1, 21), datetime.date(2024, 2, 29))
    ]
