"""Dates on which a zone's daily demand moved to a new level."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs that differ by less than this share count as equal.
SAME = 1e-9


def cut_series(counts: np.ndarray, penalty: float) -> list[int]:
    """Where the runs of a series begin, for the cheapest cut into runs of about one level.

    A run costs the squared distance of its values from their mean, and ``penalty``. The best cut
    of each tail of the series follows from the best cuts of the shorter tails. Of equally cheap
    cuts, the one with fewer runs wins, then the one whose first differing run is shorter.
    """
    n = len(counts)
    sums = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    squares = np.concatenate([[0], np.cumsum(np.square(counts, dtype=np.float64))])
    cost, runs, stop = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = np.maximum(spread, 0) + penalty + cost[ends]
        cheap = ends[total <= total.min() * (1 + SAME)]
        best = cheap[runs[cheap].argmin()]
        cost[start], runs[start], stop[start] = total[best - start - 1], runs[best] + 1, best
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = int(stop[at])
    return starts


def zone_demand_shifts(zone_trips: DataFrame, first: datetime.date, last: datetime.date, weight: float = 10.0) -> DataFrame:
    """Runs of successive dates on which a zone's daily trips kept their level.

    Covers the dates from ``first`` to ``last`` for every zone with pickups in them; days without
    trips count 0. A further run must lower the squared error by ``weight`` times the zone's mean
    daily trips. Returns ``pickup_location_id, first_date, last_date, trips_per_day``.

    Trips are counted per zone and day before a zone's few counts meet in one row.
    """
    days = (last - first).days + 1
    counts = (
        zone_trips.where(F.col("trip_date").between(first, last) & F.col("pickup_location_id").isNotNull())
        .groupBy("pickup_location_id", F.datediff("trip_date", F.lit(first)).alias("day"))
        .agg(F.count("*").alias("trips"))
        .groupBy("pickup_location_id")
        .agg(F.collect_list("day").alias("day"), F.collect_list("trips").alias("trips"))
    )

    def runs(batches):
        for zones in batches:
            rows = []
            for zone, day, trips in zones.itertuples(index=False):
                series = np.zeros(days, np.int64)
                series[day] = trips
                starts = cut_series(series, weight * series.mean())
                for start, stop in zip(starts, [*starts[1:], days]):
                    rows.append((zone, start, stop - 1, series[start:stop].mean()))
            yield pd.DataFrame(rows, columns=["pickup_location_id", "start", "stop", "trips_per_day"])

    found = counts.mapInPandas(runs, "pickup_location_id int, start int, stop int, trips_per_day double")
    date = lambda day: F.date_add(F.lit(first), F.col(day))
    return found.select("pickup_location_id", date("start").alias("first_date"), date("stop").alias("last_date"), "trips_per_day")
