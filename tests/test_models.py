"""Learned models beat naive baselines on held-out trips; the forecast equals a brute force."""

import datetime
import os
from collections import defaultdict

import duckdb
import pytest

from taxilake.plans import reports


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_fare_model_beats_mean_on_held_out_trips(spark, tables):
    rows = reports.fare_prediction_model(spark, tables).select("fare_amount", "predicted_fare").collect()
    assert len(rows) > 100
    mean = sum(r[0] for r in rows) / len(rows)
    sse = sum((r[0] - r[1]) ** 2 for r in rows)
    sst = sum((r[0] - mean) ** 2 for r in rows)
    assert 1 - sse / sst > 0.3


def test_duration_model_beats_mean_on_held_out_trips(spark, tables):
    rows = reports.trip_duration_model(spark, tables).select("minutes", "predicted_minutes").collect()
    mean = sum(r[0] for r in rows) / len(rows)
    sse = sum((r[0] - r[1]) ** 2 for r in rows)
    sst = sum((r[0] - mean) ** 2 for r in rows)
    assert sse < sst


def test_tip_classifier_is_calibrated_and_no_worse_than_majority(spark, tables):
    # In these tables card tips are about equally likely at every hour, fare and zone, so the
    # check is calibration and accuracy against always answering the majority class.
    rows = reports.tip_prediction_classifier(spark, tables).select("tipped", "tip_probability", "predicted_tipped").collect()
    assert len(rows) > 100
    rate = sum(r[0] for r in rows) / len(rows)
    mean_p = sum(r[1] for r in rows) / len(rows)
    accuracy = sum(r[0] == r[2] for r in rows) / len(rows)
    assert abs(mean_p - rate) < 0.03
    assert accuracy >= max(rate, 1 - rate) - 0.01


def test_hotspots_cover_every_fixed_pickup(spark, tables):
    got = reports.pickup_hotspot_clusters(spark, tables).collect()
    want = duckdb.sql(
        f"""SELECT count(*) FROM read_parquet('{tables}/yellow_tripdata_legacy.parquet')
            WHERE try_strptime(Trip_Pickup_DateTime, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S']) IS NOT NULL
              AND try_strptime(Trip_Dropoff_DateTime, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S']) IS NOT NULL
              AND Trip_Distance >= 0 AND Start_Lon IS NOT NULL AND Start_Lat IS NOT NULL
              AND NOT (Start_Lon = 0 AND Start_Lat = 0)"""
    ).fetchall()[0][0]
    assert len(got) == 20
    assert sum(r["trips"] for r in got) == want


def test_zone_demand_forecast_matches_brute_force(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    pickups = duckdb.sql(
        f"""SELECT PULocationID, lpep_pickup_datetime FROM read_parquet('{tables}/green_tripdata.parquet')
            WHERE lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL AND trip_distance >= 0
            UNION ALL
            SELECT PULocationID, tpep_pickup_datetime FROM read_parquet('{tables}/yellow_tripdata.parquet')
            WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND trip_distance >= 0"""
    ).fetchall()
    target = datetime.date(2024, 2, 1)
    same = [d for d in (datetime.date(2024, 1, i) for i in range(1, 32)) if d.weekday() == target.weekday()]
    sums, zones = defaultdict(int), set()
    for zone, ts in pickups:
        if zone is not None and datetime.datetime(2024, 1, 1) <= ts < datetime.datetime(2024, 2, 1):
            zones.add(zone)
            sums[(zone, ts.hour)] += ts.date() in same
    want = {(z, datetime.datetime(2024, 2, 1, h)): sums[(z, h)] / len(same) for z in zones for h in range(24)}
    got = {(r[0], r[1]): r[2] for r in reports.zone_demand_forecast(spark, tables).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k])


def test_hotspot_sizes_match_nearest_centre_assignment(spark, tables):
    import numpy as np

    centres = sorted(reports.pickup_hotspot_clusters(spark, tables).collect(), key=lambda r: r["hotspot_id"])
    points = np.array(
        duckdb.sql(
            f"""SELECT Start_Lon, Start_Lat FROM read_parquet('{tables}/yellow_tripdata_legacy.parquet')
                WHERE try_strptime(Trip_Pickup_DateTime, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S']) IS NOT NULL
                  AND try_strptime(Trip_Dropoff_DateTime, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S']) IS NOT NULL
                  AND Trip_Distance >= 0 AND Start_Lon IS NOT NULL AND Start_Lat IS NOT NULL
                  AND NOT (Start_Lon = 0 AND Start_Lat = 0)"""
        ).fetchall()
    )
    c = np.array([(r["center_lon"], r["center_lat"]) for r in centres])
    nearest = ((points[:, None, :] - c[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    counts = np.bincount(nearest, minlength=len(c))
    assert [int(x) for x in counts] == [r["trips"] for r in centres]
