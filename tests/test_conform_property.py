"""Property: the Spark conform equals a plain-Python statement of the silver rule and mapping.

Rows are generated at random (made up for the test), with NULLs, NaN, signed zeros,
infinities, negative and fractional values.
"""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from taxilake.plans import silver

SCHEMA = (
    "VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "PULocationID int, DOLocationID int, passenger_count double, trip_distance double, "
    "fare_amount double, tip_amount double, total_amount double, payment_type double"
)

times = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(2008, 12, 1), max_value=dt.datetime(2024, 3, 1)).map(lambda d: d.replace(fold=0)),
)
money = st.one_of(st.none(), st.floats(min_value=-500, max_value=500, allow_nan=False))
distance = st.one_of(
    st.none(), st.sampled_from([0.0, -0.0, math.inf, -math.inf, math.nan, -0.01]), st.floats(-50, 5000, allow_nan=False)
)
row = st.tuples(
    st.one_of(st.none(), st.integers(0, 9)),
    times,
    times,
    st.one_of(st.none(), st.integers(0, 999)),
    st.one_of(st.none(), st.integers(0, 999)),
    st.one_of(st.none(), st.floats(0, 9, allow_nan=False)),
    distance,
    money,
    money,
    money,
    st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.0, 3.0, 4.0, 5.0])),
)


def expected(r):
    vendor, pu, do, pul, dol, pax, dist, fare, tip, total, pay = r
    if pu is None or do is None or dist is None or not (math.isnan(dist) or dist >= 0):
        return None
    return (
        "green",
        None if vendor is None else str(vendor),
        pu,
        do,
        pul,
        dol,
        None if pax is None else int(pax),
        dist,
        fare,
        tip,
        total,
        None if pay is None else repr(float(pay)),
        pu.date(),
    )


def key(t):
    return tuple("" if v is None else ("nan" if isinstance(v, float) and math.isnan(v) else repr(v)) for v in t)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=0, max_size=12))
def test_conform_green_matches_python(spark, rows):
    got = [tuple(r) for r in silver.conform_green(spark.createDataFrame(rows, SCHEMA)).collect()]
    want = [e for e in (expected(r) for r in rows) if e is not None]
    assert sorted(map(key, got)) == sorted(map(key, want))
