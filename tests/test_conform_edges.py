"""Edge cases of the silver mapping and rule, on small rows built here (made up for the test)."""

import datetime as dt
import math

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from taxilake.operators.conform import union_by_name
from taxilake.plans import silver
from taxilake.sources.files import scan_csv

GREEN = (
    "VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "PULocationID int, DOLocationID int, passenger_count double, trip_distance double, "
    "fare_amount double, tip_amount double, total_amount double, payment_type double, store_and_fwd_flag string"
)
YELLOW = (
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, PULocationID int, DOLocationID int, payment_type bigint, "
    "fare_amount double, tip_amount double, total_amount double"
)
T0 = dt.datetime(2024, 1, 10, 8, 0, 0)
T1 = dt.datetime(2024, 1, 10, 8, 20, 0)


def green_row(**changes):
    row = dict(
        VendorID=2, lpep_pickup_datetime=T0, lpep_dropoff_datetime=T1, PULocationID=10, DOLocationID=20,
        passenger_count=1.0, trip_distance=3.5, fare_amount=15.0, tip_amount=2.0, total_amount=19.0,
        payment_type=1.0, store_and_fwd_flag="N",
    )
    row.update(changes)
    return tuple(row.values())


def conform_green(spark, rows):
    return silver.conform_green(spark.createDataFrame(rows, GREEN)).collect()


@pytest.mark.parametrize(
    "change",
    [
        {"lpep_pickup_datetime": None},
        {"lpep_dropoff_datetime": None},
        {"trip_distance": None},
        {"trip_distance": -0.01},
    ],
)
def test_invalid_trips_are_dropped(spark, change):
    assert conform_green(spark, [green_row(**change)]) == []


@pytest.mark.parametrize("distance", [0.0, -0.0, math.inf, math.nan])
def test_zero_infinite_and_nan_distances_are_kept(spark, distance):
    assert len(conform_green(spark, [green_row(trip_distance=distance)])) == 1


@pytest.mark.parametrize(
    "change",
    [
        {"lpep_dropoff_datetime": T0 - dt.timedelta(minutes=5)},
        {"fare_amount": -12.0},
        {"passenger_count": 0.0},
        {"passenger_count": None},
        {"PULocationID": 999},
        {"lpep_pickup_datetime": dt.datetime(2023, 12, 30, 9, 0)},
    ],
)
def test_rows_no_rule_looks_at_are_kept(spark, change):
    assert len(conform_green(spark, [green_row(**change)])) == 1


def test_mapping_types_and_formats(spark):
    late = dt.datetime(2024, 1, 10, 23, 59, 59)
    [row] = conform_green(
        spark,
        [green_row(passenger_count=1.9, payment_type=1.0, lpep_pickup_datetime=late, lpep_dropoff_datetime=late + dt.timedelta(minutes=3))],
    )
    assert row["service_type"] == "green"
    assert row["vendor_id"] == "2"
    assert row["passenger_count"] == 1
    assert row["payment_type"] == "1.0"
    assert row["trip_date"] == dt.date(2024, 1, 10)
    assert row["pickup_location_id"] == 10


def test_columns_and_types(spark):
    df = silver.conform_green(spark.createDataFrame([green_row()], GREEN))
    assert tuple(df.columns) == silver.TRIP_COLUMNS
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "string", "string", "timestamp_ntz", "timestamp_ntz", "int", "int", "int",
        "double", "double", "double", "double", "string", "date",
    ]


def test_repeated_rows_stay_repeated(spark):
    assert len(conform_green(spark, [green_row(), green_row()])) == 2


def test_yellow_zone_ids_are_null_and_codes_are_text(spark):
    raw = spark.createDataFrame([(2, T0, T1, 1.0, 2.0, 132, 48, 1, 10.0, 0.0, 12.0)], YELLOW)
    [row] = silver.conform_yellow(raw).collect()
    assert row["pickup_location_id"] is None and row["dropoff_location_id"] is None
    assert row["payment_type"] == "1"
    assert row["vendor_id"] == "2"


def test_union_aligns_by_name_and_keeps_text_codes(spark):
    green = silver.conform_green(spark.createDataFrame([green_row()], GREEN)).withColumn("vendor_id", F.lit("CMT"))
    yellow = silver.conform_yellow(spark.createDataFrame([(2, T0, T1, 1.0, 2.0, 1, 1, 1, 10.0, 0.0, 12.0)], YELLOW))
    both = silver.all_trips(green, yellow.select(*reversed(yellow.columns)))
    assert sorted(r["vendor_id"] for r in both.collect()) == ["2", "CMT"]
    with pytest.raises(AnalysisException):
        union_by_name(green, yellow.drop("payment_type")).collect()


def test_zone_ids_are_trimmed_and_strict(spark):
    schema = "LocationID string, Borough string, Zone string, service_zone string"
    ok = spark.createDataFrame([(" 7 ", "A", "Z", "N/A"), (None, None, None, None), ("7", "A", "Z2", " ")], schema)
    rows = silver.conform_zones(ok).collect()
    assert [r["location_id"] for r in rows] == [7, None, 7]
    assert rows[2]["service_zone"] == " " and rows[0]["service_zone"] == "N/A"
    bad = spark.createDataFrame([("x", "A", "Z", "N/A")], schema)
    with pytest.raises(Exception, match="not an integer"):
        silver.conform_zones(bad).collect()


def test_csv_keeps_text_and_turns_empty_fields_into_null(spark, scratch_dir):
    path = f"{scratch_dir}/lookup.csv"
    with open(path, "w") as f:
        f.write('LocationID,Borough,Zone,service_zone\n1,N/A,NA,\n2,"Queens, North",,x\n3,Short\n4,A,B,C,extra\n')
    rows = scan_csv(spark, path).collect()
    assert [tuple(r) for r in rows] == [
        ("1", "N/A", "NA", None),
        ("2", "Queens, North", None, "x"),
        ("3", "Short", None, None),
        ("4", "A", "B", "C"),
    ]


def test_legacy_times_parse_both_forms_and_drop_bad_ones(spark):
    schema = (
        "vendor_name string, Trip_Pickup_DateTime string, Trip_Dropoff_DateTime string, Passenger_Count bigint, "
        "Trip_Distance double, Payment_Type string, Fare_Amt double, Tip_Amt double, Total_Amt double"
    )
    rows = [
        ("VTS", "2009-01-04 02:52:00", "2009-01-04 03:02:00", 1, 2.6, "CASH", 8.9, 0.0, 9.4),
        ("CMT", "2009-01-04T03:31:00", "2009-01-04T03:38:00", 3, 4.5, "Credit", 12.1, 2.0, 14.6),
        ("DDS", "2009-02-30 10:00:00", "2009-02-30 10:10:00", 1, 1.0, "Cash", 5.0, 0.0, 5.0),
        ("DDS", "yesterday", "2009-01-04 03:38:00", 1, 1.0, "Cash", 5.0, 0.0, 5.0),
    ]
    got = silver.conform_yellow_legacy(spark.createDataFrame(rows, schema)).collect()
    assert [(r["vendor_id"], r["pickup_ts"], r["payment_type"]) for r in got] == [
        ("VTS", dt.datetime(2009, 1, 4, 2, 52), "CASH"),
        ("CMT", dt.datetime(2009, 1, 4, 3, 31), "Credit"),
    ]
    assert all(r["pickup_location_id"] is None for r in got)


@pytest.mark.parametrize("passengers", [math.nan, 3e10])
def test_passenger_counts_that_are_not_32_bit_integers_fail_under_ansi(spark, passengers):
    if spark.conf.get("spark.sql.ansi.enabled") != "true":
        pytest.skip("the session does not use ANSI casts")
    with pytest.raises(Exception, match="CAST_OVERFLOW|CAST_INVALID_INPUT"):
        conform_green(spark, [green_row(passenger_count=passengers)])


def test_nan_distance_survives_a_parquet_file_whose_statistics_omit_it(spark, scratch_dir):
    import pyarrow as pa
    import pyarrow.parquet as pq

    # Made up for the test: one row group whose distances are NaN, -1 and -2. Its statistics
    # (max -1) would let a pushed-down "distance >= 0" skip the whole group.
    rows = [green_row(trip_distance=d) for d in (math.nan, -1.0, -2.0)]
    table = spark.createDataFrame(rows, GREEN).toArrow()
    path = f"{scratch_dir}/green_nan.parquet"
    pq.write_table(table, path)
    got = silver.conform_green(spark.read.parquet(path)).collect()
    assert len(got) == 1 and math.isnan(got[0]["trip_distance"])
