"""Silver trips and zones: the feed specs and the conform steps built from them.

The silver trip schema (13 columns, in order)::

    service_type string, vendor_id string, pickup_ts timestamp, dropoff_ts timestamp,
    pickup_location_id int, dropoff_location_id int, passenger_count int,
    trip_distance double, fare_amount double, tip_amount double, total_amount double,
    payment_type string, trip_date date

A trip is kept when both times are present and ``trip_distance >= 0``. Nothing else is
checked: negative fares, reversed times, unknown zones and out-of-month pickups stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.functions.columns import parse_wallclock, strict_trimmed_int, trimmed_int
from taxilake.operators.conform import FeedSpec, Target, conform, project, union_all_by_name
from taxilake.operators.joins import size_checked_join

TRIP_COLUMNS = (
    "service_type",
    "vendor_id",
    "pickup_ts",
    "dropoff_ts",
    "pickup_location_id",
    "dropoff_location_id",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "payment_type",
    "trip_date",
)

ZONE_COLUMNS = ("location_id", "borough", "zone", "service_zone")

# Modern green feed.
GREEN = FeedSpec(
    "green",
    (
        Target("vendor_id", "VendorID", "string"),
        Target("pickup_ts", "lpep_pickup_datetime"),
        Target("dropoff_ts", "lpep_dropoff_datetime"),
        Target("pickup_location_id", "PULocationID", "int"),
        Target("dropoff_location_id", "DOLocationID", "int"),
        Target("passenger_count", "passenger_count", "int"),
        Target("trip_distance", "trip_distance", "double"),
        Target("fare_amount", "fare_amount", "double"),
        Target("tip_amount", "tip_amount", "double"),
        Target("total_amount", "total_amount", "double"),
        Target("payment_type", "payment_type", "string"),
    ),
)

# Modern yellow feed. Zone ids are published as NULL in silver whatever the file holds;
# the zone reports use YELLOW_WITH_ZONES instead.
YELLOW = FeedSpec(
    "yellow",
    (
        Target("vendor_id", "VendorID", "string"),
        Target("pickup_ts", "tpep_pickup_datetime"),
        Target("dropoff_ts", "tpep_dropoff_datetime"),
        Target("pickup_location_id", None, "int"),
        Target("dropoff_location_id", None, "int"),
        Target("passenger_count", "Passenger_Count", "int"),
        Target("trip_distance", "Trip_Distance", "double"),
        Target("fare_amount", "fare_amount", "double"),
        Target("tip_amount", "tip_amount", "double"),
        Target("total_amount", "total_amount", "double"),
        Target("payment_type", "payment_type", "string"),
    ),
)

YELLOW_WITH_ZONES = YELLOW.with_targets(pickup_location_id="PULocationID", dropoff_location_id="DOLocationID")

# Yellow feed in the older file layout: text times, a vendor code, no zone ids and
# payment kinds as mixed-case text.
YELLOW_LEGACY = FeedSpec(
    "yellow",
    (
        Target("vendor_id", "vendor_name", "string"),
        Target("pickup_ts", lambda df: parse_wallclock(df["Trip_Pickup_DateTime"])),
        Target("dropoff_ts", lambda df: parse_wallclock(df["Trip_Dropoff_DateTime"])),
        Target("pickup_location_id", None, "int"),
        Target("dropoff_location_id", None, "int"),
        Target("passenger_count", "Passenger_Count", "int"),
        Target("trip_distance", "Trip_Distance", "double"),
        Target("fare_amount", "Fare_Amt", "double"),
        Target("tip_amount", "Tip_Amt", "double"),
        Target("total_amount", "Total_Amt", "double"),
        Target("payment_type", "Payment_Type", "string"),
    ),
)

# The zone lookup as a typed dimension. A LocationID that is not an integer fails the job.
ZONES = (
    Target("location_id", lambda df: strict_trimmed_int(df["LocationID"], "LocationID")),
    Target("borough", "Borough", "string"),
    Target("zone", "Zone", "string"),
    Target("service_zone", "service_zone", "string"),
)


def conform_green(raw: DataFrame) -> DataFrame:
    """Silver ``trips_green`` from the raw green feed."""
    return conform(raw, GREEN)


def conform_yellow(raw: DataFrame) -> DataFrame:
    """Silver ``trips_yellow`` from the raw yellow feed (zone ids NULL)."""
    return conform(raw, YELLOW)


def conform_yellow_legacy(raw: DataFrame) -> DataFrame:
    """Trips of the older yellow layout on the silver schema; unparseable times are dropped."""
    return conform(raw, YELLOW_LEGACY)


def conform_zones(raw: DataFrame) -> DataFrame:
    """Silver ``dim_taxi_zone``: one typed row per lookup row, nothing dropped or merged."""
    return project(raw, ZONES)


def all_trips(*conformed: DataFrame) -> DataFrame:
    """Silver ``trips_all``: the bag union of conformed feeds, matched by column name."""
    return union_all_by_name(list(conformed)).select(*TRIP_COLUMNS)


def zone_trips(green_raw: DataFrame, yellow_raw: DataFrame) -> DataFrame:
    """Valid trips of both modern feeds, with the zone ids both files carry.

    The same rows as ``trips_all``, except that yellow keeps its PULocationID and
    DOLocationID. Zone reports are built on this.
    """
    return all_trips(conform(green_raw, GREEN), conform(yellow_raw, YELLOW_WITH_ZONES))


def zone_attributes(zones_raw: DataFrame, *by: str) -> DataFrame:
    """One row per zone id of the lookup: ``location_id, borough, zone, service_zone``.

    With columns ``by``, one row per id and their values, which come first.

    Ids are the trimmed LocationID read as an integer; NULL or non-integer ids are ignored.
    For an id with several rows, the row with the smallest Zone (byte order, NULL last)
    wins, ties broken by Borough and then service_zone. This is a grouped ``min`` over a
    struct, so it aggregates map-side and needs no window.
    """
    keyed = zones_raw.select(
        *by,
        trimmed_int(F.col("LocationID")).alias("location_id"),
        F.struct(
            F.col("Zone").isNull().alias("zn"),
            F.col("Zone").alias("zone"),
            F.col("Borough").isNull().alias("bn"),
            F.col("Borough").alias("borough"),
            F.col("service_zone").isNull().alias("sn"),
            F.col("service_zone").alias("service_zone"),
        ).alias("row"),
    ).where(F.col("location_id").isNotNull())
    best = keyed.groupBy(*by, "location_id").agg(F.min("row").alias("row"))
    return best.select(*by, "location_id", "row.borough", "row.zone", "row.service_zone")


def trips_enriched(green_raw: DataFrame, yellow_raw: DataFrame, zones_raw: DataFrame) -> DataFrame:
    """Zone trips with pickup and dropoff borough and zone names from the lookup.

    The zone dimension is broadcast after a size check (its rows are bounded by the lookup
    file's rows), so the trip side is never shuffled; NULL or unknown ids give NULL names.
    """
    trips = zone_trips(green_raw, yellow_raw)
    dim = zone_attributes(zones_raw)
    bound = zones_raw.count()
    pu = dim.select(
        F.col("location_id").alias("pickup_location_id"),
        F.col("borough").alias("pickup_borough"),
        F.col("zone").alias("pickup_zone"),
    )
    do = dim.select(
        F.col("location_id").alias("dropoff_location_id"),
        F.col("borough").alias("dropoff_borough"),
        F.col("zone").alias("dropoff_zone"),
    )
    out = size_checked_join(trips, pu, "pickup_location_id", "left", dim_rows=bound)
    out = size_checked_join(out, do, "dropoff_location_id", "left", dim_rows=bound)
    return out.select(*TRIP_COLUMNS, "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone")
