"""Runnable reports over a folder of raw landing tables.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the raw tables as
``<table>.parquet`` (see :class:`taxilake.sources.RawTables`), and returns a lazy
DataFrame. They conform the feeds on the fly with the silver specs, so every report sees
exactly the rows the silver tables would hold.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.operators.conform import Target, conform, union_by_name
from taxilake.operators.summary import preview
from taxilake.plans import deliveries, estimates, fleet, flows, gold, models, quality, shifts, silver, travel, zone_history
from taxilake.sources.files import RawTables

LANDING_MONTH = "2024-01"


def _raw(spark: SparkSession, tables_dir: str) -> RawTables:
    return RawTables(spark, tables_dir)


def _trips(raw: RawTables) -> DataFrame:
    return silver.all_trips(silver.conform_green(raw.green()), silver.conform_yellow(raw.yellow()))


def _zone_trips(raw: RawTables) -> DataFrame:
    return silver.zone_trips(raw.green(), raw.yellow())


def _zones(raw: RawTables) -> tuple[DataFrame, int]:
    lookup = raw.zones()
    return silver.zone_attributes(lookup), lookup.count()


def _valid_with(raw: RawTables, *extras: Target) -> DataFrame:
    """Valid trips of both modern feeds (zone ids from the files) with extra raw columns."""
    return union_by_name(
        conform(raw.green(), silver.GREEN, extras),
        conform(raw.yellow(), silver.YELLOW_WITH_ZONES, extras),
    )


# Silver-shaped results -------------------------------------------------------------------


def conform_green(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver green trips from the raw green feed (without storing them)."""
    return silver.conform_green(_raw(spark, tables_dir).green())


def conform_yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver yellow trips from the raw yellow feed (without storing them)."""
    return silver.conform_yellow(_raw(spark, tables_dir).yellow())


def conform_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed zone dimension from the raw lookup (without storing it)."""
    return silver.conform_zones(_raw(spark, tables_dir).zones())


def all_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined silver trips of both modern feeds (without storing them)."""
    return _trips(_raw(spark, tables_dir))


def conform_yellow_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of the older yellow layout on the 13-column silver schema."""
    return silver.conform_yellow_legacy(_raw(spark, tables_dir).yellow_legacy())


def all_trips_with_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modern green, modern yellow and legacy-layout yellow trips in one table."""
    raw = _raw(spark, tables_dir)
    return silver.all_trips(
        silver.conform_green(raw.green()),
        silver.conform_yellow(raw.yellow()),
        silver.conform_yellow_legacy(raw.yellow_legacy()),
    )


def preview_trips(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """First ``n`` combined trips ordered by all 13 columns (ascending, NULLs first)."""
    return preview(_trips(_raw(spark, tables_dir)), n, silver.TRIP_COLUMNS)


def trips_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips of both feeds with pickup and dropoff borough and zone names."""
    raw = _raw(spark, tables_dir)
    return silver.trips_enriched(raw.green(), raw.yellow(), raw.zones())


# Gold: daily and hourly ------------------------------------------------------------------


def daily_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service and pickup date: trips, passengers and the sums of distance and amounts."""
    return gold.daily_trip_summary(_trips(_raw(spark, tables_dir)))


def daily_zone_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service, pickup date and pickup zone (NULL is a group): trips, revenue and tips."""
    return gold.daily_zone_revenue(_zone_trips(_raw(spark, tables_dir)))


def hourly_demand_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean duration (minutes) per service, weekday (1 Monday..7 Sunday) and pickup hour.
    """
    return gold.hourly_demand_profile(_trips(_raw(spark, tables_dir)))


def hourly_demand_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup hours of the landing month whose trip count is far from the usual for that weekday
    and hour.
    """
    return gold.hourly_demand_anomalies(_trips(_raw(spark, tables_dir)), LANDING_MONTH)


def hourly_demand_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup hours of the landing month far from the other hours of the same weekday and hour."""
    return gold.hourly_demand_outliers(_trips(_raw(spark, tables_dir)), LANDING_MONTH)


def average_speed_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Miles per hour (total distance over total hours) by service and pickup hour."""
    return gold.average_speed_by_hour(_trips(_raw(spark, tables_dir)))


def trip_duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per service and duration bucket; every bucket of both services appears (0 when empty).
    """
    return gold.trip_duration_histogram(_trips(_raw(spark, tables_dir)))


def rolling_7day_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trips per service and the total over that day and the six calendar days before."""
    return gold.rolling_7day_trips(_trips(_raw(spark, tables_dir)))


def cumulative_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue per service and its running total from the earliest pickup date."""
    return gold.cumulative_daily_revenue(_trips(_raw(spark, tables_dir)))


def service_daily_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per day: green and yellow trips (0 when none) and revenue (NULL when no trips)."""
    return gold.service_daily_pivot(_trips(_raw(spark, tables_dir)))


def weekday_weekend_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average daily demand and ticket size on weekdays and weekends, per service."""
    return gold.weekday_weekend_comparison(_trips(_raw(spark, tables_dir)))


def vendor_daily_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vendor's daily trips and share of its service's trips that day."""
    return gold.vendor_daily_share(_trips(_raw(spark, tables_dir)))


# Gold: payments, passengers and codes ----------------------------------------------------


def payment_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, share of the service's trips and total charged per service and payment type."""
    return gold.payment_type_mix(_trips(_raw(spark, tables_dir)))


def tip_rate_by_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and how much riders tip relative to the fare, per service and payment type."""
    return gold.tip_rate_by_payment_type(_trips(_raw(spark, tables_dir)))


def negative_amount_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept trips with a negative fare or total (voids, refunds) per service and payment type."""
    return gold.negative_amount_trips(_trips(_raw(spark, tables_dir)))


def passenger_count_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per service and conformed passenger count (NULL and 0 are separate groups)."""
    return gold.passenger_count_distribution(_trips(_raw(spark, tables_dir)))


def rate_code_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean fare per service and integer rate code (NULL and 99 kept as groups)."""
    raw = _raw(spark, tables_dir)
    return gold.rate_code_summary(_valid_with(raw, Target("rate_code", "RatecodeID", "int")))


def green_trip_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily street-hail versus dispatched green trips with mean total."""
    raw = _raw(spark, tables_dir)
    return gold.green_trip_type_summary(conform(raw.green(), silver.GREEN, (Target("trip_type", "trip_type"),)))


def store_and_forward_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service and day: trips, trips held in the vehicle before sending, and unknown flags."""
    raw = _raw(spark, tables_dir)
    return gold.store_and_forward_share(_valid_with(raw, Target("store_and_fwd_flag", "store_and_fwd_flag")))


def missing_dispatch_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service, day and vendor: trips and trips sent without passenger count, rate code and
    flag.
    """
    raw = _raw(spark, tables_dir)
    return gold.missing_dispatch_details(
        _valid_with(raw, Target("rate_code_raw", "RatecodeID"), Target("store_and_fwd_flag", "store_and_fwd_flag"))
    )


# Gold: zones and boroughs ----------------------------------------------------------------


def top_pickup_zones_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest pickup zones of each day, both feeds together, ranked 1-10."""
    return gold.top_pickup_zones_daily(_zone_trips(_raw(spark, tables_dir)))


def top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most travelled (pickup, dropoff) zone pairs of the month with mean total, ranked
    1-20.
    """
    return gold.top_routes(_zone_trips(_raw(spark, tables_dir)))


def zone_pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin-destination matrix: trips, mean distance and mean total per zone pair."""
    return gold.zone_pair_flows(_zone_trips(_raw(spark, tables_dir)))


def pickup_zone_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, passengers, revenue and mean distance per service and pickup zone, with zone names."""
    raw = _raw(spark, tables_dir)
    zones, bound = _zones(raw)
    return gold.pickup_zone_trips(_zone_trips(raw), zones, bound)


def borough_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue and mean distance per service and pickup borough (trimmed, lower case)."""
    raw = _raw(spark, tables_dir)
    zones, bound = _zones(raw)
    return gold.borough_trip_summary(_zone_trips(raw), zones, bound)


def borough_pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean distance between pickup and dropoff boroughs (trimmed, lower case)."""
    raw = _raw(spark, tables_dir)
    zones, bound = _zones(raw)
    return gold.borough_pair_flows(_zone_trips(raw), zones, bound)


def fare_per_mile_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare per mile (sum of fares over sum of miles) per service and pickup borough."""
    raw = _raw(spark, tables_dir)
    zones, bound = _zones(raw)
    return gold.fare_per_mile_by_borough(_zone_trips(raw), zones, bound)


def airport_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trips from and to airport zones per service, with mean total and distance."""
    raw = _raw(spark, tables_dir)
    zones, bound = _zones(raw)
    return gold.airport_trip_summary(_zone_trips(raw), zones, bound)


def daily_borough_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold trips, revenue and tips per service, pickup date and pickup borough (trimmed, lower
    case).
    """
    raw = _raw(spark, tables_dir)
    zones, bound = _zones(raw)
    return gold.daily_borough_revenue(_zone_trips(raw), zones, bound)


# Older yellow layout -----------------------------------------------------------------------


def trips_in_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak and mean number of trips under way in each hour of the landing month, per service."""
    return fleet.trips_in_progress(_trips(_raw(spark, tables_dir)), LANDING_MONTH)


def shareable_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per day and pickup zone that had another on the same route within 5 minutes."""
    return fleet.shareable_trips(_zone_trips(_raw(spark, tables_dir)))


def rezoning_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue per pickup borough by the lookup of their month and by the latest one."""
    raw = _raw(spark, tables_dir)
    return zone_history.rezoning_impact(_zone_trips(raw), raw.zones_monthly())


def legacy_payment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, tips and revenue per payment kind of the older layout (trimmed, upper case)."""
    return gold.legacy_payment_summary(silver.conform_yellow_legacy(_raw(spark, tables_dir).yellow_legacy()))


def legacy_coordinate_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily legacy trips whose meter recorded no position at pickup, dropoff or both."""
    raw = _raw(spark, tables_dir)
    coords = (
        Target("start_lon", "Start_Lon", "double"),
        Target("start_lat", "Start_Lat", "double"),
        Target("end_lon", "End_Lon", "double"),
        Target("end_lat", "End_Lat", "double"),
    )
    return gold.legacy_coordinate_quality(conform(raw.yellow_legacy(), silver.YELLOW_LEGACY, coords))


def legacy_vs_modern_yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """January demand and mean fare day by day, older layout's year against the modern year."""
    raw = _raw(spark, tables_dir)
    return gold.legacy_vs_modern_yellow(
        silver.conform_yellow_legacy(raw.yellow_legacy()), silver.conform_yellow(raw.yellow())
    )


# Data quality ------------------------------------------------------------------------------


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of every column of every table, with the table's row count."""
    raw = _raw(spark, tables_dir)
    names = ("green_tripdata", "yellow_tripdata", "yellow_tripdata_legacy", "taxi_zone_lookup")
    return quality.column_null_profile({n: raw.table(n) for n in names})


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip file's columns checked against the columns the conform mappings read (found name
    and type, or NULL).
    """
    raw = _raw(spark, tables_dir)
    green = quality.expected_columns(silver.GREEN)
    yellow = quality.expected_columns(silver.YELLOW)
    return quality.schema_drift_report(
        [("green", raw.green(), green), ("yellow", raw.yellow(), yellow), ("yellow_legacy", raw.yellow_legacy(), yellow)]
    )


def trip_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each silver rule, plus dropped and kept rows, per service."""
    raw = _raw(spark, tables_dir)
    return quality.trip_rule_violations(
        [
            ("green", raw.green(), "lpep_pickup_datetime", "lpep_dropoff_datetime"),
            ("yellow", raw.yellow(), "tpep_pickup_datetime", "tpep_dropoff_datetime"),
        ]
    )


def quarantine_invalid_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the raw trips the silver rule drops, mapped like silver rows, with the list of rules
    each breaks.
    """
    raw = _raw(spark, tables_dir)
    return quality.quarantine_trips([(raw.green(), silver.GREEN), (raw.yellow(), silver.YELLOW)])


def duplicate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed rows occurring more than once (all 13 columns equal, NULL equal to NULL), with
    copies.
    """
    return quality.duplicate_trips(_trips(_raw(spark, tables_dir)))


def dedupe_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed trips with exact repeated rows collapsed to one (NULL equal to NULL)."""
    return quality.dedupe_trips(_trips(_raw(spark, tables_dir)))


def out_of_month_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose wall-clock pickup lies outside the landing month, per claimed pickup month."""
    return quality.out_of_month_trips(_trips(_raw(spark, tables_dir)), LANDING_MONTH)


def dropoff_before_pickup_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose dropoff is earlier than their pickup, with the (negative) gap in seconds."""
    return quality.dropoff_before_pickup_trips(_trips(_raw(spark, tables_dir)))


def total_amount_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service: rows with a total, rows whose total differs by more than half a cent from the
    sum of its charge parts (a NULL part counts as 0), and the summed difference.
    """
    raw = _raw(spark, tables_dir)
    return quality.total_amount_mismatch(
        [
            ("green", raw.green(), quality.CHARGE_PARTS),
            ("yellow", raw.yellow(), quality.CHARGE_PARTS + quality.YELLOW_EXTRA_PARTS),
        ]
    )


def implausible_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept trips breaking each plausibility limit, per service; every rule of every service
    appears.
    """
    return quality.implausible_trips(_trips(_raw(spark, tables_dir)))


def zone_lookup_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problem rows of the hand-kept zone lookup, each with the list of its issues."""
    return quality.zone_lookup_issues(_raw(spark, tables_dir).zones())


def unknown_zone_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone ids used by valid trips that the lookup does not know, per service and role."""
    raw = _raw(spark, tables_dir)
    return quality.unknown_zone_trips(_zone_trips(raw), raw.zones())


# Estimates and samples -------------------------------------------------------------------


def approx_distance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of trip distance per service (values from the
    data).
    """
    return estimates.approx_distance_quantiles(_trips(_raw(spark, tables_dir)))


def approx_fare_quantiles_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup zone: exact trips and approximate median and 95th percentile of the total."""
    return estimates.approx_fare_quantiles_by_zone(_zone_trips(_raw(spark, tables_dir)))


def approx_distinct_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct (pickup, dropoff) zone pairs used each day."""
    return estimates.approx_distinct_routes(_zone_trips(_raw(spark, tables_dir)))


def heavy_hitter_pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup zones holding at least 1% of all zone trips, with their trip counts."""
    return estimates.heavy_hitter_pickup_zones(_zone_trips(_raw(spark, tables_dir)))


def stratified_trip_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bernoulli sample of each service's trips; a fixed seed repeats the sample on the same input.

    A row's place in its file tells copies of a repeated row apart.
    """
    raw = _raw(spark, tables_dir)
    place = Target("place", lambda df: F.struct(df["_metadata.file_name"], df["_metadata.row_index"]))
    trips = union_by_name(conform(raw.green(), silver.GREEN, [place]), conform(raw.yellow(), silver.YELLOW, [place]))
    return estimates.stratified_trip_sample(trips, row_id="place")


def trip_totals_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue at every reporting level, from the grand total to a day's zones."""
    raw = _raw(spark, tables_dir)
    return gold.trip_totals_by_level(_zone_trips(raw), *_zones(raw))


def legacy_turnarounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy dropoffs per hour, and how many had another pickup within 500 metres and 15 minutes."""
    return travel.legacy_turnarounds(_raw(spark, tables_dir).yellow_legacy())


def zone_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median minutes between zones, and the fastest way by any chain of zones."""
    return travel.zone_travel_times(_zone_trips(_raw(spark, tables_dir)))


def zone_demand_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of dates in January and February on which a zone's daily pickups kept their level."""
    raw = _raw(spark, tables_dir)
    later = silver.zone_trips(raw.table("green_tripdata_next"), raw.table("yellow_tripdata_next"))
    trips = silver.all_trips(_zone_trips(raw), later)
    return shifts.zone_demand_shifts(trips, datetime.date(2024, 1, 1), datetime.date(2024, 2, 29))


def trip_file_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green records that the reissued file of the month adds, drops or repeats."""
    raw = _raw(spark, tables_dir)
    return deliveries.file_changes(raw.green(), raw.table("green_tripdata_reissued"), "lpep_pickup_datetime")


# Graph and fitted models -----------------------------------------------------------------


def zone_flow_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of zones in the trip-flow graph (self-loops included), ranks adding up to 1."""
    return flows.zone_flow_pagerank(_zone_trips(_raw(spark, tables_dir)))


def zone_flow_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of zones joined by regular traffic (at least 5 trips between two zones), labelled
    by their smallest zone id.
    """
    return flows.zone_flow_components(_zone_trips(_raw(spark, tables_dir)))


def fare_distance_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordinary least-squares line `fare = intercept + slope * distance` per service."""
    return models.fare_distance_fit(_trips(_raw(spark, tables_dir)))


def fare_prediction_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear model of the fare from distance, pickup hour and weekday, and both zones."""
    raw = _raw(spark, tables_dir)
    return models.fare_prediction_model(_zone_trips(raw), silver.zone_attributes(raw.zones()))


def trip_duration_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear model of trip minutes from distance, pickup hour and weekday, and both zones."""
    raw = _raw(spark, tables_dir)
    return models.trip_duration_model(_zone_trips(raw), silver.zone_attributes(raw.zones()))


def tip_prediction_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic model of whether a card-paid trip is tipped, from time, zones, distance and fare."""
    raw = _raw(spark, tables_dir)
    return models.tip_prediction_classifier(_zone_trips(raw), silver.zone_attributes(raw.zones()))


def zone_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast hourly pickups per zone for the day after the landing month."""
    return models.zone_demand_forecast(_zone_trips(_raw(spark, tables_dir)), LANDING_MONTH)


def pickup_hotspot_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy pickup positions clustered into 20 hotspots (seeded k-means): centre and trips per
    hotspot.
    """
    raw = _raw(spark, tables_dir)
    coords = (Target("start_lon", "Start_Lon", "double"), Target("start_lat", "Start_Lat", "double"))
    return models.pickup_hotspot_clusters(conform(raw.yellow_legacy(), silver.YELLOW_LEGACY, coords))
