"""Gold reports over conformed trips: daily totals, demand profiles, zones and boroughs.

Inputs are conformed trip DataFrames (the silver schema). Every report aggregates with
``groupBy``, which Spark plans as a partial aggregate in each task followed by a shuffle of
one row per group and task, so a hot key (one airport zone holds a large share of trips)
is combined before it is shuffled. Reports that need zone names aggregate first and join
the size-checked zone dimension to the aggregates, never to individual trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilake.functions.columns import hours_between, minutes_between, strip
from taxilake.functions.rules import above
from taxilake.operators.joins import size_checked_join

# Trip duration buckets in minutes: (label, lower bound inclusive, upper bound exclusive).
DURATION_BUCKETS = (
    ("negative", None, 0),
    ("0-5", 0, 5),
    ("5-10", 5, 10),
    ("10-20", 10, 20),
    ("20-30", 20, 30),
    ("30-60", 30, 60),
    ("60-180", 60, 180),
    ("180+", 180, None),
)

SERVICES = ("green", "yellow")


def daily_trip_summary(trips: DataFrame) -> DataFrame:
    """Per service and pickup date: trips, passengers and the sums of distance and amounts."""
    return trips.groupBy("service_type", "trip_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("passenger_count").cast("bigint").alias("passengers"),
        F.sum("trip_distance").alias("distance_sum"),
        F.sum("fare_amount").alias("fare_sum"),
        F.sum("tip_amount").alias("tip_sum"),
        F.sum("total_amount").alias("total_sum"),
    )


def daily_zone_revenue(zone_trips: DataFrame) -> DataFrame:
    """Per service, pickup date and pickup zone (NULL is a group): trips, revenue and tips."""
    return zone_trips.groupBy("service_type", "trip_date", "pickup_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("tip_amount").alias("tips"),
    )


def hourly_demand_profile(trips: DataFrame) -> DataFrame:
    """Trips and mean duration (minutes) per service, weekday (1 Monday..7 Sunday) and pickup hour."""
    return (
        trips.select(
            "service_type",
            (F.weekday("pickup_ts") + 1).alias("day_of_week"),
            F.hour("pickup_ts").alias("pickup_hour"),
            minutes_between(F.col("pickup_ts"), F.col("dropoff_ts")).alias("minutes"),
        )
        .groupBy("service_type", "day_of_week", "pickup_hour")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("minutes").alias("mean_minutes"))
    )


def top_pickup_zones_daily(zone_trips: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest pickup zones of each day, both feeds together, ranked 1..n.

    Ties go to the smaller zone id. The window ranks per-day aggregates (at most one row per
    zone and day), not trips.
    """
    daily = (
        zone_trips.where(F.col("pickup_location_id").isNotNull())
        .groupBy("trip_date", "pickup_location_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    w = Window.partitionBy("trip_date").orderBy(F.col("trips").desc(), F.col("pickup_location_id").asc())
    return (
        daily.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("trip_date", F.col("rank").cast("int"), "pickup_location_id", "trips")
    )


def top_routes(zone_trips: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most travelled (pickup, dropoff) zone pairs with mean total, ranked 1..n."""
    pairs = (
        zone_trips.where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
        .groupBy("pickup_location_id", "dropoff_location_id")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("mean_total"))
    )
    order = [F.col("trips").desc(), F.col("pickup_location_id").asc(), F.col("dropoff_location_id").asc()]
    top = pairs.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "pickup_location_id",
        "dropoff_location_id",
        "trips",
        "mean_total",
    )


def payment_type_mix(trips: DataFrame) -> DataFrame:
    """Trips, share of the service's trips and total charged per service and payment type."""
    grouped = trips.groupBy("service_type", "payment_type").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_sum")
    )
    per_service = Window.partitionBy("service_type")
    return grouped.select(
        "service_type",
        "payment_type",
        "trips",
        (F.col("trips") / F.sum("trips").over(per_service)).alias("share"),
        "total_sum",
    )


def tip_rate_by_payment_type(trips: DataFrame) -> DataFrame:
    """How often and how much riders tip relative to the fare, per service and payment type."""
    return (
        trips.where(above(F.col("fare_amount"), 0) & F.col("tip_amount").isNotNull())
        .groupBy("service_type", "payment_type")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count(F.when(F.col("tip_amount") > 0, True)).alias("tipped_trips"),
            F.sum("tip_amount").alias("tip_sum"),
            F.sum("fare_amount").alias("fare_sum"),
        )
        .select(
            "service_type",
            "payment_type",
            "trips",
            "tipped_trips",
            (F.col("tipped_trips") / F.col("trips")).alias("tipped_share"),
            (F.col("tip_sum") / F.col("fare_sum")).alias("tip_rate"),
        )
    )


def vendor_daily_share(trips: DataFrame) -> DataFrame:
    """Each vendor's daily trips and share of its service's trips that day."""
    grouped = trips.groupBy("trip_date", "service_type", "vendor_id").agg(F.count(F.lit(1)).alias("trips"))
    day = Window.partitionBy("trip_date", "service_type")
    return grouped.select(
        "trip_date", "service_type", "vendor_id", "trips", (F.col("trips") / F.sum("trips").over(day)).alias("share")
    )


def average_speed_by_hour(trips: DataFrame) -> DataFrame:
    """Miles per hour (total distance over total hours) by service and pickup hour."""
    moving = trips.where((F.col("dropoff_ts") > F.col("pickup_ts")) & above(F.col("trip_distance"), 0))
    return (
        moving.select(
            "service_type",
            F.hour("pickup_ts").alias("pickup_hour"),
            "trip_distance",
            hours_between(F.col("pickup_ts"), F.col("dropoff_ts")).alias("hours"),
        )
        .groupBy("service_type", "pickup_hour")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            (F.sum("trip_distance") / F.sum("hours")).alias("mph"),
        )
    )


def duration_bucket(minutes: F.Column) -> F.Column:
    """Label of the :data:`DURATION_BUCKETS` bucket holding ``minutes``."""
    expr = None
    for label, low, high in DURATION_BUCKETS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (minutes >= low)
        if high is not None:
            cond = cond & (minutes < high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def trip_duration_histogram(trips: DataFrame) -> DataFrame:
    """Trips per service and duration bucket; every bucket of both services appears (0 when empty)."""
    counted = (
        trips.select("service_type", duration_bucket(minutes_between(F.col("pickup_ts"), F.col("dropoff_ts"))).alias("bucket"))
        .groupBy("service_type", "bucket")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    grid = _grid(trips, "service_type", list(SERVICES), "bucket", [b[0] for b in DURATION_BUCKETS])
    # The counts have one row per service and bucket, so the broadcast side is bounded.
    return (
        grid.join(F.broadcast(counted), ["service_type", "bucket"], "left")
        .select("service_type", "bucket", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"))
    )


def _grid(anchor: DataFrame, name_a: str, values_a: list, name_b: str, values_b: list) -> DataFrame:
    """All (a, b) combinations of two fixed value lists, as a small DataFrame in the anchor's session."""
    spark = anchor.sparkSession
    return spark.range(1).select(
        F.explode(F.array(*[F.lit(v) for v in values_a])).alias(name_a)
    ).select(name_a, F.explode(F.array(*[F.lit(v) for v in values_b])).alias(name_b))


def passenger_count_distribution(trips: DataFrame) -> DataFrame:
    """Trips per service and conformed passenger count (NULL and 0 are separate groups)."""
    return trips.groupBy("service_type", "passenger_count").agg(F.count(F.lit(1)).alias("trips"))


def rolling_7day_trips(trips: DataFrame) -> DataFrame:
    """Daily trips per service and the total over that day and the six calendar days before."""
    daily = trips.groupBy("service_type", "trip_date").agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("service_type").orderBy(F.unix_date("trip_date")).rangeBetween(-6, 0)
    return daily.select("service_type", "trip_date", "trips", F.sum("trips").over(w).cast("bigint").alias("trips_7d"))


def cumulative_daily_revenue(trips: DataFrame) -> DataFrame:
    """Daily revenue per service and its running total from the earliest pickup date."""
    daily = trips.groupBy("service_type", "trip_date").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("revenue")
    )
    w = Window.partitionBy("service_type").orderBy("trip_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("service_type", "trip_date", "revenue", F.sum("revenue").over(w).alias("running_revenue"))


def service_daily_pivot(trips: DataFrame) -> DataFrame:
    """One row per day: green and yellow trips (0 when none) and revenue (NULL when no trips)."""
    agg = trips.groupBy("trip_date").agg(
        *[F.count(F.when(F.col("service_type") == s, True)).alias(f"{s}_trips") for s in SERVICES],
        *[
            F.when(F.count(F.when(F.col("service_type") == s, True)) > 0, F.sum(F.when(F.col("service_type") == s, F.col("total_amount")))).alias(
                f"{s}_revenue"
            )
            for s in SERVICES
        ],
    )
    return agg.select("trip_date", "green_trips", "yellow_trips", "green_revenue", "yellow_revenue")


def weekday_weekend_comparison(trips: DataFrame) -> DataFrame:
    """Average daily demand and ticket size on weekdays and weekends, per service.

    Two grouped aggregates: trips per day first, then per day kind, so counting the days
    needs no distinct aggregate over trips.
    """
    kind = F.when(F.dayofweek("trip_date").isin(1, 7), "weekend").otherwise("weekday")
    daily = trips.groupBy("service_type", kind.alias("day_kind"), "trip_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("total_sum"),
        F.count("total_amount").alias("total_n"),
    )
    return (
        daily.groupBy("service_type", "day_kind")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.sum("trips").cast("bigint").alias("trips"),
            (F.sum("total_sum") / F.sum("total_n")).alias("mean_total"),
        )
        .select("service_type", "day_kind", "days", "trips", (F.col("trips") / F.col("days")).alias("trips_per_day"), "mean_total")
    )


def negative_amount_trips(trips: DataFrame) -> DataFrame:
    """Kept trips with a negative fare or total (voids, refunds) per service and payment type."""
    return (
        trips.where((F.col("fare_amount") < 0) | (F.col("total_amount") < 0))
        .groupBy("service_type", "payment_type")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("fare_amount").alias("fare_sum"),
            F.sum("total_amount").alias("total_sum"),
        )
    )


def rate_code_summary(valid_with_rate: DataFrame) -> DataFrame:
    """Trips and mean fare per service and integer rate code (NULL and 99 kept as groups).

    Input: valid trips carrying a ``rate_code`` column.
    """
    return valid_with_rate.groupBy("service_type", "rate_code").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("mean_fare")
    )


def green_trip_type_summary(green_with_type: DataFrame) -> DataFrame:
    """Daily street-hail versus dispatched green trips with mean total.

    Input: valid green trips carrying the raw ``trip_type`` column.
    """
    kind = (
        F.when(F.col("trip_type") == 1, "street_hail").when(F.col("trip_type") == 2, "dispatch").otherwise("unknown")
    )
    return (
        green_with_type.select("trip_date", kind.alias("trip_kind"), "total_amount")
        .groupBy("trip_date", "trip_kind")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("mean_total"))
    )


def store_and_forward_share(valid_with_flag: DataFrame) -> DataFrame:
    """Per service and day: trips, trips held in the vehicle before sending, and unknown flags.

    The flag is read with surrounding white space removed and case ignored.
    """
    flag = F.upper(strip(F.col("store_and_fwd_flag")))
    return valid_with_flag.groupBy("service_type", "trip_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(flag == "Y", True)).alias("held_trips"),
        F.count(F.when(flag.isNull() | ~flag.isin("Y", "N"), True)).alias("unknown_trips"),
    )


def missing_dispatch_details(valid_with_dispatch: DataFrame) -> DataFrame:
    """Per service, day and vendor: trips and trips sent without passenger count, rate code and flag."""
    missing = (
        F.col("passenger_count").isNull() & F.col("rate_code_raw").isNull() & F.col("store_and_fwd_flag").isNull()
    )
    return valid_with_dispatch.groupBy("service_type", "trip_date", "vendor_id").agg(
        F.count(F.lit(1)).alias("trips"), F.count(F.when(missing, True)).alias("missing_trips")
    )


def airport_trip_summary(zone_trips: DataFrame, zones: DataFrame, zone_rows: int) -> DataFrame:
    """Daily trips from and to airport zones per service, with mean total and distance.

    A zone is an airport when its service_zone, trimmed and ignoring case, is ``airports``.
    A trip from an airport counts as ``from_airport`` even when it also ends at one.
    """
    airports = zones.where(F.lower(strip(F.col("service_zone"))) == "airports").select("location_id")
    pu = airports.select(F.col("location_id").alias("pickup_location_id"), F.lit(True).alias("pu_airport"))
    do = airports.select(F.col("location_id").alias("dropoff_location_id"), F.lit(True).alias("do_airport"))
    flagged = size_checked_join(zone_trips, pu, "pickup_location_id", "left", dim_rows=zone_rows)
    flagged = size_checked_join(flagged, do, "dropoff_location_id", "left", dim_rows=zone_rows)
    direction = F.when(F.col("pu_airport"), "from_airport").when(F.col("do_airport"), "to_airport")
    return (
        flagged.select("service_type", "trip_date", direction.alias("direction"), "total_amount", "trip_distance")
        .where(F.col("direction").isNotNull())
        .groupBy("service_type", "trip_date", "direction")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("total_amount").alias("mean_total"),
            F.avg("trip_distance").alias("mean_distance"),
        )
    )


def _norm_borough(col: F.Column) -> F.Column:
    return F.lower(strip(col))


def _zone_names(zones: DataFrame, prefix: str) -> DataFrame:
    return zones.select(
        F.col("location_id").alias(f"{prefix}_location_id"),
        F.col("borough").alias(f"{prefix}_borough"),
        F.col("zone").alias(f"{prefix}_zone"),
    )


def pickup_zone_trips(zone_trips: DataFrame, zones: DataFrame, zone_rows: int) -> DataFrame:
    """Trips, passengers, revenue and mean distance per service and pickup zone, with zone names."""
    per_zone = zone_trips.groupBy("service_type", "pickup_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("passenger_count").cast("bigint").alias("passengers"),
        F.sum("total_amount").alias("revenue"),
        F.avg("trip_distance").alias("mean_distance"),
    )
    named = size_checked_join(per_zone, _zone_names(zones, "pickup"), "pickup_location_id", "left", dim_rows=zone_rows)
    return named.select(
        "service_type",
        "pickup_location_id",
        F.col("pickup_borough").alias("borough"),
        F.col("pickup_zone").alias("zone"),
        "trips",
        "passengers",
        "revenue",
        "mean_distance",
    )


def borough_trip_summary(zone_trips: DataFrame, zones: DataFrame, zone_rows: int) -> DataFrame:
    """Trips, revenue and mean distance per service and pickup borough (trimmed, lower case).

    Trips are first reduced to one row per service and pickup zone; only those rows are
    joined to the zone names and regrouped by borough.
    """
    per_zone = zone_trips.groupBy("service_type", "pickup_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("trip_distance").alias("distance_sum"),
        F.count("trip_distance").alias("distance_n"),
    )
    named = size_checked_join(per_zone, _zone_names(zones, "pickup"), "pickup_location_id", "left", dim_rows=zone_rows)
    return (
        named.groupBy("service_type", _norm_borough(F.col("pickup_borough")).alias("borough"))
        .agg(
            F.sum("trips").cast("bigint").alias("trips"),
            F.sum("revenue").alias("revenue"),
            (F.sum("distance_sum") / F.sum("distance_n")).alias("mean_distance"),
        )
    )


def fare_per_mile_by_borough(zone_trips: DataFrame, zones: DataFrame, zone_rows: int) -> DataFrame:
    """Fare per mile (sum of fares over sum of miles) per service and pickup borough."""
    per_zone = (
        zone_trips.where(above(F.col("trip_distance"), 0) & above(F.col("fare_amount"), 0))
        .groupBy("service_type", "pickup_location_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("fare_amount").alias("fare_sum"),
            F.sum("trip_distance").alias("distance_sum"),
        )
    )
    named = size_checked_join(per_zone, _zone_names(zones, "pickup"), "pickup_location_id", "left", dim_rows=zone_rows)
    return (
        named.groupBy("service_type", _norm_borough(F.col("pickup_borough")).alias("borough"))
        .agg(
            F.sum("trips").cast("bigint").alias("trips"),
            (F.sum("fare_sum") / F.sum("distance_sum")).alias("fare_per_mile"),
        )
    )


def zone_pair_flows(zone_trips: DataFrame) -> DataFrame:
    """Origin-destination matrix: trips, mean distance and mean total per zone pair."""
    return zone_trips.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("trip_distance").alias("mean_distance"),
        F.avg("total_amount").alias("mean_total"),
    )


def borough_pair_flows(zone_trips: DataFrame, zones: DataFrame, zone_rows: int) -> DataFrame:
    """Trips and mean distance between pickup and dropoff boroughs (trimmed, lower case)."""
    pairs = zone_trips.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_distance").alias("distance_sum"),
        F.count("trip_distance").alias("distance_n"),
    )
    named = size_checked_join(pairs, _zone_names(zones, "pickup"), "pickup_location_id", "left", dim_rows=zone_rows)
    named = size_checked_join(named, _zone_names(zones, "dropoff"), "dropoff_location_id", "left", dim_rows=zone_rows)
    return named.groupBy(
        _norm_borough(F.col("pickup_borough")).alias("from_borough"),
        _norm_borough(F.col("dropoff_borough")).alias("to_borough"),
    ).agg(
        F.sum("trips").cast("bigint").alias("trips"),
        (F.sum("distance_sum") / F.sum("distance_n")).alias("mean_distance"),
    )


def daily_borough_revenue(zone_trips: DataFrame, zones: DataFrame, zone_rows: int) -> DataFrame:
    """Gold trips, revenue and tips per service, pickup date and pickup borough (trimmed, lower case).

    Trips are reduced to one row per service, day and pickup zone before the zone names are
    joined, then regrouped by borough; NULL (unknown or NULL zone) is its own borough.
    """
    per_zone = zone_trips.groupBy("service_type", "trip_date", "pickup_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("tip_amount").alias("tips"),
    )
    named = size_checked_join(per_zone, _zone_names(zones, "pickup"), "pickup_location_id", "left", dim_rows=zone_rows)
    return named.groupBy("service_type", "trip_date", _norm_borough(F.col("pickup_borough")).alias("borough")).agg(
        F.sum("trips").cast("bigint").alias("trips"),
        F.sum("revenue").alias("revenue"),
        F.sum("tips").alias("tips"),
    )


def legacy_payment_summary(legacy_trips: DataFrame) -> DataFrame:
    """Trips, tips and revenue per payment kind of the older layout (trimmed, upper case)."""
    return (
        legacy_trips.groupBy(F.upper(strip(F.col("payment_type"))).alias("payment_kind"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("tip_amount").alias("tip_sum"),
            F.sum("total_amount").alias("total_sum"),
        )
    )


def legacy_coordinate_quality(legacy_with_coords: DataFrame) -> DataFrame:
    """Daily legacy trips whose meter recorded no position at pickup, dropoff or both.

    A position is missing when longitude and latitude are both 0.0 or either is NULL.
    """

    def missing(lon: str, lat: str) -> F.Column:
        return F.col(lon).isNull() | F.col(lat).isNull() | ((F.col(lon) == 0) & (F.col(lat) == 0))

    pu = missing("start_lon", "start_lat")
    do = missing("end_lon", "end_lat")
    return legacy_with_coords.groupBy("trip_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(pu, True)).alias("no_pickup_fix"),
        F.count(F.when(do, True)).alias("no_dropoff_fix"),
        F.count(F.when(pu & do, True)).alias("no_fix"),
    )


def legacy_vs_modern_yellow(legacy_trips: DataFrame, modern_yellow: DataFrame, old_year: int = 2009, new_year: int = 2024) -> DataFrame:
    """January demand and mean fare day by day, older layout's year against the modern year.

    All 31 days appear; trips are 0 and mean fares NULL on days without trips.
    """

    def january(trips: DataFrame, year: int, suffix: str) -> DataFrame:
        return (
            trips.where((F.year("pickup_ts") == year) & (F.month("pickup_ts") == 1))
            .groupBy(F.dayofmonth("pickup_ts").alias("day_of_month"))
            .agg(F.count(F.lit(1)).alias(f"trips_{suffix}"), F.avg("fare_amount").alias(f"mean_fare_{suffix}"))
        )

    # Both sides have at most 31 rows (one per day of January), so broadcasting them is bounded.
    days = legacy_trips.sparkSession.range(1, 32).select(F.col("id").cast("int").alias("day_of_month"))
    out = days.join(F.broadcast(january(legacy_trips, old_year, "old")), "day_of_month", "left")
    out = out.join(F.broadcast(january(modern_yellow, new_year, "new")), "day_of_month", "left")
    return out.select(
        "day_of_month",
        F.coalesce("trips_old", F.lit(0)).cast("bigint").alias("trips_old"),
        F.coalesce("trips_new", F.lit(0)).cast("bigint").alias("trips_new"),
        "mean_fare_old",
        "mean_fare_new",
    )


def month_range(month: str) -> tuple[F.Column, F.Column]:
    """Wall-clock bounds ``[start, end)`` of a ``YYYY-MM`` landing month."""
    start = F.to_timestamp_ntz(F.lit(f"{month}-01 00:00:00"))
    return start, start + F.expr("INTERVAL 1 MONTH")


def hourly_counts(trips: DataFrame, month: str) -> DataFrame:
    """Trips per service and pickup hour of the landing month, every hour present (0 when empty).

    Trips are counted per hour first; the hour grid (one row per service and hour of the
    month, 744 for January) is built from the month alone and joined to those counts.
    """
    start, end = month_range(month)
    in_month = trips.where((F.col("pickup_ts") >= start) & (F.col("pickup_ts") < end))
    counts = in_month.groupBy(
        "service_type", (F.to_date("pickup_ts").cast("timestamp_ntz") + F.make_interval(hours=F.hour("pickup_ts"))).alias("hour_start")
    ).agg(F.count(F.lit(1)).alias("trips"))
    hours = (
        trips.sparkSession.range(1)
        .select(F.explode(F.array(*[F.lit(s) for s in SERVICES])).alias("service_type"))
        .select(
            "service_type",
            F.explode(F.sequence(start, end - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))).alias("hour_start"),
        )
    )
    return hours.join(counts, ["service_type", "hour_start"], "left").select(
        "service_type", "hour_start", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips")
    )


def hourly_demand_anomalies(trips: DataFrame, month: str, threshold: float = 3.0) -> DataFrame:
    """Pickup hours of the landing month whose trip count is far from the usual for that weekday and hour.

    Every hour of the month appears for each service (0 when empty). ``mean_trips`` is the
    mean of the month's hours with the same weekday and hour of day. Its differences from
    ``trips`` have one standard deviation per service, over all hours of the month; hours
    more than ``threshold`` of them from their mean are returned.
    """
    filled = hourly_counts(trips, month)
    slot = Window.partitionBy("service_type", F.weekday("hour_start"), F.hour("hour_start"))
    usual = filled.withColumn("mean_trips", F.avg("trips").over(slot))
    off = F.col("trips") - F.col("mean_trips")
    scored = usual.withColumn("sd", F.stddev_pop(off).over(Window.partitionBy("service_type"))).where("sd > 0")
    return scored.select("service_type", "hour_start", "trips", "mean_trips", (off / F.col("sd")).alias("z")).where(F.abs("z") > threshold)


def hourly_demand_outliers(trips: DataFrame, month: str, threshold: float = 3.0) -> DataFrame:
    """Pickup hours of the landing month far from the other hours of the same weekday and hour.

    Like :func:`hourly_demand_anomalies`, but each hour is compared with the mean and sample
    standard deviation of the *other* hours in its weekday-hour slot (leave one out), so a
    single spike does not inflate its own baseline; with only 4 or 5 hours per slot in a
    month, a z-score against a baseline that includes the hour itself can never pass 3.
    Slots need at least three hours; hours whose baseline has no spread are not flagged.
    The slot sums are window aggregates over the month's hourly counts (744 rows per service).
    """
    filled = hourly_counts(trips, month)
    slot = Window.partitionBy("service_type", F.weekday("hour_start"), F.hour("hour_start"))
    x = F.col("trips").cast("double")
    n = F.count(F.lit(1)).over(slot) - 1
    total = F.sum(x).over(slot) - x
    squares = F.sum(x * x).over(slot) - x * x
    scored = filled.select(
        "service_type",
        "hour_start",
        "trips",
        n.alias("n"),
        (total / n).alias("baseline_trips"),
        ((squares - total * total / n) / (n - 1)).alias("var"),
    )
    return (
        scored.where((F.col("n") >= 2) & (F.col("var") > 1e-9))
        .select(
            "service_type",
            "hour_start",
            "trips",
            "baseline_trips",
            ((F.col("trips") - F.col("baseline_trips")) / F.sqrt("var")).alias("z"),
        )
        .where(F.abs("z") > threshold)
    )


#: Reporting levels from the top down, each with the column that it adds to those above.
LEVELS = {"total": None, "service": "service_type", "day": "trip_date", "borough": "pickup_borough", "zone": "pickup_location_id"}


def trip_totals_by_level(zone_trips: DataFrame, zones: DataFrame, n_zones: int) -> DataFrame:
    """Trips and revenue of every reporting level, from the grand total to a day's zones.

    Columns below a row's ``level`` are NULL; a NULL at or above it is a group of its own, such as
    the trips without a borough. Trips are summed per zone and day before boroughs are looked up,
    and all levels come from that one pass over them.
    """
    daily = zone_trips.groupBy("service_type", "trip_date", "pickup_location_id").agg(
        F.count("*").alias("trips"), F.sum("total_amount").alias("revenue")
    )
    names = zones.select(F.col("location_id").alias("pickup_location_id"), F.lower(strip(F.col("borough"))).alias("pickup_borough"))
    daily = size_checked_join(daily, names, "pickup_location_id", "left", dim_rows=n_zones)
    columns = [column for column in LEVELS.values() if column]
    # Each column that is summed over sets one more of the lowest bits of the grouping id.
    level = F.element_at(F.array(*map(F.lit, LEVELS)), F.lit(len(LEVELS)) - F.bit_count(F.grouping_id()))
    return daily.rollup(*columns).agg(level.alias("level"), F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue")).select(
        "level", *columns, "trips", "revenue"
    )
