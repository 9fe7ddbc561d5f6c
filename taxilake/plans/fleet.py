"""How many vehicles the trips need: pickups per zone and hour, trips under way, trips that could be shared."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilake.functions.columns import hours_between
from taxilake.plans.gold import SERVICES, month_range


def _hour_start(ts: F.Column) -> F.Column:
    """The wall-clock hour of ``ts``; ``date_trunc`` would pass through the session's time zone."""
    return F.to_date(ts).cast("timestamp_ntz") + F.make_interval(hours=F.hour(ts))


def zone_hourly_pickups(zone_trips: DataFrame, month: str) -> DataFrame:
    """Pickups per zone for every hour of the month (0 when none), for zones with any pickup in it.

    Trips are counted per zone and hour; a zone's counts (at most one per hour of the month)
    then become a map, from which all its hours are read.
    """
    (start, end), hour = month_range(month), F.expr("INTERVAL 1 HOUR")
    trips = zone_trips.where((F.col("pickup_ts") >= start) & (F.col("pickup_ts") < end) & F.col("pickup_location_id").isNotNull())
    counts = trips.groupBy("pickup_location_id", _hour_start(F.col("pickup_ts")).alias("hour")).agg(F.count("*").alias("trips"))
    zones = counts.groupBy("pickup_location_id").agg(F.map_from_entries(F.collect_list(F.struct("hour", "trips"))).alias("by_hour"))
    hours = zones.withColumn("hour_start", F.explode(F.sequence(start, end - hour, hour)))
    trips = F.coalesce(F.try_element_at("by_hour", F.col("hour_start")), F.lit(0).cast("bigint"))
    return hours.select("pickup_location_id", "hour_start", trips.alias("trips"))


def trips_in_progress(trips: DataFrame, month: str) -> DataFrame:
    """Most and mean number of trips under way in each hour of the month, per service.

    Repeated rows are one trip; trips that don't end after they start are left out. However long
    it lasts, a trip is two changes of the count. The count runs within one minute at a time, from
    0, so a busy hour is shared by many tasks. The trips already under way when a minute begins
    are added afterwards, to one row per minute.
    """
    (start, end), minute = month_range(month), F.expr("INTERVAL 1 MINUTE")
    trips = trips.distinct().where(
        (F.col("dropoff_ts") > F.col("pickup_ts")) & (F.col("dropoff_ts") > start) & (F.col("pickup_ts") < end) & F.col("service_type").isin(*SERVICES)
    )
    change = lambda at, by: F.struct(at.alias("at"), F.lit(by).alias("by"))
    changes = trips.select("service_type", F.inline(F.array(change(F.greatest("pickup_ts", start), 1), change(F.col("dropoff_ts"), -1))))
    # A change by 0 at the start of every minute keeps minutes without any other.
    minutes = trips.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, SERVICES))).alias("service_type"))
    minutes = minutes.select("service_type", F.explode(F.sequence(start, end - minute, minute)).alias("at"), F.lit(0).alias("by"))
    changes = changes.where(F.col("at") < end).union(minutes)
    changes = changes.withColumn("minute", _hour_start(F.col("at")) + F.make_interval(mins=F.minute("at")))
    running = F.sum("by").over(Window.partitionBy("service_type", "minute").orderBy("at"))
    next_minute = F.col("minute") + minute
    by_minute = changes.withColumn("under_way", running).groupBy("service_type", "minute").agg(
        F.sum("by").alias("by"),
        F.max("under_way").alias("peak"),
        F.sum(F.col("by") * hours_between(F.col("at"), next_minute)).alias("hours"),
    )
    earlier = Window.partitionBy("service_type").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("by").over(earlier), F.lit(0))
    found = by_minute.select(
        "service_type",
        _hour_start(F.col("minute")).alias("hour_start"),
        (before + F.col("peak")).alias("peak"),
        (before * hours_between(F.col("minute"), next_minute) + F.col("hours")).alias("hours"),
    )
    found = found.groupBy("service_type", "hour_start").agg(F.max("peak").alias("peak_trips"), F.sum("hours").alias("hours"))
    # Sums of fractions may miss 0 by a rounding error.
    mean = F.when(F.col("peak_trips") > 0, F.col("hours")).otherwise(0.0)
    return found.select("service_type", "hour_start", "peak_trips", mean.alias("mean_trips"))


def shareable_trips(zone_trips: DataFrame) -> DataFrame:
    """Per day and pickup zone: trips, and those with another on the same route within 5 minutes.

    Repeated rows are one trip. Trips are counted per route and pickup time. A busy route is
    compared day by day; times within 5 minutes of midnight are also shown to the other day.
    """
    near = F.expr("INTERVAL 5 MINUTES")
    route = ["pickup_location_id", "dropoff_location_id"]
    times = zone_trips.distinct().dropna(subset=route).groupBy("trip_date", *route, "pickup_ts").agg(F.count("*").alias("trips"))
    at = F.col("pickup_ts")
    days = F.array_distinct(F.array(F.to_date(at - near), F.to_date(at), F.to_date(at + near)))
    seen = times.withColumn("day", F.explode(days))
    by_time = Window.partitionBy(*route, "day").orderBy("pickup_ts")
    close = (F.lag("pickup_ts").over(by_time) >= at - near) | (F.lead("pickup_ts").over(by_time) <= at + near)
    shared = F.when((F.col("trips") > 1) | F.coalesce(close, F.lit(False)), F.col("trips")).otherwise(0)
    marked = seen.withColumn("shared", shared).where(F.col("day") == F.to_date(at))
    return marked.groupBy("trip_date", "pickup_location_id").agg(
        F.sum("trips").alias("trips"), F.sum("shared").alias("shareable_trips")
    )
