"""Where cabs find their next fare, and how long it takes to get from one zone to another."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilake.functions.columns import minutes_between
from taxilake.operators.conform import Target, conform
from taxilake.operators.graph import Stash
from taxilake.plans import silver

EARTH_RADIUS = 6_371_000.0
_METRES_PER_DEGREE = math.pi * EARTH_RADIUS / 180


def great_circle(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Metres between two positions in degrees, on a sphere."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _row(lat: Column, metres: float) -> Column:
    """Number of the band of latitude, ``metres`` high, that holds a position."""
    return F.floor(lat / (metres / _METRES_PER_DEGREE)).cast("int")


def _columns(row: Column, metres: float, inner: bool) -> Column:
    """How many cells a band is cut into, each about ``metres`` wide.

    With ``inner``, no cell is wider than that anywhere in the band.
    """
    height = metres / _METRES_PER_DEGREE
    near, far = F.least(F.abs(row), F.abs(row + 1)) * height, F.greatest(F.abs(row), F.abs(row + 1)) * height
    round_earth = 360 * F.cos(F.radians(near if inner else F.least(far, F.lit(90.0)))) / height
    return F.greatest(F.ceil(round_earth) if inner else F.floor(round_earth), F.lit(1)).cast("int")


def _cell(lon: Column, columns: Column) -> Column:
    return F.floor(F.pmod(lon + 180, F.lit(360.0)) * columns / 360).cast("int")


def legacy_turnarounds(legacy: DataFrame, metres: float = 500.0, minutes: int = 15) -> DataFrame:
    """Dropoffs per hour of the older feed, and how many were followed by a pickup nearby soon after.

    ``legacy`` is the raw feed; repeated rows count once. Positions without a fix (both coordinates
    0, or one missing) are left out. A dropoff is followed if another trip's pickup lies at most
    ``metres`` away and at most ``minutes`` later.

    Most dropoffs are settled by their own small cell of the map: the next pickup there is near
    enough wherever it is, and one sorted pass finds it. Only the others are joined to the pickups
    of the cells around them, so busy places cause no large join.
    """
    at = {f"{end}_{axis}": f"{name}_{axis.title()}" for end, name in (("from", "Start"), ("to", "End")) for axis in ("lon", "lat")}
    columns = legacy.columns
    # A hash leaves out NULLs, so they are marked.
    identity = F.xxhash64(*columns, *(F.col(c).isNull() for c in columns))
    trips = conform(
        legacy.distinct().withColumn("trip", identity), silver.YELLOW_LEGACY,
        [Target("trip", "trip"), *(Target(name, source, "double") for name, source in at.items())],
    )
    micros = lambda ts: F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), ts)
    event = lambda end, ts: trips.select(
        "trip", F.col(ts).alias("ts"), micros(F.col(ts)).alias("at"), F.col(f"{end}_lon").alias("lon"), F.col(f"{end}_lat").alias("lat"),
        (F.col("pickup_ts") >= F.col("dropoff_ts")).alias("own_follows"),
    ).where("lon IS NOT NULL AND lat IS NOT NULL AND NOT (lon = 0 AND lat = 0)")
    dropoffs, pickups = event("to", "dropoff_ts"), event("from", "pickup_ts")
    wait = minutes * 60_000_000

    # In a cell with sides of 0.6 times the distance, any two positions are near enough.
    def settled(events: DataFrame, is_pickup: bool) -> DataFrame:
        row = _row(F.col("lat"), 0.6 * metres)
        slots = F.array_distinct(F.array(F.col("at") - (wait if is_pickup else 0), F.col("at")))
        slot = F.array_distinct(F.transform(slots, lambda t: F.floor(t / (4 * wait))))
        return events.withColumns({"row": row, "is_pickup": F.lit(is_pickup), "slot": F.explode(slot)}).withColumn(
            "cell", _cell(F.col("lon"), _columns(F.col("row"), 0.6 * metres, inner=True))
        )

    later = Window.partitionBy("row", "cell", "slot").orderBy(F.desc("at"), F.desc("is_pickup")).rowsBetween(Window.unboundedPreceding, 0)
    next_pickup = F.last(F.when(F.col("is_pickup"), F.col("at")), ignorenulls=True).over(later)
    # A trip that ends before it begins would follow itself; it is left to the join.
    quick = F.coalesce((next_pickup - F.col("at") <= wait) & ~F.col("own_follows"), F.lit(False))
    marked = settled(dropoffs, False).unionByName(settled(pickups, True)).withColumn("quick", quick).where("NOT is_pickup")
    marked = Stash(legacy.sparkSession)(marked.select("trip", "ts", "at", "lon", "lat", "quick"))

    height = metres / _METRES_PER_DEGREE * 1.000001
    reach = F.least(F.lit(180.0), F.coalesce(
        F.degrees(F.asin(F.try_divide(F.lit(math.sin(math.radians(height))), F.cos(F.radians("lat"))))), F.lit(180.0)
    ))
    reach = F.when(F.isnan(reach), 180.0).otherwise(reach)
    band = F.floor(F.col("lat") / height).cast("int")
    width = lambda row: _columns(row, metres * 1.000001, inner=False)
    around = (
        marked.where("NOT quick")
        .withColumns({"reach": reach, "row": F.explode(F.sequence(band - 1, band + 1))})
        .withColumn("n", width(F.col("row")))
        .withColumn("side", F.explode(F.sequence(
            F.floor((F.col("lon") + 180 - F.col("reach")) * F.col("n") / 360), F.floor((F.col("lon") + 180 + F.col("reach")) * F.col("n") / 360)
        )))
        .withColumns({"cell": F.pmod("side", "n").cast("int"), "slot": F.explode(F.array(F.floor(F.col("at") / wait), F.floor(F.col("at") / wait) + 1))})
    )
    here = pickups.select(
        F.col("trip").alias("other"), F.col("at").alias("picked"), F.col("lon").alias("lon2"), F.col("lat").alias("lat2"), band.alias("row")
    ).withColumns({"cell": _cell(F.col("lon2"), width(F.col("row"))), "slot": F.floor(F.col("picked") / wait)})
    a, b = around.alias("a"), here.alias("b")
    near = (
        (F.col("a.row") == F.col("b.row")) & (F.col("a.cell") == F.col("b.cell")) & (F.col("a.slot") == F.col("b.slot"))
        & (F.col("picked") - F.col("at")).between(0, wait)
        & (F.col("trip") != F.col("other"))
        & (great_circle(F.col("lon"), F.col("lat"), F.col("lon2"), F.col("lat2")) <= metres)
    )
    joined = a.join(b, near, "left_semi").select("trip", "ts").distinct()
    hour = (F.to_date("ts").cast("timestamp_ntz") + F.make_interval(hours=F.hour("ts"))).alias("dropoff_hour")
    counts = marked.select(hour, F.lit(1).alias("dropoffs"), F.col("quick").cast("int").alias("followed"))
    return counts.union(joined.select(hour, F.lit(0), F.lit(1))).groupBy("dropoff_hour").agg(
        F.sum("dropoffs").alias("dropoffs"), F.sum("followed").alias("followed")
    )


def zone_travel_times(zone_trips: DataFrame) -> DataFrame:
    """Median minutes between zones, and the fastest way by any chain of zones.

    Trips that don't end after they start, or without a zone, are left out. Trips are reduced to
    one link per pair of zones first. Each round then joins every known way with every other that
    begins where it ends, which doubles the links a way can have, until no way gets faster.
    """
    stash = Stash(zone_trips.sparkSession)
    ends = ["pickup_location_id", "dropoff_location_id"]
    direct = stash(
        zone_trips.where("dropoff_ts > pickup_ts AND pickup_location_id <> dropoff_location_id")
        .groupBy(*ends)
        .agg(F.median(minutes_between(F.col("pickup_ts"), F.col("dropoff_ts"))).alias("direct_minutes"))
    )
    ways = direct.select(*ends, F.col("direct_minutes").alias("minutes"), F.lit(True).alias("faster"))
    while not ways.where("faster").isEmpty():
        first = ways.select("pickup_location_id", F.col("dropoff_location_id").alias("via"), F.col("minutes").alias("before"))
        second = ways.select(F.col("pickup_location_id").alias("via"), "dropoff_location_id", F.col("minutes").alias("after"))
        longer = first.join(second, "via").where("pickup_location_id <> dropoff_location_id")
        offers = longer.select(*ends, (F.col("before") + F.col("after")).alias("minutes"), F.lit(None).cast("double").alias("old"))
        best = offers.union(ways.select(*ends, "minutes", F.col("minutes").alias("old"))).groupBy(*ends).agg(
            F.min("minutes").alias("minutes"), F.max("old").alias("old")
        )
        # Sums of the same links in another order may differ in their last digits.
        faster = F.coalesce(F.col("minutes") < F.col("old") * (1 - 1e-12), F.lit(True))
        ways = stash(best.select(*ends, "minutes", faster.alias("faster")))
    return ways.join(direct, ends, "left").select(*ends, "direct_minutes", F.col("minutes").alias("fastest_minutes"))
