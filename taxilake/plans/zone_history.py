"""The zone lookup over time: versions of each zone, and what a later lookup changes in past reports.

Lookups arrive as one file a month; the input holds them one below the other with their
``landing_month``. They have a few hundred rows a month, and the list of months is read to
the driver (one short text per month).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilake.functions.columns import strip
from taxilake.operators.joins import size_checked_join
from taxilake.plans.silver import zone_attributes


def landing_months(lookups: DataFrame) -> list[str]:
    """The months that brought a lookup file, in order."""
    return sorted(r[0] for r in lookups.select("landing_month").where("landing_month is not null").distinct().collect())


def _months(months: list[str]) -> Column:
    return F.array(*map(F.lit, months)).cast("array<string>")


def zone_dimension_history(lookups: DataFrame) -> DataFrame:
    """One row per version of a zone: its texts, with the first and last month they arrived in.

    A version is a run of successive files in which an id keeps its borough, zone and service
    zone exactly. An id missing from a file ends its version. Months without a file don't.
    """
    texts = ["borough", "zone", "service_zone"]
    zones = zone_attributes(lookups, "landing_month").where("landing_month is not null")
    zones = zones.withColumn("nth", F.array_position(_months(landing_months(lookups)), F.col("landing_month")))
    by_id = Window.partitionBy("location_id").orderBy("nth")
    same = F.coalesce(F.lag("nth").over(by_id) == F.col("nth") - 1, F.lit(False))
    for text in texts:
        same &= F.lag(text).over(by_id).eqNullSafe(F.col(text))
    versions = zones.withColumn("new", (~same).cast("int")).withColumn("version", F.sum("new").over(by_id))
    return (
        versions.groupBy("location_id", "version", *texts)
        .agg(F.min("landing_month").alias("first_month"), F.max("landing_month").alias("last_month"))
        .drop("version")
    )


def rezoning_impact(zone_trips: DataFrame, lookups: DataFrame) -> DataFrame:
    """Trips and revenue per pickup borough, by the lookup of the trip's month and by the latest one.

    A trip's own lookup is the last that had arrived by the month of its pickup. Boroughs are
    trimmed and in lower case; NULL where the lookup, the id or its borough is missing. Trips
    are summed per month and zone before they meet the lookups.
    """
    months = landing_months(lookups)
    totals = zone_trips.groupBy(
        F.date_format("pickup_ts", "yyyy-MM").alias("month"), F.col("pickup_location_id").alias("location_id")
    ).agg(F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
    totals = totals.withColumn("own", F.array_max(F.filter(_months(months), lambda m: m <= F.col("month"))))
    totals = totals.withColumn("latest", F.array_max(_months(months)))
    boroughs = zone_attributes(lookups, "landing_month").withColumn("borough", F.lower(strip(F.col("borough"))))
    for which in ("own", "latest"):
        named = boroughs.select(F.col("landing_month").alias(which), "location_id", F.col("borough").alias(f"{which}_borough"))
        totals = size_checked_join(totals, named, [which, "location_id"])
    return totals.groupBy("own_borough", "latest_borough").agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"))
