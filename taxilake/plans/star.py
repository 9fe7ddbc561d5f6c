"""The trip star: one fact table for all feeds, with shared zone, date and payment keys.

Reporting tools join ``fact_trips`` to ``dim_zone``, ``dim_date`` and ``dim_payment``. Every key of
a trip occurs exactly once in its dimension, so inner joins lose no trip and repeat none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.functions.columns import strip
from taxilake.operators.conform import union_by_name
from taxilake.operators.joins import size_checked_join
from taxilake.plans import silver
from taxilake.sources.catalog import Layout, ensure_schemas, overwrite_together, scan_table

#: The key of trips whose zone is missing or not in the lookup.
NO_ZONE = -1
#: Payment codes of the modern feeds and what they mean; 0 also stands for missing and other text.
PAYMENTS = {0: "unknown", 1: "credit", 2: "cash", 3: "no charge", 4: "dispute"}
_MEASURES = ("passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount")


def _legacy_payment(text: Column) -> Column:
    key = F.lit(0)
    for code, name in PAYMENTS.items():
        key = F.when(F.lower(strip(text)) == name, code).otherwise(key)
    return key


def dim_zone(lookup: DataFrame) -> DataFrame:
    """``zone_key`` and names of every zone of the lookup, and one row for trips without a known zone."""
    zones = silver.zone_attributes(lookup).where(F.col("location_id") != NO_ZONE).withColumnRenamed("location_id", "zone_key")
    missing = lookup.sparkSession.range(1).select(F.lit(NO_ZONE).alias("zone_key"))
    return zones.unionByName(missing, allowMissingColumns=True)


def fact_trips(zone_trips: DataFrame, legacy_trips: DataFrame, zones: DataFrame, n_zones: int) -> DataFrame:
    """One row per trip of all feeds: ``service_type``, the four keys and the five measures.

    ``zones`` is :func:`dim_zone` and ``n_zones`` a bound on its rows. Trips are not shuffled
    unless the zones are too many to send to every task.
    """
    modern = F.coalesce(F.col("payment_type").try_cast("double").cast("int"), F.lit(0))
    trips = union_by_name(
        zone_trips.withColumn("payment_key", modern), legacy_trips.withColumn("payment_key", _legacy_payment(F.col("payment_type")))
    )
    for role in ("pickup", "dropoff"):
        known = zones.select(F.col("zone_key").alias(f"{role}_location_id"), F.col("zone_key").alias(f"{role}_zone_key"))
        trips = size_checked_join(trips, known, f"{role}_location_id", "left", dim_rows=n_zones)
    return trips.select(
        "service_type",
        F.date_format("trip_date", "yyyyMMdd").cast("int").alias("date_key"),
        *(F.coalesce(f"{role}_zone_key", F.lit(NO_ZONE)).alias(f"{role}_zone_key") for role in ("pickup", "dropoff")),
        "payment_key",
        *_MEASURES,
    )


def dim_date(facts: DataFrame) -> DataFrame:
    """Calendar columns of every day with trips."""
    day = F.to_date(F.lpad(F.col("date_key").cast("string"), 8, "0"), "yyyyMMdd")
    return facts.select("date_key").distinct().select(
        "date_key",
        day.alias("date"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        (F.weekday(day) + 1).alias("iso_weekday"),
        (F.weekday(day) >= 5).alias("is_weekend"),
    )


def dim_payment(facts: DataFrame) -> DataFrame:
    """Every payment code, with its name if it has one."""
    names = F.create_map(*(F.lit(x) for pair in PAYMENTS.items() for x in pair))
    known = facts.sparkSession.range(len(PAYMENTS)).select(F.col("id").cast("int").alias("payment_key"))
    return facts.select("payment_key").union(known).distinct().select("payment_key", F.try_element_at(names, "payment_key").alias("payment"))


def publish_trip_star(spark: SparkSession, layout: Layout) -> DataFrame:
    """Fill the gold schema with the star from the bronze feeds and return the fact table.

    All four tables change together: a stop at any point leaves four that belong together, and a
    rerun replaces them all.
    """
    ensure_schemas(spark, layout, ("gold",))
    bronze = lambda name: scan_table(spark, layout.bronze_table(name))
    lookup = bronze("taxi_zone_lookup")
    n_zones = lookup.count() + 1
    trips = silver.zone_trips(bronze("green_tripdata"), bronze("yellow_tripdata"))
    legacy = silver.conform_yellow_legacy(bronze("yellow_tripdata_legacy"))
    zones, facts = layout.gold_table("dim_zone"), layout.gold_table("fact_trips")
    overwrite_together(
        spark,
        {
            zones: lambda _: dim_zone(lookup),
            facts: lambda stored: fact_trips(trips, legacy, stored[zones], n_zones),
            layout.gold_table("dim_date"): lambda stored: dim_date(stored[facts]),
            layout.gold_table("dim_payment"): lambda stored: dim_payment(stored[facts]),
        },
        layout.gold_table("trip_star_version"),
    )
    return scan_table(spark, facts)
