"""Approximate statistics and sampling over trips, computed with mergeable sketches.

Spark's ``percentile_approx`` and ``approx_count_distinct`` keep a fixed-size summary per
task (a quantile summary, a HyperLogLog++ sketch) and merge summaries after the shuffle,
so memory per group does not grow with the data, even for a hot zone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilake.functions.columns import row_draw

# Accuracy of percentile_approx: relative rank error is about 1/accuracy (0.1% here).
QUANTILE_ACCURACY = 1000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Size of stored quantile sketches (rank error about 0.5%) and, as a power of two, of stored distinct sketches.
STORED_K, STORED_LG_K = 800, 12


def approx_distance_quantiles(trips: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of trip distance per service (values from the data)."""
    q = F.percentile_approx("trip_distance", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        trips.where(F.col("trip_distance").isNotNull())
        .groupBy("service_type")
        .agg(q.alias("q"))
        .select("service_type", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_fare_quantiles_by_zone(zone_trips: DataFrame) -> DataFrame:
    """Per pickup zone: exact trips and approximate median and 95th percentile of the total."""
    q = F.percentile_approx("total_amount", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        zone_trips.where(F.col("pickup_location_id").isNotNull() & F.col("total_amount").isNotNull())
        .groupBy("pickup_location_id")
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
        .select("pickup_location_id", "trips", F.col("q")[0].alias("p50_total"), F.col("q")[1].alias("p95_total"))
    )


def approx_distinct_routes(zone_trips: DataFrame) -> DataFrame:
    """Estimated number of distinct (pickup, dropoff) zone pairs used each day."""
    pair = F.struct("pickup_location_id", "dropoff_location_id")
    return (
        zone_trips.where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
        .groupBy("trip_date")
        .agg(F.greatest(F.approx_count_distinct(pair, DISTINCT_RSD), F.lit(1)).cast("bigint").alias("routes"))
    )


def heavy_hitter_pickup_zones(zone_trips: DataFrame, share: float = 0.01) -> DataFrame:
    """Pickup zones holding at least ``share`` of all zone trips, with their trip counts.

    Counting per zone is a grouped count with map-side combining: each task holds one
    counter per zone it sees, no more than a frequency sketch would hold, and the counts
    are exact. The total is the sum of the per-zone counts, so the data is read once.
    """
    per_zone = (
        zone_trips.where(F.col("pickup_location_id").isNotNull())
        .groupBy("pickup_location_id")
        .agg(F.count(F.lit(1)).alias("est_trips"))
    )
    # The total is summed over the per-zone rows (one per distinct zone id, a few hundred),
    # so the single window partition holds counters, never trips.
    total = F.sum("est_trips").over(Window.partitionBy())
    return (
        per_zone.withColumn("n", total)
        .where(F.col("est_trips") >= F.lit(share) * F.col("n"))
        .select("pickup_location_id", F.col("est_trips").cast("bigint").alias("est_trips"))
    )


def stratified_trip_sample(
    trips: DataFrame,
    fraction: float = 0.01,
    seed: int = 17,
    fractions: Mapping[str, float] | None = None,
    row_id: str | None = None,
) -> DataFrame:
    """Sample of each service's trips; a fixed seed repeats the sample on the same rows.

    A row is kept with probability ``fraction`` (or ``fractions[service]`` when per-service
    rates are given; services left out are dropped). The choice is a hash of the seed and the
    row's values, so it does not depend on how files are split, and no shuffle is involved.
    Copies of a repeated row are drawn one by one if the column ``row_id``, which is dropped,
    tells them apart; without it they are kept or left out together.
    """
    rate = F.lit(fraction)
    if fractions is not None:
        rate = F.lit(0.0)
        for service, share in fractions.items():
            rate = F.when(F.col("service_type") == service, share).otherwise(rate)
    sample = trips.where(row_draw(trips, seed) < rate)
    return sample if row_id is None else sample.drop(row_id)


def zone_day_summaries(zone_trips: DataFrame) -> DataFrame:
    """Per day and pickup zone: trips, and sketches of the dropoff zones and of the totals.

    The sketches have a bounded size whatever the number of trips. Those of any days or zones can be
    merged, so :func:`summarize_range` answers questions about them without the trips.
    """
    return zone_trips.where(F.col("pickup_location_id").isNotNull()).groupBy("trip_date", "pickup_location_id").agg(
        F.count("*").alias("trips"),
        F.hll_sketch_agg("dropoff_location_id", STORED_LG_K).alias("dropoff_sketch"),
        F.kll_sketch_agg_double("total_amount", STORED_K).alias("total_sketch"),
    )


def summarize_range(summaries: DataFrame, *by: str | Column) -> DataFrame:
    """Answers from stored :func:`zone_day_summaries`, one row per group of ``by``.

    ``trips`` is exact, ``dropoff_zones`` an estimated number of different zones, ``p50_total`` and
    ``p95_total`` are totals that occurred, near the median and the 95th percentile.
    """
    merged = summaries.groupBy(*by).agg(
        F.sum("trips").alias("trips"),
        F.hll_sketch_estimate(F.hll_union_agg("dropoff_sketch")).alias("dropoff_zones"),
        F.kll_merge_agg_double("total_sketch").alias("totals"),
    )
    # An empty sketch has no quantiles.
    known = F.kll_sketch_get_n_double("totals") > 0
    at = lambda rank: F.when(known, F.kll_sketch_get_quantile_double("totals", F.lit(rank)))
    return merged.select("*", at(0.5).alias("p50_total"), at(0.95).alias("p95_total")).drop("totals")
