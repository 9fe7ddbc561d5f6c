"""Fitted relationships between trip fields."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilake.functions.columns import minutes_between, row_draw
from taxilake.functions.rules import above
from taxilake.plans.silver import TRIP_COLUMNS


def fare_distance_fit(trips: DataFrame, max_distance: float = 100.0) -> DataFrame:
    """Ordinary least-squares line ``fare = intercept + slope * distance`` per service.

    Uses trips with a positive fare and ``0 < distance <= max_distance``. Spark's ``regr_*``
    aggregates keep running moments per task and merge them, so the fit is one pass over
    the trips with no shuffle of trip rows. ``r2`` is 1 - residual / total sum of squares.
    """
    used = trips.where(
        above(F.col("fare_amount"), 0) & above(F.col("trip_distance"), 0) & (F.col("trip_distance") <= max_distance)
    )
    y, x = F.col("fare_amount"), F.col("trip_distance")
    return used.groupBy("service_type").agg(
        F.regr_count(y, x).alias("n"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_r2(y, x).alias("r2"),
    )


# Learned models ------------------------------------------------------------------------------
#
# Training rows exclude NaN values (a NaN feature or label would poison the fit); distances
# above 100 miles are excluded as absurd. Training uses Spark ML estimators, which fit from
# per-partition statistics (gradients, moments, cluster sums) merged across tasks; no trip
# rows are collected. Zone ids and time slots are one-hot encoded, so a zone's effect is
# learned from all of its trips. Held-out trips are drawn with a seeded random split and
# returned whole with their predictions.

HELD_OUT = 0.2
SEED = 7
# Longer distances are meter faults; they count as this many miles.
MAX_MILES = 100.0
# What the models read of a trip.
INPUTS = ("miles", "pickup_hour", "pickup_weekday", "pu_id", "do_id")


def _time_and_zone_features(trips: DataFrame) -> DataFrame:
    """Distance within bounds, pickup hour and weekday, and zone ids as text for the indexer."""
    return trips.withColumns(
        {
            "miles": F.least(F.greatest(F.col("trip_distance"), F.lit(0.0)), F.lit(MAX_MILES)),
            "pickup_hour": F.hour("pickup_ts").cast("double"),
            "pickup_weekday": F.weekday("pickup_ts").cast("double"),
            "pu_id": F.col("pickup_location_id").cast("string"),
            "do_id": F.col("dropoff_location_id").cast("string"),
        }
    )


def _zone_indexer(known: DataFrame) -> StringIndexerModel:
    """Numbers the ids of ``known`` (``location_id``); all other ids share one more number."""
    ids = known.select(*[F.col("location_id").cast("string").alias(c) for c in ("pu_id", "do_id")])
    indexer = StringIndexer(
        inputCols=["pu_id", "do_id"], outputCols=["pu_zone", "do_zone"], handleInvalid="keep", stringOrderType="alphabetAsc"
    )
    return indexer.fit(ids)


def _encoder() -> OneHotEncoder:
    return OneHotEncoder(
        inputCols=["pickup_hour", "pickup_weekday", "pu_zone", "do_zone"],
        outputCols=["hour_vec", "weekday_vec", "pu_vec", "do_vec"],
        handleInvalid="keep",
        dropLast=False,
    )


def _fit(pipeline: Pipeline, train: DataFrame):
    """Fit a pipeline on a training set cached (memory, then disk) for the iterations of the fit."""
    cached = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(cached)
    finally:
        cached.unpersist()


def _split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Seeded train / held-out split.

    The side is a hash of the row's values, so it is the same under any file split and a
    repeated row never stands on both sides.
    """
    drawn = row_draw(rows, SEED)
    return rows.where(drawn >= HELD_OUT), rows.where(drawn < HELD_OUT)


def _number(*names: str) -> Column:
    """True where every named column holds a number that a model can use."""
    ok = F.lit(True)
    for name in names:
        ok = ok & F.col(name).isNotNull() & ~F.isnan(name) & (F.abs(name) < float("inf"))
    return ok


def _located() -> Column:
    return F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull() & F.col("pickup_ts").isNotNull()


def fare_prediction_model(zone_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Linear model of the fare from distance, pickup hour and weekday, and both zones.

    ``zones`` is the zone dimension; trips from zones outside it share one effect. Trained on
    trips with a positive fare and ``0 < distance <= 100``; returns every held-out trip that
    has a distance, a pickup time and both zones, with ``predicted_fare``.
    """
    rows = _time_and_zone_features(zone_trips.where(_located() & _number("trip_distance")))
    train, held_out = _split(rows)
    train = train.where(_number("fare_amount") & (F.col("fare_amount") > 0) & (F.col("trip_distance") > 0) & (F.col("trip_distance") <= MAX_MILES))
    pipeline = Pipeline(
        stages=[
            _zone_indexer(zones),
            _encoder(),
            VectorAssembler(inputCols=["miles", "hour_vec", "weekday_vec", "pu_vec", "do_vec"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="fare_amount", predictionCol="predicted_fare", regParam=0.01),
        ]
    )
    model = _fit(pipeline, train.select("fare_amount", *INPUTS))
    return model.transform(held_out).select(*TRIP_COLUMNS, "predicted_fare")


def trip_duration_model(zone_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Linear model of trip minutes from distance, pickup hour and weekday, and both zones.

    Trained on trips lasting more than 0 and at most 180 minutes with ``0 < distance <= 100``;
    returns every held-out trip that has a distance, a pickup time and both zones, however
    long it took, with ``minutes`` and ``predicted_minutes``.
    """
    timed = zone_trips.withColumn("minutes", minutes_between(F.col("pickup_ts"), F.col("dropoff_ts")))
    rows = _time_and_zone_features(timed.where(_located() & _number("trip_distance")))
    train, held_out = _split(rows)
    train = train.where((F.col("minutes") > 0) & (F.col("minutes") <= 180) & (F.col("trip_distance") > 0) & (F.col("trip_distance") <= MAX_MILES))
    pipeline = Pipeline(
        stages=[
            _zone_indexer(zones),
            _encoder(),
            VectorAssembler(inputCols=["miles", "hour_vec", "weekday_vec", "pu_vec", "do_vec"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="minutes", predictionCol="predicted_minutes", regParam=0.01),
        ]
    )
    model = _fit(pipeline, train.select("minutes", *INPUTS))
    return model.transform(held_out).select(*TRIP_COLUMNS, "minutes", "predicted_minutes")


def tip_prediction_classifier(zone_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Logistic model of whether a card-paid trip is tipped, from time, zones, distance and fare.

    Card payments are payment type 1 (green writes it as '1.0'). Trained on trips with a
    positive fare and known zones; returns the held-out trips with ``tipped`` (the label),
    ``tip_probability`` and ``predicted_tipped``.
    """
    card = F.col("payment_type").isin("1", "1.0")
    rows = _time_and_zone_features(
        zone_trips.where(
            card & _located() & (F.col("fare_amount") > 0) & _number("fare_amount", "tip_amount", "trip_distance")
        ).withColumn("tipped", (F.col("tip_amount") > 0).cast("double"))
    )
    train, held_out = _split(rows)
    pipeline = Pipeline(
        stages=[
            _zone_indexer(zones),
            _encoder(),
            VectorAssembler(
                inputCols=["miles", "fare_amount", "hour_vec", "weekday_vec", "pu_vec", "do_vec"], outputCol="features"
            ),
            LogisticRegression(featuresCol="features", labelCol="tipped", predictionCol="predicted_tipped", regParam=0.01),
        ]
    )
    model = _fit(pipeline, train.select("tipped", "fare_amount", *INPUTS))
    scored = model.transform(held_out)
    return scored.select(
        *TRIP_COLUMNS,
        F.col("tipped").cast("int").alias("tipped"),
        vector_to_array(F.col("probability"))[1].alias("tip_probability"),
        F.col("predicted_tipped").cast("int").alias("predicted_tipped"),
    )


def pickup_hotspot_clusters(legacy_with_coords: DataFrame, k: int = 20) -> DataFrame:
    """Cluster legacy pickup positions into ``k`` hotspots (k-means, seeded).

    Trips whose meter recorded no pickup position (both coordinates 0 or either NULL) are
    left out. Returns one row per hotspot: ``hotspot_id``, the centre's longitude and
    latitude and the number of trips assigned to it.
    """
    fixed = legacy_with_coords.where(
        F.col("start_lon").isNotNull()
        & F.col("start_lat").isNotNull()
        & ~((F.col("start_lon") == 0) & (F.col("start_lat") == 0))
    )
    points = (
        VectorAssembler(inputCols=["start_lon", "start_lat"], outputCol="features")
        .transform(fixed)
        .select("features")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        model = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="hotspot_id").fit(points)
    finally:
        points.unpersist()
    # The model holds k centres and the training summary k cluster sizes.
    centres = [
        (i, float(c[0]), float(c[1]), int(n))
        for i, (c, n) in enumerate(zip(model.clusterCenters(), model.summary.clusterSizes))
    ]
    return legacy_with_coords.sparkSession.createDataFrame(
        centres, "hotspot_id int, center_lon double, center_lat double, trips bigint"
    )


def zone_demand_forecast(zone_trips: DataFrame, month: str) -> DataFrame:
    """Forecast hourly pickups per zone for the day after the landing month.

    The forecast for a zone and hour is the mean count of that zone's pickups in the same
    hour on the same weekday over the landing month, hours without pickups counting 0. Every
    zone with a pickup in the month gets all 24 hours; the counts of a zone (24 at most) are
    kept as a map, from which its hours are read.
    """
    start = F.to_timestamp_ntz(F.lit(f"{month}-01 00:00:00"))
    end = start + F.expr("INTERVAL 1 MONTH")
    target_day = F.to_date(end)
    in_month = zone_trips.where(
        (F.col("pickup_ts") >= start) & (F.col("pickup_ts") < end) & F.col("pickup_location_id").isNotNull()
    )
    on_weekday = F.when(F.weekday("pickup_ts") == F.weekday(target_day), True)
    counts = in_month.groupBy(F.col("pickup_location_id").alias("location_id"), F.hour("pickup_ts").alias("hour")).agg(
        F.count(on_weekday).alias("trips")
    )
    zones = counts.groupBy("location_id").agg(F.map_from_entries(F.collect_list(F.struct("hour", "trips"))).alias("by_hour"))
    target = zones.select("location_id", "by_hour", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    # Number of days in the month that fall on the target weekday (4 or 5).
    days_in_month = F.datediff(F.to_date(end), F.to_date(start))
    offset = F.pmod(F.weekday(target_day) - F.weekday(F.to_date(start)), F.lit(7))
    same_weekdays = F.floor((days_in_month - offset - 1) / 7) + 1
    return target.select(
        "location_id",
        (F.to_timestamp_ntz(F.date_format(target_day, "yyyy-MM-dd")) + F.make_interval(hours=F.col("hour"))).alias("hour_start"),
        (F.coalesce(F.try_element_at("by_hour", F.col("hour")), F.lit(0)) / same_weekdays).alias("forecast_trips"),
    )
