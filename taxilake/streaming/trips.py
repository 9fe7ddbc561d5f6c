"""Structured Streaming jobs for trips: ingest landing files, conform, aggregate, dedupe, audit.

Every job reads a file stream with a declared schema, keeps its progress (and any state)
in a checkpoint folder, and writes through a sink that commits each micro-batch once:
the file sink's log, or ``foreachBatch`` writes that replace exactly the rows a batch
owns. Running a job again with the same checkpoint after a stop resumes where it left off
and never writes a row twice. ``run`` uses the available-now trigger, so each call
processes everything that has landed and then stops (a scheduled or continuous deployment
would use a processing-time trigger instead).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from taxilake.functions.columns import minutes_between
from taxilake.operators.conform import FeedSpec, union_all_by_name, union_by_name
from taxilake.operators.summary import table_summary
from taxilake.plans import gold, quality, silver

FEED_SPECS = {"green": silver.GREEN, "yellow": silver.YELLOW}
# Files may land long after newer ones (a month re-sent, an archive copied in with its old
# modification time). Spark's file source skips files older than the newest seen by more
# than ``maxFileAge`` (7 days by default), so the limit is raised to keep every file.
MAX_FILE_AGE = "365000d"


def run(writer: DataStreamWriter) -> None:
    """Start a stream with the available-now trigger and wait until it has drained its input."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_files(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path`` (a folder or glob) with a declared schema, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", False).option("maxFileAge", MAX_FILE_AGE)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def ingest_feed(
    spark: SparkSession,
    landing: str,
    service: str,
    schema: StructType,
    target: str,
    checkpoint: str,
    max_files: int | None = None,
) -> None:
    """Append every row of the service's landing files (``<service>_tripdata_*``) to ``target`` once.

    The file source remembers which files it has read and the Parquet sink logs which
    batches it has committed, both under ``checkpoint``; files of other feeds in the same
    folder are ignored.
    """
    stream = read_files(spark, f"{landing.rstrip('/')}/{service}_tripdata_*", schema, max_files)
    run(stream.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint))


def bronze_summary(spark: SparkSession, targets: dict[str, str]) -> DataFrame:
    """Row count and column list of streamed bronze outputs (only committed files are read)."""
    return table_summary({name: spark.read.parquet(path) for name, path in targets.items()})


def conformed_stream(
    spark: SparkSession,
    sources: dict[str, tuple[str, StructType]],
    specs: dict[str, FeedSpec] | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """The union of conformed trip streams, one per bronze source ``{service: (path, schema)}``."""
    specs = specs or FEED_SPECS
    frames = [
        silver.conform(read_files(spark, path, schema, max_files), specs[service])
        for service, (path, schema) in sources.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = union_by_name(out, f)
    return out.select(*silver.TRIP_COLUMNS)


def conform_trips(
    spark: SparkSession,
    sources: dict[str, tuple[str, StructType]],
    target: str,
    checkpoint: str,
    quarantine: tuple[str, str] | None = None,
) -> DataFrame:
    """Conform streamed bronze trips into the combined silver trip folder, each valid row once.

    With ``quarantine = (folder, checkpoint)``, the rows the silver rule drops are written
    there too, mapped like silver rows and tagged with the rules they break, by a second
    stream with its own checkpoint (so either can be restarted on its own).
    """
    run(
        conformed_stream(spark, sources)
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
    )
    if quarantine is not None:
        folder, quarantine_checkpoint = quarantine
        dropped = union_all_by_name(
            [
                quality.quarantine_trips([(read_files(spark, path, schema), FEED_SPECS[service])])
                for service, (path, schema) in sources.items()
            ]
        )
        run(dropped.writeStream.format("parquet").option("path", folder).option("checkpointLocation", quarantine_checkpoint))
    return spark.read.parquet(target)


def dedupe_trips(spark: SparkSession, sources: dict[str, tuple[str, StructType]], target: str, checkpoint: str) -> DataFrame:
    """Conformed trips with resent copies dropped, keeping the first of each distinct row.

    A streaming aggregate over all 13 columns records, per distinct row, the timestamps of
    the first and the latest micro-batch that carried it (``current_timestamp()`` is the
    batch's own timestamp, kept in the offset log, so a replayed batch sees the same value).
    In update mode a batch emits the rows it touched; those whose first and latest batch
    are this one are new and are written. The aggregate combines copies inside each task
    before the shuffle, so even one row resent many times reaches the state store as one
    row per task. The state holds every distinct row, however far apart copies arrive (a
    RocksDB state store provider keeps large state off the JVM heap).
    """
    seen = (
        conformed_stream(spark, sources)
        .withColumn("_batch_ts", F.current_timestamp())
        .groupBy(*silver.TRIP_COLUMNS)
        .agg(F.min("_batch_ts").alias("_first"), F.max("_batch_ts").alias("_last"))
    )

    def write_new(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("_first") == F.col("_last")).select(*silver.TRIP_COLUMNS)
        (
            new.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(target)
        )

    run(seen.writeStream.outputMode("update").foreachBatch(write_new).option("checkpointLocation", checkpoint))
    return _stored(spark, target, StructType(seen.select(*silver.TRIP_COLUMNS).schema.fields).add("batch_id", "long")).drop("batch_id")


def _stored(spark: SparkSession, target: str, schema: StructType | str) -> DataFrame:
    """Read a target by its declared schema, so that one without rows yet reads as empty."""
    return spark.read.schema(schema).parquet(target)


def _replace_partitions(target: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*keys)
            .parquet(target)
        )

    return write


def hourly_pickups(spark: SparkSession, sources: dict[str, tuple[str, StructType]], target: str, checkpoint: str) -> DataFrame:
    """Trips and revenue per service and one-hour pickup window, late rows included.

    The streaming aggregate is keyed by service and pickup day and holds that day's 24
    hourly trip counts and revenue sums, so state is one row per service and day, never per
    trip. No watermark drops anything: a row arriving after later pickups still updates its
    own day. In update mode a batch emits the whole of each day it touched, and
    ``foreachBatch`` replaces exactly those (service, day) partitions of ``target`` with the
    day's non-empty hours; a replayed batch writes the same rows.
    """
    hour = F.hour("pickup_ts")
    daily = (
        conformed_stream(spark, sources)
        .groupBy("service_type", F.to_date("pickup_ts").alias("pickup_date"))
        .agg(
            *[F.count(F.when(hour == h, True)).alias(f"trips_{h}") for h in range(24)],
            *[F.sum(F.when(hour == h, F.col("total_amount"))).alias(f"revenue_{h}") for h in range(24)],
        )
    )
    hours = F.explode(
        F.array(
            *[
                F.struct(F.lit(h).alias("h"), F.col(f"trips_{h}").alias("trips"), F.col(f"revenue_{h}").alias("revenue"))
                for h in range(24)
            ]
        )
    )

    def write_days(batch: DataFrame, batch_id: int) -> None:
        windows = (
            batch.select("service_type", "pickup_date", hours.alias("w"))
            .where(F.col("w.trips") > 0)
            .select(
                "service_type",
                "pickup_date",
                (F.col("pickup_date").cast("timestamp_ntz") + F.make_interval(hours=F.col("w.h"))).alias("window_start"),
                F.col("w.trips").cast("bigint").alias("trips"),
                F.col("w.revenue").alias("revenue"),
            )
        )
        _replace_partitions(target, ["service_type", "pickup_date"])(windows, batch_id)

    run(daily.writeStream.outputMode("update").foreachBatch(write_days).option("checkpointLocation", checkpoint))
    columns = "window_start timestamp_ntz, trips bigint, revenue double, service_type string, pickup_date date"
    return _stored(spark, target, columns).select("service_type", "window_start", "trips", "revenue")


def daily_revenue_upsert(spark: SparkSession, sources: dict[str, tuple[str, StructType]], target: str, checkpoint: str) -> DataFrame:
    """Keep a gold daily totals folder current: each batch upserts the days it touched.

    The streaming aggregate holds one state row per service and day; in update mode it
    emits the new totals of every touched day and ``foreachBatch`` overwrites exactly those
    (service, day) partitions. Replaying a batch after a restart rewrites the same values.
    """
    agg = gold.daily_trip_summary(conformed_stream(spark, sources))
    run(
        agg.writeStream.outputMode("update")
        .foreachBatch(_replace_partitions(target, ["service_type", "trip_date"]))
        .option("checkpointLocation", checkpoint)
    )
    return _stored(spark, target, agg.schema).select(
        "service_type", "trip_date", "trips", "passengers", "distance_sum", "fare_sum", "tip_sum", "total_sum"
    )


def late_trip_audit(
    spark: SparkSession,
    sources: dict[str, tuple[str, StructType]],
    target: str,
    checkpoint: str,
    delay: str = "1 hour",
    max_files: int | None = None,
) -> DataFrame:
    """Side-output trips whose pickup is behind the event-time watermark when they arrive.

    The watermark of batch ``k`` is the latest pickup seen in batches before ``k`` minus
    ``delay`` (Spark's own watermark rule). Each batch records its latest pickup under
    ``<target>/_watermarks`` and writes its late rows to ``<target>/late/batch_id=k``,
    replacing that folder, so a replayed batch writes the same rows once.
    """
    marks = f"{target.rstrip('/')}/_watermarks"
    late_path = f"{target.rstrip('/')}/late"
    stream = conformed_stream(spark, sources, max_files=max_files)
    marks_schema = StructType().add("max_pickup", "timestamp_ntz").add("batch_id", "long")
    late_schema = StructType(stream.schema.fields).add("watermark", "timestamp_ntz").add("batch_id", "long")
    # Create both side folders up front (appending no rows), so every read has a folder.
    for path, schema in ((marks, marks_schema), (late_path, late_schema)):
        spark.createDataFrame([], schema).write.mode("append").partitionBy("batch_id").parquet(path)

    def replace_batch(df: DataFrame, batch_id: int, path: str) -> None:
        (
            df.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    def audit(batch: DataFrame, batch_id: int) -> None:
        latest = (
            spark.read.schema(marks_schema).parquet(marks).where(F.col("batch_id") < batch_id).agg(F.max("max_pickup")).first()[0]
        )
        cached = batch.persist()
        try:
            if latest is not None:
                # Pass the wall-clock value as text so no time zone is applied on the way back.
                watermark = F.lit(latest.isoformat(sep=" ")).cast("timestamp_ntz") - F.expr(f"INTERVAL {delay}")
                replace_batch(cached.where(F.col("pickup_ts") < watermark).withColumn("watermark", watermark), batch_id, late_path)
            replace_batch(cached.agg(F.max("pickup_ts").alias("max_pickup")), batch_id, marks)
        finally:
            cached.unpersist()

    run(stream.writeStream.foreachBatch(audit).option("checkpointLocation", checkpoint))
    return spark.read.schema(late_schema).parquet(late_path)


def vendor_silences(
    spark: SparkSession, sources: dict[str, tuple[str, StructType]], month: str, target: str, checkpoint: str, minutes: int = 60
) -> DataFrame:
    """Stretches of more than ``minutes`` (60 or more) without a pickup, per service and vendor, in a landing month.

    Of each hour, only the first and the last pickup can border such a stretch. The stream keeps
    them per service, vendor and day, and a batch replaces the days that it touched in ``target``.
    A late trip thereby moves, splits or ends a silence that was reported before, and neither the
    order of trips nor repeated ones matter. Replaying a batch after a restart writes the same
    hours, so each silence is reported once. Trips without a vendor are left out.
    """
    if minutes < 60:
        raise ValueError("silences shorter than an hour can lie within one")
    start, end = gold.month_range(month)
    hour = F.hour("pickup_ts")
    trips = conformed_stream(spark, sources).where((F.col("pickup_ts") >= start) & (F.col("pickup_ts") < end) & F.col("vendor_id").isNotNull())
    in_hour = [F.when(hour == h, F.col("pickup_ts")) for h in range(24)]
    daily = trips.groupBy("service_type", "vendor_id", "trip_date").agg(
        F.array(*map(F.min, in_hour)).alias("first"), F.array(*map(F.max, in_hour)).alias("last")
    )

    def write_days(batch: DataFrame, batch_id: int) -> None:
        hours = batch.select("service_type", "vendor_id", "trip_date", F.inline(F.arrays_zip("first", "last"))).where("first IS NOT NULL")
        # The folder carries its own copy of the vendor, as folder names are read back as numbers.
        keys = ["service_type", "vendor", "trip_date"]
        _replace_partitions(target, keys)(hours.withColumn("vendor", F.concat(F.lit("vendor-"), "vendor_id")), batch_id)

    run(daily.writeStream.outputMode("update").foreachBatch(write_days).option("checkpointLocation", checkpoint))
    columns = "vendor_id string, first timestamp_ntz, last timestamp_ntz, service_type string, vendor string, trip_date date"
    in_order = Window.partitionBy("service_type", "vendor_id").orderBy("first")
    gaps = _stored(spark, target, columns).withColumn("silent_from", F.lag("last").over(in_order))
    return gaps.select(
        "service_type",
        "vendor_id",
        "silent_from",
        F.col("first").alias("silent_until"),
        minutes_between(F.col("silent_from"), F.col("first")).alias("silent_minutes"),
    ).where(F.col("silent_minutes") > minutes)
