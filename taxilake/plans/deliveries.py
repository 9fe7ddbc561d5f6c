"""Later and corrected deliveries: what changed between two files, and daily totals kept right.

A file delivered again can add, drop, repeat or amend trips, and a new month's file can bring late
trips of the month before. Days are compared by order-free checksums first, so only days that
really changed are read row by row or written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilake.operators.conform import union_all_by_name
from taxilake.operators.joins import size_checked_join
from taxilake.sources.catalog import Layout, ensure_schemas, overwrite_slice, recover_table, scan_table

_LOG = (
    "source string, service_type string, trip_date date, trips bigint, revenue double, checksum decimal(38,0), "
    "delivery string, step int"
)


def _bag(df: DataFrame, *columns: str) -> Column:
    """A checksum of a group's rows that ignores their order but counts repeated ones."""
    kinds = dict(df.dtypes)
    # Adding 0.0 makes -0.0 and 0.0 the same number; hashing alone would tell them apart. NULLs
    # are marked, as a hash skips them.
    values = [F.col(c) + F.lit(0.0) if kinds[c] == "double" else F.col(c) for c in columns]
    return F.xxhash64(*values, *(F.col(c).isNull() for c in columns)).cast("decimal(38,0)")


def file_changes(first: DataFrame, second: DataFrame, time: str) -> DataFrame:
    """Records that two deliveries of the same file don't hold equally often.

    Rows are the same record if all columns are equal (NULL equals NULL, -0.0 equals 0.0). Returns
    each such record with ``first_copies`` and ``reissued_copies``. ``time`` is a timestamp column by
    whose days the files are compared first; only records of days whose checksums differ are
    counted one by one.
    """
    # Rows without a time share a day that no trip can have.
    day = F.coalesce(F.to_date(time), F.lit("0001-01-01").cast("date"))
    columns = first.columns
    both = first.withColumn("side", F.lit(-1)).unionByName(second.withColumn("side", F.lit(1))).withColumn("day", day)
    changed = (
        both.groupBy("day")
        .agg(F.sum("side").alias("more"), F.sum(F.col("side") * _bag(first, *columns)).alias("checksum"))
        .where("more <> 0 OR checksum <> 0")
        .select("day")
    )
    copies = lambda side: F.count(F.when(F.col("side") == side, True))
    return (
        size_checked_join(both, changed, "day", "left_semi")
        .groupBy(*columns)
        .agg(copies(-1).alias("first_copies"), copies(1).alias("reissued_copies"))
        .where("first_copies <> reissued_copies")
    )


def _day_totals(trips: DataFrame, source: str) -> DataFrame:
    """Totals and checksum of each day of one delivered file's valid trips."""
    return trips.groupBy("service_type", "trip_date").agg(
        F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"), F.sum(_bag(trips, "total_amount")).alias("checksum")
    ).withColumn("source", F.lit(source))


def _latest(log: DataFrame) -> DataFrame:
    """The totals that now hold for each file and day."""
    newest = Window.partitionBy("source", "service_type", "trip_date").orderBy(F.desc("step"))
    return log.withColumn("nth", F.row_number().over(newest)).where("nth = 1").drop("nth")


def daily_totals(log: DataFrame) -> DataFrame:
    """Trips, revenue and last change of each service and day that has trips, over all files."""
    return (
        _latest(log)
        .groupBy("service_type", "trip_date")
        .agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"), F.max_by("delivery", "step").alias("last_changed"))
        .where("trips > 0")
    )


def apply_delivery(
    spark: SparkSession, layout: Layout, delivery: str, files: dict[str, DataFrame], table: str = "daily_totals_log"
) -> DataFrame:
    """Bring the stored daily totals up to date with a delivery and return them (see :func:`daily_totals`).

    ``files`` maps the name of each delivered file to its valid trips. A file replaces the one that
    was delivered under the same name before; all others stay valid. The gold table ``table`` keeps,
    for each file, the totals of its days. A delivery appends the days that differ from what is
    stored, all in one step of the catalog, and nothing else is written. After a stop, running it
    again does the same or, if that step was done, finds no difference. So a delivery counts once,
    and one that is still valid changes nothing.
    """
    ensure_schemas(spark, layout, ("gold",))
    name = layout.gold_table(table)
    recover_table(spark, name)
    log = scan_table(spark, name) if spark.catalog.tableExists(name) else spark.createDataFrame([], f"{_LOG}, slice string")
    step = (log.agg(F.max("step")).first()[0] or 0) + 1
    new = union_all_by_name([_day_totals(trips, source) for source, trips in files.items()])
    key = ["source", "service_type", "trip_date"]
    old = _latest(log).where(F.col("source").isin(*files)).select(*key, F.col("trips").alias("old_trips"), F.col("checksum").alias("old_checksum"))
    changed = (
        new.join(old, key, "full")
        .where(~(F.col("trips").eqNullSafe(F.col("old_trips")) & F.col("checksum").eqNullSafe(F.col("old_checksum"))))
        # A day that a file no longer has stays as a row without trips; once there, it is no change.
        .where("trips IS NOT NULL OR old_trips > 0")
        .select(
            *key,
            F.coalesce("trips", F.lit(0)).alias("trips"),
            F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
            F.coalesce("checksum", F.lit(0)).cast("decimal(38,0)").alias("checksum"),
            F.lit(delivery).alias("delivery"),
            F.lit(step).alias("step"),
        )
    )
    # One row per file and day: few enough to be compared once and kept for the write.
    changed = changed.repartition(1).checkpoint()
    if not changed.isEmpty():
        overwrite_slice(spark, changed, name, "slice", f"{step:06d}")
    return daily_totals(scan_table(spark, name) if spark.catalog.tableExists(name) else log)
