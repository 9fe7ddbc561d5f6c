"""The refresh job: landing files -> bronze tables -> silver tables, with summaries.

Every step reads what the previous step stored, so any step can be rerun on its own after
a stop, and each table is fully replaced through :func:`overwrite_table` (a failed write
leaves the previous table readable). The gold schema is created and left to the gold jobs.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.operators.summary import preview, table_summary
from taxilake.plans import silver
from taxilake.sources.catalog import Layout, ensure_schemas, overwrite_table, scan_table
from taxilake.sources.files import LANDING_ZONE_FILE, scan_csv, scan_trip_month

BRONZE_TABLES = ("green_tripdata", "yellow_tripdata", "taxi_zone_lookup")
SILVER_TABLES = ("trips_green", "trips_yellow", "dim_taxi_zone", "trips_all")


def run_together(spark: SparkSession, steps: list[Callable[[], object]]) -> None:
    """Run independent table writes as concurrent Spark jobs and wait for all of them.

    Independent tables (the three bronze copies; the two silver trip tables and the zone
    dimension) share the cluster instead of waiting for each other. Each thread inherits the
    caller's Spark local properties (scheduler pool, job group). The first failure is raised
    after every step has finished, so no write is left running.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        inherit = inheritable_thread_target(spark)
        futures = [pool.submit(inherit(step)) for step in steps]
    for f in futures:
        f.result()


def open_landing(spark: SparkSession, layout: Layout, month: str) -> dict[str, DataFrame]:
    """Open the month's two trip files and the zone CSV; a missing file fails here."""
    return {
        "green_tripdata": scan_trip_month(spark, layout.landing, "green", month),
        "yellow_tripdata": scan_trip_month(spark, layout.landing, "yellow", month),
        "taxi_zone_lookup": scan_csv(spark, f"{layout.landing.rstrip('/')}/{LANDING_ZONE_FILE}"),
    }


def summarize(spark: SparkSession, layout: Layout, layer: str, names: tuple[str, ...]) -> DataFrame:
    """Row count and column list of stored tables of one layer, read back from the catalog."""
    return table_summary({n: scan_table(spark, layout.table(layer, n)) for n in names})


def ingest_bronze(spark: SparkSession, layout: Layout, month: str) -> DataFrame:
    """Copy the month's landing files unchanged into bronze and summarise what was stored.

    Creates the bronze, silver and gold schemas if missing. Trip files keep the schema of
    their Parquet footers; the zone CSV is read with its header and every column as text.
    """
    ensure_schemas(spark, layout)
    files = open_landing(spark, layout, month)
    run_together(
        spark,
        [lambda name=name, df=df: overwrite_table(spark, df, layout.bronze_table(name)) for name, df in files.items()]
    )
    return summarize(spark, layout, "bronze", BRONZE_TABLES)


def build_trips_green(spark: SparkSession, layout: Layout) -> DataFrame:
    """Silver ``trips_green`` from stored bronze ``green_tripdata``."""
    ensure_schemas(spark, layout, ("silver",))
    name = layout.silver_table("trips_green")
    overwrite_table(spark, silver.conform_green(scan_table(spark, layout.bronze_table("green_tripdata"))), name)
    return scan_table(spark, name)


def build_trips_yellow(spark: SparkSession, layout: Layout) -> DataFrame:
    """Silver ``trips_yellow`` from stored bronze ``yellow_tripdata``."""
    ensure_schemas(spark, layout, ("silver",))
    name = layout.silver_table("trips_yellow")
    overwrite_table(spark, silver.conform_yellow(scan_table(spark, layout.bronze_table("yellow_tripdata"))), name)
    return scan_table(spark, name)


def build_dim_taxi_zone(spark: SparkSession, layout: Layout) -> DataFrame:
    """Silver ``dim_taxi_zone`` from stored bronze ``taxi_zone_lookup``."""
    ensure_schemas(spark, layout, ("silver",))
    name = layout.silver_table("dim_taxi_zone")
    overwrite_table(spark, silver.conform_zones(scan_table(spark, layout.bronze_table("taxi_zone_lookup"))), name)
    return scan_table(spark, name)


def build_trips_all(spark: SparkSession, layout: Layout) -> DataFrame:
    """Silver ``trips_all`` from the two stored silver trip tables."""
    ensure_schemas(spark, layout, ("silver",))
    name = layout.silver_table("trips_all")
    stacked = silver.all_trips(
        scan_table(spark, layout.silver_table("trips_green")),
        scan_table(spark, layout.silver_table("trips_yellow")),
    )
    overwrite_table(spark, stacked, name)
    return scan_table(spark, name)


def rebuild_silver(spark: SparkSession, layout: Layout) -> DataFrame:
    """Rebuild the four silver tables from stored bronze, without reading landing files.

    The two trip tables and the zone dimension are written concurrently; ``trips_all`` is
    written only after both trip tables. Any silver table left partial or stale by an
    earlier stopped run is fully replaced.
    """
    ensure_schemas(spark, layout, ("silver",))
    run_together(
        spark,
        [
            lambda: build_trips_green(spark, layout),
            lambda: build_trips_yellow(spark, layout),
            lambda: build_dim_taxi_zone(spark, layout),
        ]
    )
    build_trips_all(spark, layout)
    return summarize(spark, layout, "silver", SILVER_TABLES)


def refresh_tables(spark: SparkSession, layout: Layout, month: str) -> DataFrame:
    """Rebuild all bronze and silver tables of one landing month and summarise the seven.

    Returns ``layer, table_name, row_count, column_names``. A second run gives identical
    tables, and a run restarted after a stop at any point ends with the same tables.
    """
    ingest_bronze(spark, layout, month)
    rebuild_silver(spark, layout)
    tables = {}
    layers = {}
    for layer, names in (("bronze", BRONZE_TABLES), ("silver", SILVER_TABLES)):
        for n in names:
            tables[f"{layer}.{n}"] = scan_table(spark, layout.table(layer, n))
            layers[f"{layer}.{n}"] = {"layer": layer}
    summary = table_summary(tables, layers)
    return summary.withColumn("table_name", F.substring_index("table_name", ".", -1)).select(
        "layer", "table_name", "row_count", "column_names"
    )


def bronze_profile(spark: SparkSession, layout: Layout) -> DataFrame:
    """Row count and ordered column list of each stored bronze table."""
    return summarize(spark, layout, "bronze", BRONZE_TABLES)


def silver_summary(spark: SparkSession, layout: Layout) -> DataFrame:
    """Row count and ordered column list of each stored silver table."""
    return summarize(spark, layout, "silver", SILVER_TABLES)


def smoke_preview(spark: SparkSession, layout: Layout, month: str, n: int = 20) -> DataFrame:
    """Check that the landing files open, then preview the green feed.

    Creates the bronze schema if missing. Returns the first ``n`` green rows with all their
    columns, ordered by every column in column order, ascending, NULLs first.
    """
    ensure_schemas(spark, layout, ("bronze",))
    files = open_landing(spark, layout, month)
    green = files["green_tripdata"]
    return preview(green, n, green.columns)
