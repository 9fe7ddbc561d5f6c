"""Each single step of the silver conform, applied alone to a raw table.

These run one building block (a scan, a projection, a filter, a cast, the union, the
summary or the preview) over a folder of raw tables, so that each step can be checked and
timed on its own. The table-level jobs in :mod:`taxilake.plans.pipeline` compose them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilake.functions import columns
from taxilake.operators import conform as ops
from taxilake.operators import summary
from taxilake.plans import silver
from taxilake.sources import files
from taxilake.sources.files import RawTables


def scan_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The green trip file read with its own schema."""
    return files.scan_parquet(spark, f"{tables_dir.rstrip('/')}/green_tripdata.parquet")


def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green trips reduced to five renamed columns."""
    mapping = {
        "VendorID": "vendor_id",
        "lpep_pickup_datetime": "pickup_ts",
        "lpep_dropoff_datetime": "dropoff_ts",
        "trip_distance": "trip_distance",
        "total_amount": "total_amount",
    }
    return ops.project_rename(RawTables(spark, tables_dir).green(), mapping)


def tag_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green trips with a constant ``service_type`` column."""
    return ops.tag_source(RawTables(spark, tables_dir).green(), "service_type", "green")


def pad_null_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy yellow trips (which have no zone ids) with typed NULL zone id columns."""
    return ops.pad_null_columns(
        RawTables(spark, tables_dir).yellow_legacy(), {"pickup_location_id": "int", "dropoff_location_id": "int"}
    )


def select_ignore_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow passenger count and distance, asked for in the other feed's spelling."""
    return ops.select_ignore_case(RawTables(spark, tables_dir).yellow(), ["Passenger_Count", "Trip_Distance"])


def filter_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green trips with both times present."""
    return ops.filter_not_null(RawTables(spark, tables_dir).green(), ["lpep_pickup_datetime", "lpep_dropoff_datetime"])


def filter_non_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green trips with a distance of at least 0."""
    return ops.filter_non_negative(RawTables(spark, tables_dir).green(), "trip_distance")


def cast_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green trips with the passenger count as a 32-bit integer (truncated toward zero)."""
    return columns.cast_int(RawTables(spark, tables_dir).green(), ["passenger_count"])


def cast_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy yellow trips with the integer passenger count as a double."""
    return columns.cast_double(RawTables(spark, tables_dir).yellow_legacy(), ["Passenger_Count"])


def cast_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green trips with vendor and payment codes as text ('2', '1.0')."""
    return columns.cast_string(RawTables(spark, tables_dir).green(), ["VendorID", "payment_type"])


def derive_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow trips with the pickup's calendar date appended."""
    return columns.derive_date(RawTables(spark, tables_dir).yellow(), "tpep_pickup_datetime", "trip_date")


def union_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed green and yellow trips stacked by column name."""
    raw = RawTables(spark, tables_dir)
    return ops.union_by_name(silver.conform_green(raw.green()), silver.conform_yellow(raw.yellow()))


def table_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and ordered column list of the four raw tables."""
    raw = RawTables(spark, tables_dir)
    names = ("green_tripdata", "yellow_tripdata", "yellow_tripdata_legacy", "taxi_zone_lookup")
    return summary.table_summary({n: raw.table(n) for n in names})


def preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` yellow trips ordered by every column (ascending, NULLs first)."""
    yellow = RawTables(spark, tables_dir).yellow()
    return summary.preview(yellow, n, yellow.columns)
