"""File sources: Parquet trip files, the CSV zone lookup and folders of raw tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Name of the zone lookup file in a landing folder.
LANDING_ZONE_FILE = "taxi_zone_lookup.csv"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with the schema stored in the file footers; a missing path is an error."""
    return spark.read.parquet(path)


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header row. No type inference: every column is a string.

    Surrounding white space is kept (Spark's reader default), empty fields become NULL and
    texts such as ``N/A`` stay text. Quoted fields may hold doubled quotes, commas and line breaks.
    """
    reader = spark.read.option("header", True).option("inferSchema", False)
    return reader.option("escape", '"').option("multiLine", True).csv(path)


def trip_file_name(service: str, month: str) -> str:
    """Landing file name of one service's trips for one month, e.g. ``green_tripdata_2024-01.parquet``."""
    return f"{service}_tripdata_{month}.parquet"


def scan_trip_month(spark: SparkSession, base: str, service: str, month: str) -> DataFrame:
    """Read one service's trips for one landing month, chosen by file name (not by timestamp)."""
    return scan_parquet(spark, f"{base.rstrip('/')}/{trip_file_name(service, month)}")


@dataclass(frozen=True)
class RawTables:
    """A folder holding raw landing tables as ``<table>.parquet``.

    This is the snapshot layout used by the read-only reports: ``green_tripdata``,
    ``yellow_tripdata``, ``yellow_tripdata_legacy`` and ``taxi_zone_lookup`` (the lookup
    already read from CSV, so every column is text).
    """

    spark: SparkSession
    base: str

    def table(self, name: str) -> DataFrame:
        return scan_parquet(self.spark, f"{self.base.rstrip('/')}/{name}.parquet")

    def green(self) -> DataFrame:
        return self.table("green_tripdata")

    def yellow(self) -> DataFrame:
        return self.table("yellow_tripdata")

    def yellow_legacy(self) -> DataFrame:
        return self.table("yellow_tripdata_legacy")

    def zones(self) -> DataFrame:
        return self.table("taxi_zone_lookup")

    def zones_monthly(self) -> DataFrame:
        """The lookup files of several months, one below the other, with their ``landing_month``."""
        return self.table("taxi_zone_lookup_monthly")
