"""Readers for landing files and catalog tables, and a safe whole-table writer."""

from taxilake.sources.files import (
    LANDING_ZONE_FILE,
    RawTables,
    scan_csv,
    scan_parquet,
    scan_trip_month,
    trip_file_name,
)
from taxilake.sources.catalog import (
    Layout,
    ensure_schemas,
    overwrite_table,
    scan_table,
)

__all__ = [
    "LANDING_ZONE_FILE",
    "Layout",
    "RawTables",
    "ensure_schemas",
    "overwrite_table",
    "scan_csv",
    "scan_parquet",
    "scan_table",
    "scan_trip_month",
    "trip_file_name",
]
