"""The silver validity rule for trips, and the names of the rules a trip can break."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Silver rule names, in the order they are reported.
SILVER_RULES = ("pickup_null", "dropoff_null", "distance_null", "distance_negative")


def rule_checks(pickup: Column, dropoff: Column, distance: Column) -> dict[str, Column]:
    """One boolean column per silver rule, true when the trip breaks it."""
    return {
        "pickup_null": pickup.isNull(),
        "dropoff_null": dropoff.isNull(),
        "distance_null": distance.isNull(),
        "distance_negative": F.coalesce(distance < 0, F.lit(False)),
    }


def above(column: Column, value: float) -> Column:
    """``column > value`` with Spark's NaN ordering (NaN counts as above every number).

    Spelled with ``OR isnan`` so the comparison is evaluated on rows and never used to skip
    Parquet row groups by statistics that leave NaN out.
    """
    return (column > value) | F.isnan(column)


def at_least(column: Column, value: float) -> Column:
    """``column >= value`` with Spark's NaN ordering, evaluated on rows (see :func:`above`)."""
    return (column >= value) | F.isnan(column)


def is_valid_trip(pickup: Column, dropoff: Column, distance: Column) -> Column:
    """A trip is kept when both times are present and the distance is at least 0.

    NULL distances are dropped; zero, infinity and NaN are kept (Spark orders NaN above every
    number). The NaN case is spelled out on purpose: Parquet writers leave NaN out of
    row-group statistics, so a pushed-down ``distance >= 0`` can skip a row group whose only
    qualifying value is NaN. With ``OR isnan`` the distance test runs on the rows instead;
    it would skip almost nothing anyway, since nearly every row group holds non-negative
    distances. The NULL checks are still pushed down to the scan.
    """
    return pickup.isNotNull() & dropoff.isNotNull() & distance.isNotNull() & at_least(distance, 0)


def broken_rules(pickup: Column, dropoff: Column, distance: Column) -> Column:
    """Array of the broken rule names, in :data:`SILVER_RULES` order; empty for a valid trip."""
    checks = rule_checks(pickup, dropoff, distance)
    flagged = F.array(*[F.when(checks[name], F.lit(name)) for name in SILVER_RULES])
    return F.filter(flagged, lambda x: x.isNotNull())
