"""Column-level helpers. Each returns a ``Column`` built from Spark's own expressions."""

from taxilake.functions.columns import (
    cast_double,
    cast_int,
    cast_string,
    derive_date,
    hours_between,
    minutes_between,
    parse_wallclock,
    seconds_between,
    strict_trimmed_int,
    trimmed_int,
)
from taxilake.functions.rules import (
    SILVER_RULES,
    above,
    at_least,
    broken_rules,
    is_valid_trip,
)

__all__ = [
    "SILVER_RULES",
    "above",
    "at_least",
    "broken_rules",
    "cast_double",
    "cast_int",
    "cast_string",
    "derive_date",
    "hours_between",
    "is_valid_trip",
    "minutes_between",
    "parse_wallclock",
    "seconds_between",
    "strict_trimmed_int",
    "trimmed_int",
]
