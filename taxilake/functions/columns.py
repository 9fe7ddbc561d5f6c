"""Casts, parsing and time arithmetic on columns.

All of these stay inside Spark's code-generated expressions: no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Wall-clock text: date and time of day to the second, separated by a space or by "T".
_WALLCLOCK = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"


def _cast_columns(df: DataFrame, columns: Iterable[str], dtype: str) -> DataFrame:
    return df.withColumns({c: F.col(c).cast(dtype) for c in columns})


def cast_int(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert ids and counts, from numbers or text, to 32-bit integers (doubles truncate toward zero)."""
    return _cast_columns(df, columns, "int")


def cast_double(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert distances and amounts to double, without rounding."""
    return _cast_columns(df, columns, "double")


def cast_string(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert codes to text, keeping the source type's formatting (the double 1.0 gives '1.0')."""
    return _cast_columns(df, columns, "string")


def derive_date(df: DataFrame, source: str, name: str) -> DataFrame:
    """Append the calendar date of timestamp ``source`` as the last column ``name``."""
    return df.withColumn(name, F.to_date(F.col(source)))


def parse_wallclock(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` (or ISO ``YYYY-MM-DDTHH:MM:SS``) text as a wall-clock
    ``timestamp_ntz``, with no time zone shift.

    Text in any other form, or naming an impossible date, gives NULL whatever the session's
    ANSI setting, so that a bad row is dropped by the validity rule instead of failing a job.
    """
    return F.when(text.rlike(_WALLCLOCK), text.try_cast("timestamp_ntz"))


def trimmed_int(text: Column) -> Column:
    """Text with surrounding white space ignored, read as a 32-bit integer; NULL when not an integer."""
    return F.trim(text).try_cast("int")


def strict_trimmed_int(text: Column, what: str) -> Column:
    """Like :func:`trimmed_int`, but text that is not an integer fails the job instead of giving NULL."""
    parsed = trimmed_int(text)
    return F.when(text.isNull(), F.lit(None).cast("int")).when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"{what} is not an integer: '"), text, F.lit("'"))),
    ).otherwise(parsed)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, with microsecond fractions (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1_000_000.0)


def minutes_between(start: Column, end: Column) -> Column:
    """``end - start`` in minutes, with fractions."""
    return seconds_between(start, end) / F.lit(60.0)


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in hours, with fractions."""
    return seconds_between(start, end) / F.lit(3600.0)


def strip(col: Column) -> Column:
    """Text without white space of any kind around it."""
    return F.btrim(col, F.lit(" \t\n\r\f\v"))


def row_draw(df: DataFrame, seed: int) -> Column:
    """A number from 0 up to 1 for each row, from the seed and the row's values alone."""
    return F.xxhash64(F.lit(seed), *df.columns).bitwiseAND(2**53 - 1) / float(2**53)
