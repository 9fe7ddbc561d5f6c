"""Building blocks that map a raw feed onto a typed schema.

A feed is described by data (:class:`FeedSpec`): for each target column, where its value
comes from and which type it gets. :func:`conform` turns a spec into a single ``select``
followed by a single ``where``; Catalyst merges them, prunes the scan to the columns the
spec reads and pushes the validity predicates into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilake.functions.columns import derive_date
from taxilake.functions.rules import at_least, is_valid_trip

# A column's source: a raw column name (matched ignoring case), None for a typed NULL,
# or a function building the value from the raw DataFrame.
Source = str | None | Callable[[DataFrame], Column]


def resolve_column(df: DataFrame, name: str) -> Column:
    """The column of ``df`` called ``name``, whatever its case.

    Feeds spell the same field differently (``Trip_Distance`` and ``trip_distance``); this
    does not depend on the session's ``spark.sql.caseSensitive`` setting.
    """
    if name in df.columns:
        return df[name]
    matches = [c for c in df.columns if c.lower() == name.lower()]
    if len(matches) != 1:
        raise KeyError(f"column {name!r} not found (ignoring case) among {df.columns}")
    return df[matches[0]]


def select_ignore_case(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select columns by name without regard to case, keeping the requested spelling."""
    return df.select(*[resolve_column(df, n).alias(n) for n in names])


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Pick, order and rename columns (``{source: target}``); every other column is dropped."""
    return df.select(*[resolve_column(df, src).alias(dst) for src, dst in mapping.items()])


def tag_source(df: DataFrame, name: str, value: str) -> DataFrame:
    """Add a constant column naming the feed."""
    return df.withColumn(name, F.lit(value))


def pad_null_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add typed NULL columns that a feed does not supply, so feeds can be unioned by name."""
    return df.withColumns({name: F.lit(None).cast(dtype) for name, dtype in types.items()})


def filter_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows where any listed column is NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def filter_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose value is at least 0; zero and NaN stay and NULL goes."""
    return df.where(at_least(F.col(column), 0))


def union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
    """``UNION ALL`` by column name: duplicates kept, the left side's column order, no shuffle."""
    return left.unionByName(right)


def union_all_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = union_by_name(out, f)
    return out


@dataclass(frozen=True)
class Target:
    """One output column: its name, its source and the type it is cast to (None: keep the type)."""

    name: str
    source: Source
    dtype: str | None = None

    def column(self, df: DataFrame) -> Column:
        if self.source is None:
            value = F.lit(None).cast(self.dtype or "string")
        elif isinstance(self.source, str):
            value = resolve_column(df, self.source)
            if self.dtype is not None:
                value = value.cast(self.dtype)
        else:
            value = self.source(df)
            if self.dtype is not None:
                value = value.cast(self.dtype)
        return value.alias(self.name)


@dataclass(frozen=True)
class FeedSpec:
    """How one trip feed maps onto the silver trip schema.

    ``service`` fills ``service_type``; ``targets`` are the next eleven columns; the silver
    rule then drops rows without both times or with a NULL or negative distance, and
    ``trip_date`` (the pickup's calendar date) is appended last.
    """

    service: str
    targets: tuple[Target, ...]

    def with_targets(self, **sources: Source) -> "FeedSpec":
        """A copy of this spec with some columns taken from other sources (types unchanged)."""
        return FeedSpec(
            self.service,
            tuple(Target(t.name, sources[t.name], t.dtype) if t.name in sources else t for t in self.targets),
        )


def conform(df: DataFrame, spec: FeedSpec, extras: Sequence[Target] = ()) -> DataFrame:
    """Map a raw trip feed onto the silver schema and drop invalid trips.

    ``extras`` carries further raw columns (for example a rate code) after ``trip_date``,
    for reports that need fields the silver schema does not publish.
    """
    projected = df.select(
        F.lit(spec.service).alias("service_type"),
        *[t.column(df) for t in spec.targets],
        *[t.column(df) for t in extras],
    )
    kept = projected.where(is_valid_trip(F.col("pickup_ts"), F.col("dropoff_ts"), F.col("trip_distance")))
    out = derive_date(kept, "pickup_ts", "trip_date")
    if extras:
        names = ["service_type", *[t.name for t in spec.targets], "trip_date", *[t.name for t in extras]]
        out = out.select(*names)
    return out


def map_unfiltered(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Map a raw trip feed onto the silver schema without dropping any row."""
    projected = df.select(F.lit(spec.service).alias("service_type"), *[t.column(df) for t in spec.targets])
    return derive_date(projected, "pickup_ts", "trip_date")


def project(df: DataFrame, targets: Sequence[Target]) -> DataFrame:
    """Map a raw table onto typed columns without filtering any row."""
    return df.select(*[t.column(df) for t in targets])
