"""Table summaries and bounded previews, returned as DataFrames rather than printed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.operators.conform import union_all_by_name


def table_summary(tables: Mapping[str, DataFrame], extra: Mapping[str, Mapping[str, str]] | None = None) -> DataFrame:
    """One row per table: ``table_name``, exact ``row_count`` and ``column_names``.

    ``column_names`` are the names in order, joined by commas without spaces. Each count is a
    partial count per task followed by a one-row final count; no table rows leave the
    executors. ``extra`` adds constant text columns per table (placed first), such as a layer.
    """
    frames = []
    for name, df in tables.items():
        consts = [F.lit(v).alias(k) for k, v in (extra or {}).get(name, {}).items()]
        frames.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                *consts,
                F.lit(name).alias("table_name"),
                F.col("row_count").cast("bigint").alias("row_count"),
                F.lit(",".join(df.columns)).alias("column_names"),
            )
        )
    return union_all_by_name(frames)


def preview(df: DataFrame, n: int, order_by: Sequence[str] = ()) -> DataFrame:
    """At most ``n`` rows; with ``order_by``, the first ``n`` by those columns ascending, NULLs first.

    An ordered preview is planned as a top-n per task plus a merge of ``n`` rows per task,
    never a full sort of the table.
    """
    if not order_by:
        return df.limit(n)
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
