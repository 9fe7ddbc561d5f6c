"""Labelled rows for fitting the text models, and the fold that is kept out of the fit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """True for the fifth of documents (by a checksum of the id) whose labels are never learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_texts(documents: DataFrame, labels: DataFrame, column: str, limit: int) -> DataFrame:
    """``text`` and ``label`` of up to ``limit`` labelled documents outside the held-out fold.

    The sample is chosen by a hash of the id and does not depend on the input's layout. Null
    labels and ids with contradicting labels are left out. Only the chosen ids are sent to
    the tasks; their number has ``limit`` as its bound.
    """
    agreed = (
        labels.where(F.col("doc_id").isNotNull() & F.col(column).isNotNull())
        .where(~held_out())
        .groupBy("doc_id")
        .agg(F.min(column).alias("label"), F.max(column).alias("other"))
        .where("label = other")
    )
    chosen = agreed.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).select("doc_id", "label")
    return documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", "label")
