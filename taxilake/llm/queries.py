"""The text operators applied to whole tables in a folder, each as ``fn(spark, tables_dir)``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm import forest, language, mixing, ngram_join, packing, pieces, quality, topk, toxicity, warc
from taxilake.llm.scratch import shared_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles are at least 85 % alike."""
    return ngram_join.ngram_components(_table(spark, tables_dir, "documents"), n=4, percent=85)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC files, then list what the archive holds."""
    folder = f"{shared_folder(spark)}/pages-{uuid.uuid4().hex}"
    warc.write_warc(_table(spark, tables_dir, "pages"), folder)
    return warc.read_warc(spark, folder).drop("url", "payload")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return forest.near_duplicates(_table(spark, tables_dir, "embeddings"), cosine=0.9)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity.toxicity_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document."""
    return quality.quality_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def balanced_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half of the corpus's tokens, with small sources, languages and topics lifted."""
    return mixing.mix_report(_table(spark, tables_dir, "documents"), keep=0.5)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the highest integer inner product for every 20th embedding."""
    return topk.top_products(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), with_ids=False)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document."""
    return language.language_report(_table(spark, tables_dir, "documents"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digests of every document's piece ids."""
    return pieces.piece_report(_table(spark, tables_dir, "documents"))
