"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that is written as
Parquet and read again as the next one's ``docs``. All stages but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm import language, mixing, ngram_join, packing, quality
from taxilake.llm.scratch import Scratch


def beside_own(docs: DataFrame, added: tuple[str, ...], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run a step that adds columns; documents keep their own columns of those names, and no others come back."""
    own = {name: f"own {name}" for name in added if name in docs.columns}
    found = step(docs.withColumnsRenamed(own))
    return found.select(*(found[f"`{own.get(name, name)}`"].alias(name) for name in docs.columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose lines are mostly junk, by a model of the quality labels.

    Null and empty texts have no good line and go, unless all labels are good.
    """
    model = quality.train_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return beside_own(docs, ("quality_score", "quality_kept"), lambda own: quality.score_quality(own, model).where("quality_kept"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are far from every language of the corpus; name the language where it is missing.

    Texts that are null or have no letter go.
    """
    model = language.train_language(docs)
    named = lambda own: language.detect_language(own, model).where("lang_near").withColumn("lang", F.coalesce("lang", "lang_pred"))
    return beside_own(docs, ("lang_pred", "lang_score", "lang_near"), named)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with five-word shingles at least 80 % alike.

    It is the one with the smallest id. Repeated rows stay once; texts without words are no copies.
    """
    return ngram_join.keep_first(docs, ngram_join.ngram_components(docs, n=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample half of the tokens so that small sources, languages and topics weigh more.

    Topics are fitted on all documents that are left. A missing source or language is a category of its own. Repeated rows share their fate.
    """
    model = mixing.fit_topics(docs)
    # Texts are described twice, which takes less than a copy of them all on disk.
    mix = lambda own: mixing.mix_documents(mixing.describe_texts(own, model), keep=0.5)
    return beside_own(docs, ("topic", "tokens", "keep_probability"), mix)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise and pack into sequences of 2048 tokens; a null or empty text is its end mark alone."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_similar),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces with their token ids."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, tables_dir))
    return docs
