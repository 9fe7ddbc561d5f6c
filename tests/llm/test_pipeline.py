"""The corpus pipeline's stages on odd rows, and what each one keeps."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that stages use for their own columns.
CLASHING = ("quality_score", "quality_kept", "lang_pred", "lang_score", "lang_near", "topic", "keep_probability", "tokens")


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def documents(spark, tables):
    """The given documents with nulls, empty texts, repeated rows and columns whose names clash."""
    odd = [(10**9, None, None, None, None), (10**9 + 1, "", "en", "web", 0), (10**9 + 2, "12 34 !!", None, "web", 8), (10**9 + 3, "x " * 50_000, "en", None, 1)]
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang", "source", F.col("n_chars").cast("long"))
    docs = docs.union(docs.limit(5)).union(spark.createDataFrame(odd, DOCUMENTS))
    return docs.withColumns({name: F.lit(f"own {name}") for name in CLASHING})


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_returns_rows_unchanged(spark, tables, documents, name, stage):
    kept = stage(spark, documents, tables)
    assert kept.columns == documents.columns
    rows = kept.collect()
    assert 0 < len(rows) <= documents.count()
    assert all(r[name] == f"own {name}" for r in rows for name in CLASHING)
    # But for a missing language, which is named, every row is one that came in.
    assert kept.drop("lang").exceptAll(documents.drop("lang")).isEmpty()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_takes_no_documents(spark, tables, documents, name, stage):
    assert stage(spark, documents.limit(0), tables).count() == 0


def test_pipeline_packs_what_is_kept(spark, tables):
    pieces = corpus_pipeline.run(spark, tables).collect()
    ids = {r.doc_id for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id").collect()}
    assert pieces and {p.doc_id for p in pieces} < ids


def test_topics_come_from_all_texts(spark):
    """One text more changes the mean that the topics are fitted around, whichever text it is."""
    texts = spark.range(2400).selectExpr("id as doc_id", "translate(md5(string(id)), '0123456789', 'ghijklmnop') as text")
    fitted = [corpus_pipeline.mixing.fit_topics(texts.where(f"doc_id != {left}"), topics=2) for left in (-1, 7, 1500, 2399)]
    assert len({model.mean.tobytes() for model in fitted}) == 4


def test_topics_of_short_texts_differ(spark):
    draw = random.Random(3)
    topics = [["ship", "sail", "harbour", "tide"], ["bread", "flour", "oven", "yeast"]]
    rows = [(i, " ".join(draw.choices(topics[i % 2], k=8))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = corpus_pipeline.mixing.fit_topics(docs, topics=2)
    found = {(r.doc_id % 2, r.topic) for r in corpus_pipeline.mixing.describe_texts(docs, model).collect()}
    assert len(found) == 2 and len({topic for _, topic in found}) == 2
