"""Safe whole-table replacement and file sources."""

import pytest
from pyspark.sql import functions as F

from taxilake.sources.catalog import Layout, ensure_schemas, overwrite_table, scan_table


@pytest.fixture
def layout(scratch_dir):
    tag = scratch_dir.rstrip("/").rsplit("-", 1)[-1].lower()
    return Layout(landing=f"{scratch_dir}/landing", bronze=f"b_{tag}", silver=f"s_{tag}", gold=f"g_{tag}", location=f"{scratch_dir}/wh")


def test_second_write_replaces_the_first(spark, layout):
    ensure_schemas(spark, layout)
    name = layout.bronze_table("t")
    overwrite_table(spark, spark.range(5), name)
    overwrite_table(spark, spark.range(3).withColumn("x", F.lit("a")), name)
    assert sorted(tuple(r) for r in scan_table(spark, name).collect()) == [(0, "a"), (1, "a"), (2, "a")]


def test_failed_write_leaves_the_previous_table(spark, layout):
    ensure_schemas(spark, layout)
    name = layout.bronze_table("t")
    overwrite_table(spark, spark.range(4), name)
    failing = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="boom"):
        overwrite_table(spark, failing, name)
    assert sorted(r.id for r in scan_table(spark, name).collect()) == [0, 1, 2, 3]


def test_a_table_can_be_rebuilt_from_itself(spark, layout):
    ensure_schemas(spark, layout)
    name = layout.silver_table("t")
    overwrite_table(spark, spark.range(4), name)
    overwrite_table(spark, scan_table(spark, name).where("id % 2 = 0"), name)
    assert sorted(r.id for r in scan_table(spark, name).collect()) == [0, 2]


def test_partitioned_table_reads_back_after_replacement(spark, layout):
    ensure_schemas(spark, layout)
    name = layout.silver_table("p")
    df = spark.range(6).withColumn("k", (F.col("id") % 3).cast("string"))
    overwrite_table(spark, df, name, partition_by=("k",))
    overwrite_table(spark, df.where("k <> '2'"), name, partition_by=("k",))
    assert sorted(r.id for r in scan_table(spark, name).collect()) == [0, 1, 3, 4]
    assert sorted(r.id for r in scan_table(spark, name).where("k = '1'").collect()) == [1, 4]
