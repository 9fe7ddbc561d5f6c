"""The trip star: its keys, and versions that stay together through a stop."""

import os

import pytest
from pyspark.sql import functions as F

from taxilake.plans import star
from taxilake.sources.catalog import Layout, ensure_schemas, overwrite_table, overwrite_together
from taxilake.sources.files import RawTables
from tests.test_recovery import stop_at_each_statement


@pytest.fixture
def layout(spark, data_dir, scratch_dir):
    layout = Layout("unused", bronze="star_bronze", silver="star_silver", gold="star_gold", location=scratch_dir)
    ensure_schemas(spark, layout)
    raw = RawTables(spark, os.path.join(data_dir, "sf0.001"))
    for name in ("green_tripdata", "yellow_tripdata", "yellow_tripdata_legacy", "taxi_zone_lookup"):
        overwrite_table(spark, raw.table(name), layout.bronze_table(name))
    yield layout
    for layer in ("bronze", "silver", "gold"):
        for schema in (f"star_{layer}", f"star_{layer}__data"):
            spark.sql(f"DROP SCHEMA IF EXISTS {schema} CASCADE")


def test_every_key_occurs_once_in_its_dimension(spark, layout):
    facts = star.publish_trip_star(spark, layout)
    facts = star.publish_trip_star(spark, layout)
    for dimension, key, roles in (
        ("dim_zone", "zone_key", ("pickup_zone_key", "dropoff_zone_key")),
        ("dim_date", "date_key", ("date_key",)),
        ("dim_payment", "payment_key", ("payment_key",)),
    ):
        table = spark.table(layout.gold_table(dimension))
        assert table.count() == table.select(key).distinct().count() == table.dropna(subset=[key]).count()
        for role in roles:
            assert facts.join(table.withColumnRenamed(key, role), role, "left_anti").count() == 0
    assert spark.table(layout.gold_table("dim_date")).where("date IS NULL").count() == 0


def test_tables_of_one_version_stay_together(spark, layout, monkeypatch):
    names = [layout.gold_table(n) for n in ("one", "two")]

    def publish(n):
        rows = lambda stored: spark.range(1).select(F.lit(n).alias("n")) if not stored else stored[names[0]]
        overwrite_together(spark, dict.fromkeys(names, rows), layout.gold_table("both_version"))

    publish(0)
    n = 1
    for stops in stop_at_each_statement(spark, monkeypatch, lambda: publish(n)):
        seen = [spark.table(name).first()["n"] for name in names]
        assert seen[0] == seen[1]
        n += 1
    assert stops > 6
    assert [spark.table(name).first()["n"] for name in names] == [n, n]
    assert len(spark.catalog.listTables("star_gold__data")) == 2
    with pytest.raises(ValueError, match="plain"):
        spark.range(1).write.saveAsTable(layout.gold_table("plain"))
        overwrite_together(spark, {layout.gold_table("plain"): lambda _: spark.range(1)}, layout.gold_table("v"))
