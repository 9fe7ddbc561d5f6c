"""Stops, odd files and odd values that once lost or changed data."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from taxilake.operators.conform import filter_non_negative
from taxilake.operators.graph import connected_components, pagerank
from taxilake.operators.joins import size_checked_join
from taxilake.plans.estimates import stratified_trip_sample
from taxilake.sources.catalog import overwrite_slice, overwrite_table, recover_table
from taxilake.sources.files import scan_csv
from taxilake.streaming.trips import read_files, run


@pytest.fixture
def table(spark):
    spark.sql("CREATE SCHEMA IF NOT EXISTS recovery")
    name = "spark_catalog.recovery.kept"
    yield name
    spark.sql("DROP SCHEMA recovery CASCADE")
    spark.sql("DROP SCHEMA IF EXISTS recovery__data CASCADE")


def stop_at_each_statement(spark, monkeypatch, job):
    """Run ``job`` again and again, stopped before its first, second, ... catalog statement; yield each time."""
    sql, stop_at = spark.sql, 0
    while True:
        stop_at += 1
        count = 0

        def stopping(text, *args, **kwargs):
            nonlocal count
            if text.startswith(("ALTER", "DROP", "CREATE")):
                count += 1
                if count == stop_at:
                    raise KeyboardInterrupt
            return sql(text, *args, **kwargs)

        monkeypatch.setattr(spark, "sql", stopping)
        try:
            job()
            return
        except KeyboardInterrupt:
            pass
        finally:
            monkeypatch.undo()
        yield stop_at


@pytest.mark.parametrize("partition_by", [(), ("part",)])
def test_replacement_survives_a_stop_at_each_catalog_step(spark, table, monkeypatch, partition_by):
    rows = lambda n: spark.range(n).withColumn("part", F.col("id") % 2)
    overwrite_table(spark, rows(3), table, partition_by)
    stops = 0
    for _ in stop_at_each_statement(spark, monkeypatch, lambda: overwrite_table(spark, rows(5), table, partition_by)):
        stops += 1
        found = spark.table(table).count()
        assert found in (3, 5)
        recover_table(spark, table)
        assert spark.table(table).count() == found
        overwrite_table(spark, rows(3), table, partition_by)
    assert stops >= 3
    assert spark.table(table).count() == 5
    assert [t.name for t in spark.catalog.listTables("recovery")] == ["kept"]
    assert len(spark.catalog.listTables("recovery__data")) == 1


@pytest.mark.parametrize("partition_by", [(), ("part",)])
def test_a_plain_table_is_replaced_and_comes_back_after_a_stop(spark, table, monkeypatch, partition_by):
    rows = lambda n: spark.range(n).withColumn("part", F.col("id") % 2)

    def plain():
        recover_table(spark, table)
        if spark.catalog.tableExists(table):
            spark.sql(f"DROP {'VIEW' if spark.catalog.getTable(table).tableType == 'VIEW' else 'TABLE'} {table}")
        rows(3).write.partitionBy(*partition_by).saveAsTable(table)

    plain()
    for _ in stop_at_each_statement(spark, monkeypatch, lambda: overwrite_table(spark, rows(5), table, partition_by)):
        recover_table(spark, table)
        assert spark.table(table).count() in (3, 5)
        plain()
    assert spark.table(table).count() == 5
    assert [t.name for t in spark.catalog.listTables("recovery")] == ["kept"]


def test_slices_change_alone_and_in_one_step(spark, table, monkeypatch):
    for month, n in (("2024-01", 3), ("2024-02", 4)):
        overwrite_slice(spark, spark.range(n), table, "month", month)
    for _ in stop_at_each_statement(spark, monkeypatch, lambda: overwrite_slice(spark, spark.range(7), table, "month", "2024-01")):
        counts = {r.month: r["count"] for r in spark.table(table).groupBy("month").count().collect()}
        assert counts in ({"2024-01": 3, "2024-02": 4}, {"2024-01": 7, "2024-02": 4})
        overwrite_slice(spark, spark.range(3), table, "month", "2024-01")
    assert spark.table(table).where("month = '2024-01'").count() == 7
    assert len({f.split("/")[-2] for f in spark.table(table).where("month = '2024-02'").inputFiles()}) == 1
    with pytest.raises(ValueError, match="slice"):
        overwrite_slice(spark, spark.range(1), table, "month", "it's")


def test_csv_keeps_doubled_quotes_commas_and_line_breaks(spark, scratch_dir):
    path = f"{scratch_dir}/zones.csv"
    with open(path, "w") as file:
        file.write('LocationID,Zone,service_zone\n1,"The ""Old"" Dock, East\nSide",Boro Zone\n')
    assert [tuple(r) for r in scan_csv(spark, path).collect()] == [("1", 'The "Old" Dock, East\nSide', "Boro Zone")]


def test_a_file_dated_1970_is_read_after_a_restart(spark, scratch_dir):
    landing, target = f"{scratch_dir}/landing", f"{scratch_dir}/target"

    def arrive(name, number, when):
        spark.range(number, number + 1).coalesce(1).write.parquet(f"{landing}/{name}")
        for part in os.listdir(f"{landing}/{name}"):
            os.utime(f"{landing}/{name}/{part}", (when, when))
        stream = read_files(spark, f"{landing}/*", spark.range(1).schema)
        run(stream.writeStream.format("parquet").option("path", target).option("checkpointLocation", f"{scratch_dir}/log"))

    arrive("new", 1, dt.datetime(2024, 1, 1).timestamp())
    arrive("old", 2, 1)
    assert sorted(r.id for r in spark.read.parquet(target).collect()) == [1, 2]


def test_nan_counts_as_non_negative(spark):
    rows = spark.createDataFrame([(float("nan"),), (-1.0,), (0.0,), (None,)], "x double")
    assert filter_non_negative(rows, "x").count() == 2


def test_sample_does_not_depend_on_partitions(spark):
    trips = spark.range(5000).withColumn("service_type", F.lit("green"))
    one, other = (stratified_trip_sample(trips.repartition(n), 0.1) for n in (1, 7))
    assert sorted(one.collect()) == sorted(other.collect())
    assert 400 < one.count() < 600
    assert stratified_trip_sample(trips, fractions={"yellow": 1.0}).count() == 0


def test_copies_of_a_row_are_drawn_one_by_one(spark):
    copies = spark.range(5000).select("id", F.lit("green").alias("service_type"))
    assert 400 < stratified_trip_sample(copies, 0.1, row_id="id").count() < 600
    assert stratified_trip_sample(copies.drop("id"), 0.1).count() in (0, 5000)


def test_unfinished_graph_iterations_are_errors(spark):
    chain = spark.range(40).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"), F.lit(1).alias("weight"))
    with pytest.raises(RuntimeError):
        pagerank(chain, max_iter=2)
    with pytest.raises(RuntimeError):
        connected_components(spark.range(41), chain.select(F.col("src").alias("a"), F.col("dst").alias("b")), max_iter=1)


def test_salted_join_matches_the_plain_one(spark):
    facts = spark.range(200).withColumn("key", F.col("id") % 3)
    dim = spark.range(2).select(F.col("id").alias("key"), F.lit("x").alias("name"))
    salted = size_checked_join(facts, dim, "key", max_broadcast_rows=0)
    assert sorted(salted.collect(), key=str) == sorted(facts.join(dim, "key", "left").collect(), key=str)
