"""Catalog tables: the warehouse layout, schema creation, reads and safe full replacement."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Layout:
    """Where a refresh reads from and writes to.

    ``landing`` is the folder (any Hadoop-compatible URI) holding the monthly trip files and
    the zone CSV. Tables go to ``<catalog>.<schema>.<table>`` with one schema per layer.
    ``location`` optionally roots the schemas' storage (``<location>/<schema>``); when it is
    None, schemas use the catalog's warehouse.
    """

    landing: str
    catalog: str = "spark_catalog"
    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"
    location: str | None = None

    def schema(self, layer: str) -> str:
        return f"{self.catalog}.{getattr(self, layer)}"

    def table(self, layer: str, name: str) -> str:
        return f"{self.schema(layer)}.{name}"

    def bronze_table(self, name: str) -> str:
        return self.table("bronze", name)

    def silver_table(self, name: str) -> str:
        return self.table("silver", name)

    def gold_table(self, name: str) -> str:
        return self.table("gold", name)


def ensure_schemas(spark: SparkSession, layout: Layout, layers: Sequence[str] = ("bronze", "silver", "gold")) -> None:
    """Create the layers' schemas if they are missing. Safe to repeat."""
    for layer in layers:
        if layout.location is None:
            spark.sql("CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:s)", args={"s": layout.schema(layer)})
        else:
            spark.sql(
                "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:s) LOCATION :loc",
                args={"s": layout.schema(layer), "loc": f"{layout.location.rstrip('/')}/{getattr(layout, layer)}"},
            )


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by its qualified name."""
    return spark.read.table(name)


def _quoted(*parts: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)


def _split(name: str) -> tuple[str, str, str]:
    parts = name.split(".")
    if len(parts) != 3:
        raise ValueError(f"expected catalog.schema.table, got {name!r}")
    return parts[0], parts[1], parts[2]


def _data_schema(name: str) -> str:
    """The schema whose tables hold the rows behind a published name."""
    catalog, schema, _ = _split(name)
    return _quoted(catalog, f"{schema}__data")


def _is_view(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "VIEW"


def _view_text(spark: SparkSession, name: str) -> str:
    """The query behind a published name; empty if there is none."""
    if not _is_view(spark, name):
        return ""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {_quoted(*_split(name))}").where("col_name = 'View Text'").first()["data_type"]


def _published(spark: SparkSession, name: str) -> dict[str, str]:
    """The data tables behind a published name, by the value of their slice (``""``: the whole table)."""
    text = _view_text(spark, name)
    return {value or "": table for value, table in re.findall(r"SELECT \*(?:, '([^']*)' AS [^ ]+)? FROM [^ ]+\.`([^`]+)`", text)}


def _publish(spark: SparkSession, name: str, tables: dict[str, str], column: str | None = None) -> None:
    """Let ``name`` show the rows of ``tables``, in one step of the catalog."""
    parts = [
        f"SELECT *{f", '{value}' AS {_quoted(column)}" if column else ''} FROM {_data_schema(name)}.{_quoted(table)}"
        for value, table in sorted(tables.items())
    ]
    spark.sql(f"CREATE OR REPLACE VIEW {_quoted(*_split(name))} AS {' UNION ALL '.join(parts)}")


def _store(spark: SparkSession, df: DataFrame, name: str, partition_by: Sequence[str] = (), version: str | None = None) -> str:
    """Write rows to a data table of their own and return its name."""
    catalog, schema, table = _split(name)
    home = spark.sql(f"DESCRIBE SCHEMA {_quoted(catalog, schema)}").where("info_name = 'Location'").first()["info_value"]
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_data_schema(name)} LOCATION '{home.rstrip('/')}__data'")
    stored = f"{table}__{version or uuid.uuid4().hex[:12]}"
    stored_name = f"{_data_schema(name)}.{_quoted(stored)}"
    if partition_by:
        # Rows that join an empty table register their partitions; for a table made with its rows, all folders are listed.
        df.limit(0).write.mode("errorifexists").partitionBy(*partition_by).saveAsTable(stored_name)
        df.select(*map(_quoted, spark.table(stored_name).columns)).write.insertInto(stored_name)
    else:
        df.write.mode("errorifexists").saveAsTable(stored_name)
    return stored


def recover_table(spark: SparkSession, name: str) -> None:
    """Remove what a stopped replacement of ``name`` left behind.

    Data tables that no reader can see are dropped, so a table must have one writer at a
    time. A plain table that was set aside comes back if nothing has taken its place. Call
    this before reading a table that is about to be replaced.
    """
    catalog, schema, table = _split(name)
    aside = f"{name}__replaced"
    if spark.catalog.tableExists(aside):
        if spark.catalog.tableExists(name):
            spark.sql(f"DROP TABLE {_quoted(*_split(aside))}")
        else:
            spark.sql(f"ALTER TABLE {_quoted(*_split(aside))} RENAME TO {_quoted(schema, table)}")
    if spark.catalog.tableExists(name) and not _is_view(spark, name) and any(c.isPartition for c in spark.catalog.listColumns(name)):
        # A rename moves the folders of partitions; a stop may have left them unregistered.
        spark.sql(f"ALTER TABLE {_quoted(*_split(name))} RECOVER PARTITIONS")
    if spark.catalog.databaseExists(_data_schema(name)):
        seen = set(re.findall(r"`([^`]+)`", _view_text(spark, name)))
        for row in spark.sql(f"SHOW TABLES IN {_data_schema(name)}").collect():
            if re.fullmatch(rf"{re.escape(table.lower())}__[0-9a-f]{{12}}", row["tableName"]) and row["tableName"] not in seen:
                spark.sql(f"DROP TABLE {_data_schema(name)}.{_quoted(row['tableName'])}")


def overwrite_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Create or fully replace a stored table, partitioned by ``partition_by`` if given.

    The rows go to a new data table in the schema ``<schema>__data``, and ``name`` is a view of
    it. Replacing the view is the only step that readers notice, and no file is moved or
    copied. So a failed write or a stop at any point leaves the old rows or the new ones, a plan
    that reads the table itself can be written back to it, and the next call removes leftovers
    (see :func:`recover_table`). Rerunning gives the same table. A plain table of that name,
    made by other means, is replaced too.
    """
    recover_table(spark, name)
    stored = _store(spark, df, name, partition_by)
    if spark.catalog.tableExists(name) and not _is_view(spark, name):
        _, schema, table = _split(name)
        spark.sql(f"ALTER TABLE {_quoted(*_split(name))} RENAME TO {_quoted(schema, f'{table}__replaced')}")
    _publish(spark, name, {"": stored})
    recover_table(spark, name)


def overwrite_slice(spark: SparkSession, df: DataFrame, name: str, column: str, value: str) -> None:
    """Create or replace the rows of a stored table whose ``column`` is ``value``.

    ``df`` holds the rows without that column, which comes last in the table. Each slice is a data
    table of its own, and readers that filter on the column open only the slices they need. As
    in :func:`overwrite_table`, the slice changes in a single step of the catalog.
    """
    if not re.fullmatch(r"[\w.:-]+", value):
        raise ValueError(f"a slice is named by letters, digits and . : - _, got {value!r}")
    recover_table(spark, name)
    slices = _published(spark, name)
    if "" in slices or (not slices and spark.catalog.tableExists(name)):
        raise ValueError(f"{name} is not stored in slices")
    _publish(spark, name, slices | {value: _store(spark, df, name)}, column)
    recover_table(spark, name)


def overwrite_together(spark: SparkSession, tables: dict[str, Callable[[dict[str, DataFrame]], DataFrame]], version_name: str) -> None:
    """Replace several stored tables so that readers always see versions that belong together.

    ``tables`` maps each name to a function that makes its rows; it gets the new tables before it,
    as they were stored. ``version_name`` becomes a view with the current version. Until all tables
    are stored, each name shows its rows of the old version. While the switch is under way, a name
    shows the old or the new rows depending on the current version, which changes in one step. A
    table must keep its columns. Names of plain tables are refused.
    """
    if plain := [name for name in tables if spark.catalog.tableExists(name) and not _is_view(spark, name)]:
        raise ValueError(f"plain tables cannot be replaced together: {', '.join(plain)}")
    current = _quoted(*_split(version_name))
    if not spark.catalog.tableExists(version_name):
        spark.sql(f"CREATE VIEW {current} AS SELECT '' AS version")
    old, new = spark.table(current).first()["version"], uuid.uuid4().hex[:12]
    stored: dict[str, DataFrame] = {}
    for name, rows in tables.items():
        recover_table(spark, name)
        stored[name] = spark.table(f"{_data_schema(name)}.{_quoted(_store(spark, rows(stored), name, version=new))}")
    for name in tables:
        part = lambda version: (
            f"SELECT * FROM {_data_schema(name)}.{_quoted(f'{_split(name)[2]}__{version}')} WHERE (SELECT version FROM {current}) = '{version}'"
        )
        spark.sql(f"CREATE OR REPLACE VIEW {_quoted(*_split(name))} AS {' UNION ALL '.join(map(part, filter(None, (old, new))))}")
    spark.sql(f"CREATE OR REPLACE VIEW {current} AS SELECT '{new}' AS version")
    for name in tables:
        _publish(spark, name, {"": f"{_split(name)[2]}__{new}"})
        recover_table(spark, name)
