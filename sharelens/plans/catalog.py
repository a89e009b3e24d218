"""The layers' tables under fixed names in the session's catalog.

A published table points at the files of a layer's newest finished build, so
nothing is copied and publishing costs the same however large the tables are.
When it exists already, only its location changes, in one step: queries read
either the old build or the new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sharelens.plans.layers import GOLD, SILVER, STAGING, Warehouse


class NotPublished(RuntimeError):
    """A name is taken by a table that publishing would destroy."""


def _quoted(*names: str) -> str:
    return ".".join(f"`{name}`" for name in names)


def publish_table(spark: SparkSession, namespace: str, table: str, schema: StructType, path: str) -> None:
    """Let ``namespace.table`` show the Parquet files in ``path``.

    A table with other columns is replaced, unless the catalog owns its files
    and would delete them.
    """
    name = _quoted(namespace, table)
    if spark.catalog.tableExists(name):
        same = spark.table(name).schema.simpleString() == schema.simpleString()
        if not same and spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise NotPublished(f"{name} holds files of its own with other columns; drop or rename it first")
        if same:
            location = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")  # an external table's files stay
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def publish_layers(
    spark: SparkSession, warehouse: Warehouse, staging: str = "staging", dataset: str = "dataset"
) -> DataFrame:
    """Publish the staging tables in one namespace, the star schema and dashboard tables in another.

    Missing namespaces are created and their other tables left alone. The
    tables of a layer all come from one build. Returns (namespace, table_name,
    row_count, column_count) as read back by name.
    """
    places = {"staging": (staging, STAGING), "silver": (dataset, SILVER), "gold": (dataset, GOLD)}
    rows = []
    for layer, (namespace, tables) in places.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(namespace)}")
        run = warehouse.newest_run(spark, layer)
        for table in tables:
            # The text behind a coerced revenue serves later layers only.
            schema = warehouse.read_run(spark, layer, table, run).drop("revenue_text").schema
            publish_table(spark, namespace, table, schema, warehouse.run_path(layer, table, run))
            published = spark.table(_quoted(namespace, table))
            rows.append((namespace, table, published.count(), len(published.columns)))
    return spark.createDataFrame(rows, "namespace string, table_name string, row_count long, column_count int")
