"""Raw Parquet tables of the retail workload.

The raw layer holds five tables, each one Parquet data set named after the
table inside a folder:

* ``branches``         store master file (store_id, territory, region, store_cluster)
* ``products``         product catalogue (product_id, category, product_name)
* ``product_updates``  product change feed
* ``sale_records``     staged sale lines, all fields as delivered text
* ``landing_lines``    landed CSV files, one row per physical line

Reads are lazy: Catalyst prunes the columns and pushes the filters of each
query into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = ("branches", "products", "product_updates", "sale_records", "landing_lines")
# Tables with one row per delivered line or change, which grow with the data
# and carry the CPU-heavy parsing; the master files stay small.
LINE_TABLES = ("sale_records", "landing_lines", "product_updates")
# Inputs of more splits than this are never spread, however many cores there
# are: shuffling that much data would cost more than the idle cores.
MOST_SPLITS_SPREAD = 32


def read_table(spark: SparkSession, folder: str, name: str, min_splits: int | None = None) -> DataFrame:
    """The Parquet data set ``<folder>/<name>.parquet``.

    Parquet splits by row group, so a line table stored as few large row
    groups is scanned by few tasks while the cleaning rules (regular
    expressions, casts) are CPU-bound per row. When a line table's scan
    (see ``LINE_TABLES``) has fewer splits than ``min_splits`` (the session's
    default parallelism unless given), and no more than
    ``MOST_SPLITS_SPREAD``, its rows are spread over that many partitions by
    a seeded random key (no sort, unlike round-robin); Catalyst still prunes
    columns below the spread. Larger inputs are read as they are.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return spread(df, min_splits) if name in LINE_TABLES else df


def spread(df: DataFrame, min_splits: int | None = None) -> DataFrame:
    """``df`` spread evenly over ``min_splits`` partitions when it has few."""
    try:
        want = min_splits or df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        return df
    if splits < want and splits <= MOST_SPLITS_SPREAD:
        return df.repartition(want, F.rand(29))
    return df


@dataclass(frozen=True)
class RawTables:
    """The raw inputs of one run."""

    stores: DataFrame
    products: DataFrame
    sales: DataFrame
    product_updates: DataFrame | None = None
    landing_lines: DataFrame | None = None


def read_raw_tables(spark: SparkSession, folder: str) -> RawTables:
    """All raw tables of a folder."""
    return RawTables(
        stores=read_table(spark, folder, "branches"),
        products=read_table(spark, folder, "products"),
        sales=read_table(spark, folder, "sale_records"),
        product_updates=read_table(spark, folder, "product_updates"),
        landing_lines=read_table(spark, folder, "landing_lines"),
    )
