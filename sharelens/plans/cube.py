"""The dashboard's sales by territory, month and category, kept current file by file.

The cube is small (months × territories × categories), so every update writes
it anew: the last version plus the sums of the files that came since. A run
first writes its version and then, in one file, records which files it
applied. That record is what makes a version count, so a run stopped at any
point has either applied its files or not, and no file is applied twice. Files delivered by
mistake are taken out the same way, by a version without their sums.
Updates of one cube run one after the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharelens.operators.checkpoints import reliable_checkpoint
from sharelens.plans.analytics import sales_by_territory_month_category
from sharelens.plans.gold import total
from sharelens.plans.layers import LOG_SCHEMA, new_run_id, read_or_empty, record_files, withdrawn_files
from sharelens.plans.star import Star, fact_lines, typed_sale_lines

KEYS = ("month", "territory_key", "territory", "category")
SUMS = ("quantity", "revenue", "focal_revenue", "chain_revenue", "other_revenue")
CUBE_SCHEMA = (
    "month date, territory_key long, territory string, category string, lines long, "
    + ", ".join(f"{name} decimal(38,9)" for name in SUMS)
)


def applied_files(spark: SparkSession, root: str) -> DataFrame:
    """(file_name, run_id) of every file ever added to the cube, a file without any counted line too."""
    return read_or_empty(spark, f"{root.rstrip('/')}/applied_files", LOG_SCHEMA)


def read_cube(spark: SparkSession, root: str) -> DataFrame:
    """The newest recorded version of the cube; no rows before the first update."""
    runs = applied_files(spark, root).unionByName(withdrawn_files(spark, root))
    run = runs.agg(F.max("run_id")).first()[0]
    return read_or_empty(spark, _version(root, run or "none"), CUBE_SCHEMA)


def _version(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/cube/run_id={run_id}"


def update_cube(star: Star, root: str, files: DataFrame | None = None) -> DataFrame:
    """Add the lines of new files to the stored cube; returns its new version.

    ``files`` (file_name) names the files to apply, else all delivered ones are.
    Those applied before or withdrawn are left out.
    Keys and categories are those of the star's dimensions. Late lines change
    their own sale month, and without new files nothing is written.
    """
    spark = star.raw_sales.sparkSession
    files = files if files is not None else star.raw_sales.select("file_name").distinct()
    known = applied_files(spark, root).unionByName(withdrawn_files(spark, root))
    new = reliable_checkpoint(files.join(known, "file_name", "left_anti"))
    if new.isEmpty():
        return read_cube(spark, root)
    lines = typed_sale_lines(star.raw_sales.join(new, "file_name", "left_semi"), star.labels)
    added = sales_by_territory_month_category(fact_lines(lines, star.located_stores, star.products), star.territories)
    _write_version(added, new, root, "applied_files")
    return read_cube(spark, root)


def withdraw_from_cube(fact: DataFrame, territories: DataFrame, root: str, files: DataFrame) -> DataFrame:
    """Take files back out of the stored cube; returns its new version.

    ``fact`` holds the fact rows of these ``files`` (file_name) with their
    category and segment. Only files that are in the cube change it, but all
    are recorded, so that later updates leave them out. Groups without any
    other line go. Files withdrawn before are ignored.
    """
    spark = files.sparkSession
    new = reliable_checkpoint(files.join(withdrawn_files(spark, root), "file_name", "left_anti"))
    if not new.isEmpty():
        held = new.join(applied_files(spark, root), "file_name", "left_semi")
        sums = sales_by_territory_month_category(fact.join(held, "file_name", "left_semi"), territories)
        less = sums.select(*KEYS, *[(-F.col(name)).alias(name) for name in ("lines", *SUMS)])
        _write_version(less, new, root, "withdrawn_files")
    return read_cube(spark, root)


def _write_version(change: DataFrame, files: DataFrame, root: str, log: str) -> None:
    """Write the cube with ``change`` added to its sums, then record the files behind it."""
    both = read_cube(change.sparkSession, root).unionByName(change)
    cube = both.groupBy(*KEYS).agg(F.sum("lines").alias("lines"), *[total(name).alias(name) for name in SUMS])
    run_id = new_run_id()
    cube.where(F.col("lines") > 0).write.mode("errorifexists").parquet(_version(root, run_id))
    record_files(files, run_id, f"{root.rstrip('/')}/{log}")
