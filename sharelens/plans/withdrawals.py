"""Taking wrongly delivered sale files back out of the stored fact and sales cube.

Nothing is rewritten or deleted in the fact: a log of withdrawn files hides
their rows from every reader and keeps the files out of later loads, so the
cost is that of the withdrawn rows, not of the fact. The cube gets a version
without their sums. Each of the two counts once its log names the files, so a
withdrawal that stopped halfway is finished by repeating it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.functions import month_start, percent, segment
from sharelens.operators.checkpoints import reliable_checkpoint
from sharelens.plans import cube, layers
from sharelens.plans.gold import segment_revenue, total
from sharelens.plans.star import Star


class NotLoaded(ValueError):
    """A file to withdraw is in the sales cube but was never loaded into the fact."""


def withdraw_sale_files(star: Star, fact_root: str, cube_root: str, files: DataFrame) -> DataFrame:
    """Withdraw ``files`` (file_name) from both stored results; returns how each month's focal share changes.

    ``fact_root`` is that of ``layers.incremental_file_load`` and
    ``cube_root`` that of ``cube.update_cube``. The withdrawn rows are those
    the fact stored, so the deliveries themselves may be gone. Files that were
    never delivered are recorded too and stay out when they come. The report
    has one row per month with withdrawn rows, and a repeated withdrawal gives
    the same one; undated rows go without a report.
    """
    spark = files.sparkSession
    files = reliable_checkpoint(files.select("file_name").where(F.col("file_name").isNotNull()).distinct())
    in_cube = files.join(cube.applied_files(spark, cube_root), "file_name", "left_semi")
    unknown = in_cube.join(layers.loaded_files(spark, fact_root), "file_name", "left_anti").first()
    if unknown:
        raise NotLoaded(f"load {unknown.file_name!r} into the fact before withdrawing it from the cube")
    stored = layers.recorded_rows(spark, fact_root).join(files, "file_name", "left_semi")
    fact = stored.withColumn("segment", segment("company", star.labels)).join(
        star.products.select("product_key", "category"), "product_key", "left"
    )
    # The cube comes first: a file withdrawn from the fact alone could never be loaded for it.
    left = cube.withdraw_from_cube(fact, star.territories, cube_root, files)
    layers.withdraw_from_fact(spark, fact_root, files)
    return share_changes(fact, left)


def share_changes(withdrawn: DataFrame, left: DataFrame) -> DataFrame:
    """Each month's focal share before and after, from the withdrawn rows and the cube of those left."""
    gone = (
        withdrawn.where(F.col("sale_date").isNotNull())
        .groupBy(month_start("sale_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("rows_withdrawn"), total("revenue").alias("revenue_withdrawn"), total(segment_revenue("focal")).alias("focal"))
    )
    kept = left.groupBy("month").agg(total("revenue").alias("market_left"), total("focal_revenue").alias("focal_left"))
    both = gone.join(kept, "month", "left").withColumns(
        {
            "market_before": F.col("revenue_withdrawn") + F.coalesce("market_left", F.lit(0)),
            "focal_before": F.col("focal") + F.coalesce("focal_left", F.lit(0)),
        }
    )
    return both.select(
        "month",
        "rows_withdrawn",
        "revenue_withdrawn",
        percent("focal_before", "market_before").alias("share_before_pct"),
        percent("focal_left", "market_left").alias("share_after_pct"),
    )
