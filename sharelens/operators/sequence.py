"""Neighbouring rows in a long ordered group, without sending the group to one task.

``lag``/``lead`` over ``Window.partitionBy(key)`` hold a whole key in one
task. Here each key's rows are split by a bucket column that never
decreases along the order (such as the day of a timestamp): a window per
(key, bucket) finds neighbours inside a bucket, and the first (or last) row
of a bucket takes its neighbour from the nearest earlier (or later) bucket,
looked up in a table with one row per (key, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _same(keys: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
    return cond


def with_neighbour(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    bucket: str,
    columns: Sequence[str],
    prefix: str,
    direction: str = "previous",
) -> DataFrame:
    """``df`` plus ``prefix + c`` for each of ``columns``: the value on the
    previous (or next) row of the same ``key`` by ``order``.

    ``order`` columns sort ascending with nulls first; ``bucket`` must sort
    the same way as ``order`` (equal or larger along it) and may be null.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction is 'previous' or 'next'")
    forward = direction == "previous"
    sort = [F.col(c).asc_nulls_first() if forward else F.col(c).desc_nulls_last() for c in order]
    inner = Window.partitionBy(*key, bucket).orderBy(*sort)
    step = F.lag if forward else F.lead
    inner_sort = [F.col(c).asc_nulls_first() for c in order]
    inner_w = Window.partitionBy(*key, bucket).orderBy(*inner_sort)
    rows = df.withColumn("__edge_rank", F.row_number().over(inner))
    for c in columns:
        rows = rows.withColumn(prefix + c, step(c).over(inner_w))

    packed = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"__v_{c}") for c in columns])
    ends = df.groupBy(*key, bucket).agg((F.max(packed) if forward else F.min(packed)).alias("__end"))
    by_bucket = Window.partitionBy(*key).orderBy(
        F.col(bucket).asc_nulls_first() if forward else F.col(bucket).desc_nulls_last()
    )
    ends = ends.withColumn("__across", F.lag("__end").over(by_bucket)).drop("__end")

    joined = rows.alias("r").join(ends.alias("e"), _same([*key, bucket], "r", "e"), "left")
    out = joined.select(
        "r.*",
        *[F.col(f"e.__across.__v_{c}").alias(f"__across_{c}") for c in columns],
    )
    for c in columns:
        out = out.withColumn(
            prefix + c,
            F.when(F.col("__edge_rank") == 1, F.col(f"__across_{c}")).otherwise(F.col(prefix + c)),
        ).drop(f"__across_{c}")
    return out.drop("__edge_rank")


def bucketed_row_number(
    df: DataFrame, key: Sequence[str], order: Sequence[str], bucket: str, name: str
) -> DataFrame:
    """``df`` plus ``name``: 1.. per ``key`` by ``order`` (ascending, nulls first).

    Rows are numbered inside each (key, bucket) and offset by the row counts
    of the key's earlier buckets, taken from one row per (key, bucket).
    """
    inner = Window.partitionBy(*key, bucket).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    counts = df.groupBy(*key, bucket).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*key).orderBy(F.col(bucket).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(earlier), F.lit(0))).drop("__n")
    rows = df.withColumn("__inner", F.row_number().over(inner))
    joined = rows.alias("r").join(offsets.alias("o"), _same([*key, bucket], "r", "o"), "left")
    return joined.select("r.*", (F.col("o.__offset") + F.col("r.__inner")).cast("int").alias(name)).drop("__inner")
