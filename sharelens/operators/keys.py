"""Gap-free surrogate keys 1..N in a global order.

A window with ``ORDER BY`` and no ``PARTITION BY`` sends every row to one
task. ``sequence_key`` instead range-partitions the rows by the order (with
a seeded random tiebreak, so that a hot key or a large group of identical
rows is split over several ranges), numbers rows inside each range by
position after a local sort, and adds the row count of all earlier ranges.
Range bounds come from a sample whose seed changes with every evaluation
of the plan, so the numbered ranges are written once with a reliable
checkpoint; the counts and the keys both read that copy, and a lost task
rereads it instead of recomputing different ranges.

``bounded=True`` takes the single-task window instead; use it only for tables
whose size is bounded by the domain (territory labels, the product
catalogue), where it saves a job. Otherwise the input is checkpointed first,
so that sampling, shuffling and counting read it instead of recomputing it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharelens.operators.checkpoints import reliable_checkpoint

_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def _range_count(df: DataFrame) -> int:
    """Ranges for a materialized input: at least one per input partition, so
    each range stays near the size of an input split as the data grows."""
    shuffle = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    try:
        return max(shuffle, df.rdd.getNumPartitions())
    except Exception:
        return shuffle


def sequence_key(
    df: DataFrame,
    order: Sequence[Column],
    key: str,
    *,
    bounded: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """``df`` with a long column ``key`` numbering its rows 1..N by ``order``.

    Rows equal in every ordering column take consecutive keys in any order.
    The key column comes first.
    """
    columns = df.columns
    if bounded:
        numbered = F.row_number().over(Window.orderBy(*order)).cast("long")
        return df.select(numbered.alias(key), *columns)

    # Range bounds are sampled from the input by a job of its own, so the
    # input is materialized first rather than computed for the sample and
    # again for the shuffle.
    df = reliable_checkpoint(df)
    n = partitions or _range_count(df)
    tiebreak = "__tiebreak"
    position = "__position"
    ranged = (
        df.withColumn(tiebreak, F.rand(7))
        .repartitionByRange(n, *order, F.col(tiebreak))
        .sortWithinPartitions(*order, F.col(tiebreak))
        .withColumn(position, F.monotonically_increasing_id())
        .drop(tiebreak)
    )
    ranged = reliable_checkpoint(ranged)

    part = F.shiftright(F.col(position), _ROW_BITS).alias("__part")
    counts = ranged.groupBy(part).agg(F.count(F.lit(1)).alias("__rows"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "__part", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__offset")
    )
    numbered = ranged.withColumn("__part", F.shiftright(F.col(position), _ROW_BITS)).join(
        F.broadcast(offsets), "__part"
    )
    key_col = (F.col("__offset") + F.col(position).bitwiseAND(F.lit(_ROW_MASK)) + 1).cast(
        "long"
    )
    return numbered.select(key_col.alias(key), *columns)


def group_sequence_key(df: DataFrame, groups: Sequence[Column], order: Sequence[Column], key: str, written: bool = False) -> DataFrame:
    """``df`` with a long column ``key`` numbering its rows 1..N by ``groups``, then ``order``.

    ``groups`` are two expressions without nulls: one with few values, such as
    the day, and one that splits each of them into groups a task can sort,
    such as the store. Counts per group give each group's first key and rows
    are numbered inside their group, so no range bounds are sampled and the
    rows are written once only, to be counted and numbered from the same copy.
    Rows that come from ``written`` tables, and so are the same whenever they
    are read, are not copied at all: counting them needs the groups only.
    The key column comes first.
    """
    columns = df.columns
    names = ["__major", "__minor"]
    rows = df.select("*", *[group.alias(name) for group, name in zip(groups, names)])
    rows = rows if written else reliable_checkpoint(rows)
    counts = rows.groupBy(*names).agg(F.count(F.lit(1)).alias("__rows"))
    earlier = (Window.unboundedPreceding, -1)
    majors = counts.groupBy("__major").agg(F.sum("__rows").alias("__rows")).select(
        "__major", F.sum("__rows").over(Window.orderBy("__major").rowsBetween(*earlier)).alias("__before")
    )
    inside = F.sum("__rows").over(Window.partitionBy("__major").orderBy("__minor").rowsBetween(*earlier))
    zero = F.lit(0)
    firsts = counts.select(*names, inside.alias("__inside")).join(majors, "__major").select(
        *names, (F.coalesce("__before", zero) + F.coalesce("__inside", zero)).alias("__first")
    )
    # Numbered before the join, which then finds the rows sorted by group.
    placed = rows.withColumn("__place", F.row_number().over(Window.partitionBy(*names).orderBy(*order)))
    return placed.join(firsts, names).select((F.col("__first") + F.col("__place")).cast("long").alias(key), *columns)


def running_total(
    df: DataFrame,
    order: Sequence[Column],
    weight: str,
    name: str,
    *,
    bounded: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """``df`` plus ``name``: the sum of ``weight`` over all rows up to this one by ``order``.

    Rows that tie on ``order`` are summed in any order among themselves.
    Inputs declared ``bounded`` use one ordered window; all others are
    range-partitioned and checkpointed, summed inside each range, and
    offset by the totals of all earlier ranges.
    """
    upto = Window.unboundedPreceding
    if bounded:
        return df.withColumn(name, F.sum(weight).over(Window.orderBy(*order).rowsBetween(upto, 0)))

    df = reliable_checkpoint(df)
    n = partitions or _range_count(df)
    ranged = (
        df.withColumn("__tiebreak", F.rand(11))
        .repartitionByRange(n, *order, F.col("__tiebreak"))
        .withColumn("__part", F.spark_partition_id())
    )
    ranged = reliable_checkpoint(ranged)
    totals = ranged.groupBy("__part").agg(F.sum(weight).alias("__total"))
    earlier = Window.orderBy("__part").rowsBetween(upto, -1)
    offsets = totals.select("__part", F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__offset"))
    local = Window.partitionBy("__part").orderBy(*order, F.col("__tiebreak")).rowsBetween(upto, 0)
    summed = ranged.join(F.broadcast(offsets), "__part").withColumn(
        name, F.col("__offset") + F.sum(weight).over(local)
    )
    return summed.drop("__part", "__tiebreak", "__offset")
