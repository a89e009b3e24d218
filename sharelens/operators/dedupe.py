"""Deduplication and upsert operators.

All of them are aggregations. Where many rows may be copies of one, Spark
combines them on every task before the shuffle, so that a key held by a third
of all rows costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharelens.operators.checkpoints import stored


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], count_as: str | None = None) -> DataFrame:
    """One row per ``keys`` group: the row with the smallest ``order`` values.

    ``order`` columns come first inside a struct whose minimum Spark keeps per
    group with partial aggregation; remaining columns follow as tiebreakers.
    With ``count_as`` the group's row count is added under that name.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("__best")
    aggs: list[Column] = [best]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    grouped = df.groupBy(*keys).agg(*aggs)
    picked = [F.col(f"__best.{c}").alias(c) for c in (*order, *rest)]
    out = grouped.select(*[F.col(k) for k in keys], *picked, *([F.col(count_as)] if count_as else []))
    return out.select(*df.columns, *([count_as] if count_as else []))


def last_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys`` group: the row with the largest ``order`` values.

    Meant for keys with few rows each. Whole rows are dealt out by key before
    they are sorted, since a sort on both sides of the shuffle would find next
    to nothing to combine.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("__best")
    grouped = df.repartition(*keys).groupBy(*keys).agg(best)
    picked = [F.col(f"__best.{c}").alias(c) for c in (*order, *rest)]
    return grouped.select(*[F.col(k) for k in keys], *picked).select(*df.columns)


def upsert(target: DataFrame, incoming: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Merge ``incoming`` rows into ``target`` by ``keys``; the larger ``version`` wins.

    Rerunning with the same input leaves the result unchanged. Keys, versions
    and a hash of each row tell which keys change; only the rows of these are
    compared in full, all others stay as they are in ``target``.
    """
    incoming = incoming.select(*target.columns)
    if target.isEmpty():
        return last_by(incoming, keys, [version])
    changed = stored(changed_keys(target, incoming, keys, version), "changed-keys")  # few as a rule, and then sent to every task
    same_key = [F.col(f"rows.{k}").eqNullSafe(F.col(f"changed.{k}")) for k in keys]

    def rows(df: DataFrame, how: str) -> DataFrame:
        return df.alias("rows").join(changed.alias("changed"), same_key, how)

    merged = last_by(rows(target, "left_semi").unionByName(rows(incoming, "left_semi")), keys, [version])
    return rows(target, "left_anti").unionByName(merged)


def changed_keys(target: DataFrame, incoming: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """The keys whose single row in ``target`` is not certain to stay when ``incoming`` is merged."""
    row = F.xxhash64(*[c for c in target.columns if c not in keys])
    nothing = [F.lit(None).cast(target.schema[version].dataType), F.lit(None).cast("long")]
    names = ["__old_at", "__old_row", "__new_at", "__new_row"]

    def brief(df: DataFrame, values: Sequence[Column]) -> DataFrame:
        return df.select(*keys, *[value.alias(name) for value, name in zip(values, names)])

    here = [F.col(version), row]
    found = brief(target, here + nothing).unionByName(brief(incoming, nothing + here)).groupBy(*keys).agg(
        F.count("__old_row").alias("kept"),
        F.count("__new_row").alias("arrived"),
        F.max("__old_at").alias("old_at"),
        F.max("__new_at").alias("new_at"),
        F.max("__old_row").alias("old_row"),
        F.max_by("__new_row", "__new_at").alias("new_row"),
    )
    older = F.col("old_at").isNotNull() & (F.col("new_at").isNull() | (F.col("new_at") < F.col("old_at")))
    equal = (F.col("new_at") == F.col("old_at")) & (F.col("new_row") == F.col("old_row"))
    stays = (F.col("kept") == 1) & ((F.col("arrived") == 0) | older | F.coalesce(equal, F.lit(False)))
    return found.where(~stays).select(*keys)


def duplicate_count(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows minus distinct rows (all columns, null equal to null), per ``by`` group."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return copies.groupBy(*by).agg(
        F.sum("__copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows"))
