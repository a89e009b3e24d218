"""Market-share analytics over the fact rows.

Every table here aggregates the fact rows (repeats and catalogue fan-out
count) with partial aggregation before any shuffle, and windows only run on
the aggregated tables, whose size is bounded by territories, stores,
products and months rather than by sale lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharelens.functions import month_start, percent
from sharelens.operators.keys import sequence_key
from sharelens.plans.gold import add_totals, segment_revenue, split_sums, total
from sharelens.settings import TOTAL_TYPE


def _month_index(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.year(c) * 12 + F.month(c)


def monthly_share_mom(monthly: DataFrame) -> DataFrame:
    """The monthly series with the change from the calendar month before.

    ``monthly`` is the monthly share table, a row for each month. The row
    before counts only if it is exactly one month older, so a gap gives nulls.
    """
    last = Window.orderBy("month")
    follows = F.lag("month").over(last) == F.add_months("month", -1)
    joined = monthly.select(
        "*",
        F.when(follows, F.lag("focal_share_pct").over(last)).alias("prev_focal_share_pct"),
        F.when(follows, F.lag("focal_revenue").over(last)).alias("prev_focal_revenue"),
    )
    growth = F.try_divide(
        F.lit(100.0) * (F.col("focal_revenue").cast("decimal(37,9)") - F.col("prev_focal_revenue").cast("decimal(37,9)")).cast("double"),
        F.col("prev_focal_revenue").cast("double"),
    )
    return joined.select(
        "month",
        "focal_revenue",
        "chain_revenue",
        "focal_share_pct",
        "chain_share_pct",
        "prev_focal_share_pct",
        (F.col("focal_share_pct") - F.col("prev_focal_share_pct")).alias("share_change_pp"),
        growth.alias("focal_revenue_growth_pct"),
    )


def _positive_lines(fact: DataFrame) -> DataFrame:
    return fact.where((F.col("quantity") > 0) & (F.col("unit_price") > 0))


def _side_sums() -> list[Column]:
    focal = F.col("segment") == "focal"
    zero = F.lit(0).cast("decimal(23,9)")
    return [
        total(F.when(focal, F.col("line_amount")).otherwise(zero)).alias("focal_amount"),
        total(F.when(focal, F.col("quantity")).otherwise(zero)).alias("focal_quantity"),
        F.count_if(focal).alias("focal_lines"),
        total(F.when(~focal, F.col("line_amount")).otherwise(zero)).alias("competitor_amount"),
        total(F.when(~focal, F.col("quantity")).otherwise(zero)).alias("competitor_quantity"),
        F.count_if(~focal).alias("competitor_lines"),
    ]


def _gap_columns(keys: list[str]) -> list[Column]:
    focal = F.when(
        F.col("focal_lines") > 0,
        F.try_divide(F.col("focal_amount").cast("double"), F.col("focal_quantity").cast("double")),
    )
    competitor = F.when(
        F.col("competitor_lines") > 0,
        F.try_divide(F.col("competitor_amount").cast("double"), F.col("competitor_quantity").cast("double")),
    )
    return [
        *[F.col(k) for k in keys],
        focal.alias("focal_avg_price"),
        competitor.alias("competitor_avg_price"),
    ]


def _with_gap(df: DataFrame) -> DataFrame:
    gap = F.try_divide(
        F.lit(100.0) * (F.col("focal_avg_price") - F.col("competitor_avg_price")),
        F.col("competitor_avg_price"),
    )
    return df.withColumn("gap_pct", gap)


def price_gap(fact: DataFrame) -> DataFrame:
    """Average price (amount / quantity) of the focal company against competitors.

    Only rows with positive quantity and price count. One row per product
    id, plus one row with a null id for the whole market; the market row is
    summed from the per-product sums, so the fact is aggregated once.
    """
    per_product = _positive_lines(fact).groupBy("product_id").agg(*_side_sums())
    sums = ["focal_amount", "focal_quantity", "focal_lines", "competitor_amount", "competitor_quantity", "competitor_lines"]
    market = (
        per_product.agg(*[F.sum(c).alias(c) for c in sums])
        .where(F.col("focal_lines").isNotNull())
        .select(F.lit(None).cast("string").alias("product_id"), *sums)
    )
    both = per_product.unionByName(market)
    priced = _with_gap(both.select(*_gap_columns(["product_id"]), "focal_lines", "competitor_lines"))
    return priced.select(
        "product_id",
        "focal_avg_price",
        "competitor_avg_price",
        "gap_pct",
        F.col("focal_lines").cast("long"),
        F.col("competitor_lines").cast("long"),
    )


def price_gap_monthly(fact: DataFrame) -> DataFrame:
    """Monthly average price gap between the focal company and competitors."""
    monthly = (
        _positive_lines(fact)
        .where(F.col("sale_date").isNotNull())
        .groupBy(month_start("sale_date").alias("month"))
        .agg(*_side_sums())
    )
    priced = _with_gap(monthly.select(*_gap_columns(["month"])))
    return priced.select("month", "focal_avg_price", "competitor_avg_price", "gap_pct")


def _territory_sums(fact: DataFrame) -> DataFrame:
    return fact.groupBy("territory_key").agg(
        *split_sums(),
        F.count_distinct("store_key").alias("stores"),
        F.count(F.lit(1)).alias("lines"),
    )


def territory_share(fact: DataFrame, territories: DataFrame) -> DataFrame:
    """Revenue split, focal share, store count and line count per territory."""
    sums = _territory_sums(fact).join(territories.select("territory_key", "territory"), "territory_key", "left")
    return sums.select(
        "territory_key",
        "territory",
        "focal_revenue",
        "chain_revenue",
        "other_revenue",
        "market_revenue",
        percent("focal_revenue", "market_revenue").alias("focal_share_pct"),
        "stores",
        "lines",
    )


def territory_growth_potential(fact: DataFrame, territories: DataFrame) -> DataFrame:
    """Territories ranked by competitor revenue, the revenue the focal company could win.

    Rank 1 is the territory with the most potential; ties go to the smaller
    territory label. The ranking window runs over one row per territory.
    """
    sums = fact.groupBy("territory_key").agg(*split_sums())
    labelled = sums.join(territories.select("territory_key", "territory"), "territory_key", "left").withColumn(
        "competitor_revenue", add_totals("chain_revenue", "other_revenue")
    )
    order = Window.orderBy(F.desc("competitor_revenue"), F.asc("territory"), F.asc("territory_key"))
    return labelled.select(
        F.row_number().over(order).alias("rank"),
        "territory_key",
        "territory",
        "focal_revenue",
        "competitor_revenue",
        "market_revenue",
        percent("focal_revenue", "market_revenue").alias("focal_share_pct"),
    )


def sales_by_territory_month_category(fact: DataFrame, territories: DataFrame) -> DataFrame:
    """Dated fact rows summed by month, territory and product category (null a group)."""
    sums = (
        fact.where(F.col("sale_date").isNotNull())
        .groupBy(month_start("sale_date").alias("month"), "territory_key", "category")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            total("quantity").alias("quantity"),
            total("revenue").alias("revenue"),
            total(segment_revenue("focal")).alias("focal_revenue"),
            total(segment_revenue("chain")).alias("chain_revenue"),
            total(segment_revenue("other")).alias("other_revenue"),
        )
    )
    labelled = sums.join(territories.select("territory_key", "territory"), "territory_key", "left")
    return labelled.select(
        "month",
        "territory_key",
        "territory",
        "category",
        "lines",
        "quantity",
        "revenue",
        "focal_revenue",
        "chain_revenue",
        "other_revenue",
    )


def daily_market_revenue(fact: DataFrame) -> DataFrame:
    """Revenue split per sale date (no gap filling)."""
    return (
        fact.where(F.col("sale_date").isNotNull())
        .groupBy("sale_date")
        .agg(*split_sums(), F.count(F.lit(1)).alias("lines"))
    )


def store_share_ranking(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Per store: market revenue, focal share, share of its territory and rank there.

    Stores grow with the business and one territory may hold many of them,
    so no window runs per territory: stores get one ordered key by
    (territory, revenue descending, store id), and a store's rank is its key
    minus the first key of its territory. Territory totals and first keys
    come from small per-territory aggregates.
    """
    sums = fact.groupBy("store_key").agg(
        total("revenue").alias("market_revenue"), total(segment_revenue("focal")).alias("focal_revenue")
    )
    labelled = sums.join(stores.select("store_key", "store_id", "territory_key"), "store_key")
    ordered = sequence_key(
        labelled,
        [F.col("territory_key").asc_nulls_first(), F.col("market_revenue").desc(), F.col("store_id")],
        "__order",
        bounded=None,
    )
    per_territory = ordered.groupBy("territory_key").agg(
        F.sum("market_revenue").alias("__territory_revenue"), F.min("__order").alias("__first")
    )
    ranked = ordered.join(per_territory, "territory_key")
    return ranked.select(
        "store_key",
        "store_id",
        "territory_key",
        "market_revenue",
        "focal_revenue",
        percent("focal_revenue", "market_revenue").alias("focal_share_pct"),
        percent("market_revenue", "__territory_revenue").alias("territory_pct"),
        (F.col("__order") - F.col("__first") + 1).cast("int").alias("rank_in_territory"),
    )


def product_share_trend(fact: DataFrame) -> DataFrame:
    """Monthly focal share per product with the change from the calendar month before."""
    monthly = (
        fact.where(F.col("sale_date").isNotNull())
        .groupBy("product_id", month_start("sale_date").alias("month"))
        .agg(total(segment_revenue("focal")).alias("focal_revenue"), total("revenue").alias("market_revenue"))
        .withColumn("focal_share_pct", percent("focal_revenue", "market_revenue", default=0.0))
    )
    last = Window.partitionBy("product_id").orderBy("month")
    follows = F.lag("month").over(last) == F.add_months("month", -1)
    return monthly.withColumn("prev_share_pct", F.when(follows, F.lag("focal_share_pct").over(last))).select(
        "product_id",
        "month",
        "focal_revenue",
        "market_revenue",
        "focal_share_pct",
        "prev_share_pct",
        (F.col("focal_share_pct") - F.col("prev_share_pct")).alias("share_change_pp"),
    )


def store_share_trend(fact: DataFrame) -> DataFrame:
    """Monthly focal share per store with the change from the calendar month before.

    The month before is the store's last row, if it is exactly one month older.
    """
    monthly = (
        fact.where(F.col("sale_date").isNotNull())
        .groupBy("store_key", "store_id", month_start("sale_date").alias("month"))
        .agg(total(segment_revenue("focal")).alias("focal_revenue"), total("revenue").alias("market_revenue"))
        .withColumn("focal_share_pct", percent("focal_revenue", "market_revenue"))
    )
    last = Window.partitionBy("store_key").orderBy("month")
    follows = F.lag("month").over(last) == F.add_months("month", -1)
    return monthly.withColumn("prev_share_pct", F.when(follows, F.lag("focal_share_pct").over(last))).select(
        "store_key",
        "store_id",
        "month",
        "focal_revenue",
        "market_revenue",
        "focal_share_pct",
        "prev_share_pct",
        (F.col("focal_share_pct") - F.col("prev_share_pct")).alias("share_change_pp"),
    )


def territory_category_share(fact: DataFrame, territories: DataFrame) -> DataFrame:
    """Revenue split and focal share per territory and product category (unknown products: null)."""
    sums = fact.groupBy("territory_key", "category").agg(F.count(F.lit(1)).alias("lines"), *split_sums())
    return sums.join(territories.select("territory_key", "territory"), "territory_key", "left").select(
        "territory_key",
        "territory",
        "category",
        "lines",
        "focal_revenue",
        "chain_revenue",
        "other_revenue",
        "market_revenue",
        percent("focal_revenue", "market_revenue").alias("focal_share_pct"),
    )


def rolling_3m_share(fact: DataFrame) -> DataFrame:
    """Focal share per territory over each month and the two calendar months before.

    A range frame over a month index makes missing months add nothing.
    """
    monthly = (
        fact.where(F.col("sale_date").isNotNull())
        .groupBy("territory_key", month_start("sale_date").alias("month"))
        .agg(total(segment_revenue("focal")).alias("focal_revenue"), total("revenue").alias("market_revenue"))
        .withColumn("month_index", _month_index("month"))
    )
    window = Window.partitionBy("territory_key").orderBy("month_index").rangeBetween(-2, 0)
    rolled = monthly.select(
        "territory_key",
        "month",
        F.sum("focal_revenue").over(window).cast(TOTAL_TYPE).alias("focal_revenue_3m"),
        F.sum("market_revenue").over(window).cast(TOTAL_TYPE).alias("market_revenue_3m"),
    )
    return rolled.withColumn("focal_share_3m_pct", percent("focal_revenue_3m", "market_revenue_3m"))


def share_by_region_cluster(fact: DataFrame) -> DataFrame:
    """Revenue split and focal share per store region and cluster (null a group)."""
    sums = fact.groupBy("region", "store_cluster").agg(*split_sums())
    return sums.select(
        "region",
        "store_cluster",
        "focal_revenue",
        "chain_revenue",
        "other_revenue",
        "market_revenue",
        percent("focal_revenue", "market_revenue").alias("focal_share_pct"),
    )


def category_share(fact: DataFrame) -> DataFrame:
    """Revenue split and focal share per product category (unknown products: null)."""
    sums = fact.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), *split_sums())
    return sums.select(
        "category",
        "lines",
        "focal_revenue",
        "chain_revenue",
        "other_revenue",
        "market_revenue",
        percent("focal_revenue", "market_revenue").alias("focal_share_pct"),
    )


def approx_distinct_stores_per_product(fact: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct selling stores per product, with exact line counts."""
    return fact.groupBy("product_id").agg(
        F.approx_count_distinct("store_key", rsd=relative_error).cast("double").alias("stores_estimate"),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_revenue_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th revenue percentiles per product category.

    ``percentile_approx`` keeps a bounded quantile summary per group, merged
    across partitions; with accuracy 10000 the rank error is at most n/10000.
    """
    q = F.percentile_approx("revenue", [0.1, 0.5, 0.9], accuracy)
    sums = fact.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
    return sums.select(
        "category",
        "lines",
        F.col("q")[0].cast("decimal(23,9)").alias("p10"),
        F.col("q")[1].cast("decimal(23,9)").alias("p50"),
        F.col("q")[2].cast("decimal(23,9)").alias("p90"),
    )


def approx_top_products(fact: DataFrame, support: float = 0.01) -> DataFrame:
    """Products with at least ``support`` of all fact rows, with their line counts.

    Line counts per product are partial-aggregated on every task, so the
    shuffle holds one row per product and task; the counts are exact, which
    is within any error bound a heavy-hitter sketch would allow.
    """
    counts = fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines_estimate"))
    total = counts.agg(F.sum("lines_estimate").alias("total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("lines_estimate") >= F.lit(support) * F.col("total"))
        .select("product_id", "lines_estimate")
    )


__all__ = [
    "approx_distinct_stores_per_product",
    "approx_revenue_quantiles",
    "approx_top_products",
    "category_share",
    "daily_market_revenue",
    "monthly_share_mom",
    "price_gap",
    "price_gap_monthly",
    "product_share_trend",
    "rolling_3m_share",
    "sales_by_territory_month_category",
    "share_by_region_cluster",
    "store_share_ranking",
    "territory_growth_potential",
    "territory_share",
]
