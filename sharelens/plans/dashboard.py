"""What the dashboard shows for a choice of filters, and what a new store master would change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharelens.functions import month_start, percent
from sharelens.plans.gold import segment_revenue, total
from sharelens.plans.star import Star, located_stores
from sharelens.settings import TOTAL_TYPE

FILTERS = ("territory_key", "month", "category")


def dashboard_kpis(fact: DataFrame) -> DataFrame:
    """Headline figures for every choice of the territory, month and category filters.

    Each filter is off or set to one value, and a choice is listed when a row
    matches it. Rows without a date match only while the month filter is off.
    The fact is summed per territory, month and category once; the eight
    combinations of filters are taken from that small table. The top
    territory is the matching one with the most competitor revenue, ties
    going to the smaller key.
    """
    focal, priced = F.col("segment") == "focal", (F.col("quantity") > 0) & (F.col("unit_price") > 0)
    sums = {
        "market_revenue": F.col("revenue"),
        "focal_revenue": segment_revenue("focal"),
        "competitor_revenue": F.when(~focal, F.col("revenue")),
        "focal_amount": F.when(focal & priced, F.col("line_amount")),
        "focal_quantity": F.when(focal & priced, F.col("quantity")),
        "competitor_amount": F.when(~focal & priced, F.col("line_amount")),
        "competitor_quantity": F.when(~focal & priced, F.col("quantity")),
    }
    cells = fact.groupBy("territory_key", month_start("sale_date").alias("month"), "category").agg(
        *[total(value).alias(name) for name, value in sums.items()]
    )
    switches = [F.struct(*[F.lit(bool(n >> i & 1)).alias(name) for i, name in enumerate(FILTERS)]) for n in range(8)]
    chosen = cells.withColumn("by", F.explode(F.array(*switches))).where(~F.col("by.month") | F.col("month").isNotNull())
    choice = ["by", *[f"own_{name}" for name in FILTERS]]
    matching = chosen.select("*", *[F.when(F.col(f"by.{name}"), F.col(name)).alias(f"own_{name}") for name in FILTERS])

    territories = matching.groupBy(*choice, "territory_key").agg(*[total(name).alias(name) for name in sums])
    rival = F.struct(F.coalesce("competitor_revenue", F.lit(0).cast(TOTAL_TYPE)).alias("revenue"), (-F.col("territory_key")).alias("place"))
    averages = [
        F.try_divide(F.col(f"{side}_amount").cast("double"), F.col(f"{side}_quantity").cast("double")) for side in ("focal", "competitor")
    ]
    gap = F.try_divide(100.0 * (averages[0] - averages[1]), averages[1])
    figures = territories.groupBy(*choice).agg(*[total(name).alias(name) for name in sums], F.max(rival).alias("top"))
    return figures.select(
        F.col("by.territory_key").alias("by_territory"),
        F.col("by.month").alias("by_month"),
        F.col("by.category").alias("by_category"),
        *[F.col(f"own_{name}").alias(name) for name in FILTERS],
        "market_revenue",
        percent("focal_revenue", "market_revenue").alias("focal_share_pct"),
        gap.alias("price_gap_pct"),
        (-F.col("top.place")).alias("top_territory_key"),
    )


def preview_store_master(star: Star, new_stores: DataFrame) -> DataFrame:
    """Each territory's stores, revenue and focal share before and after a new store master.

    ``star`` holds the current stores and the sales, ``new_stores`` the raw
    rows of the new master. Sales are summed per store once, whichever master
    knows it; each store then brings its sums to its old and its new territory.
    Territories are matched by label, since a new master renumbers them.
    Nothing is written.
    """
    after = Star(new_stores, star.raw_products, star.raw_sales, star.labels)

    def stores(of: Star, name: str) -> DataFrame:
        labels = of.territories.select("territory_key", F.col("territory").alias(name))
        return located_stores(of.raw_stores, of.territories).join(labels, "territory_key").select("store_id", name)

    both = stores(star, "old").join(stores(after, "new"), "store_id", "full")
    catalogue = star.products.select("product_id")
    lines = star.lines.where(F.col("product_id").isNotNull()).join(catalogue, "product_id", "left")
    sales = lines.groupBy("store_id").agg(total("revenue").alias("revenue"), total(segment_revenue("focal")).alias("focal"))
    moved = ~F.col("old").eqNullSafe(F.col("new"))
    sides = both.join(sales, "store_id", "left").select(
        "revenue",
        "focal",
        moved.alias("moved"),
        F.inline(
            F.array(
                F.struct(F.col("old").alias("territory"), F.lit(False).alias("is_new")),
                F.struct(F.col("new").alias("territory"), F.lit(True).alias("is_new")),
            )
        ),
    )
    new, zero = F.col("is_new"), F.lit(0).cast(TOTAL_TYPE)

    def summed(name: str, side: Column) -> Column:
        return F.coalesce(total(F.when(side, F.col(name))), zero)

    found = sides.where(F.col("territory").isNotNull()).groupBy("territory").agg(
        F.count_if(~new).alias("stores_before"),
        F.count_if(new).alias("stores_after"),
        F.count_if(new & F.col("moved")).alias("stores_gained"),
        F.count_if(~new & F.col("moved")).alias("stores_lost"),
        summed("revenue", ~new).alias("revenue_before"),
        summed("revenue", new).alias("revenue_after"),
        summed("focal", ~new).alias("focal_before"),
        summed("focal", new).alias("focal_after"),
    )
    labels = star.territories.select("territory").union(after.territories.select("territory")).distinct()
    counts = ("stores_before", "stores_after", "stores_gained", "stores_lost")
    return labels.join(found, "territory", "left").select(
        "territory",
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts],
        *[F.coalesce(name, zero).alias(name) for name in ("revenue_before", "revenue_after")],
        percent("focal_before", "revenue_before").alias("share_before_pct"),
        percent("focal_after", "revenue_after").alias("share_after_pct"),
    )
