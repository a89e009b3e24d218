"""Questions about the reported market share itself.

How did late sale lines change a month's share after the fact? How much of the
revenue is counted more than once? Where do competitors sell what the focal
company does not?
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharelens.functions import clean_text, month_start, percent, utc_date
from sharelens.plans.gold import add_totals, segment_revenue, total
from sharelens.plans.star import LINE_FIELDS, Star, typed_sale_lines
from sharelens.settings import TOTAL_TYPE


def share_restatements(fact: DataFrame) -> DataFrame:
    """Each sale month's share as known at the end of every month that brought lines for it.

    ``fact`` rows carry ``received_at``. They are summed per sale month and
    receipt month (UTC) first; the running sums then go over that small table.
    ``restated_pp`` is the change since the sale month's last restatement. The
    newest row of a month agrees with the monthly series.
    """
    received = (
        fact.where(F.col("sale_date").isNotNull())
        .groupBy(month_start("sale_date").alias("month"), month_start(utc_date("received_at")).alias("as_of"))
        .agg(
            F.count(F.lit(1)).alias("new_lines"),
            total(segment_revenue("focal")).alias("focal_revenue"),
            total("revenue").alias("market_revenue"),
        )
    )
    by_receipt = Window.partitionBy("month").orderBy("as_of")
    so_far = by_receipt.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = received.select(
        "month",
        "as_of",
        "new_lines",
        total_over("focal_revenue", so_far),
        total_over("market_revenue", so_far),
    ).withColumn("focal_share_pct", percent("focal_revenue", "market_revenue"))
    return known.withColumn("restated_pp", F.col("focal_share_pct") - F.lag("focal_share_pct").over(by_receipt))


def total_over(name: str, window) -> Column:
    """A running total, under its own name."""
    return F.sum(name).over(window).cast(TOTAL_TYPE).alias(name)


def double_count_audit(star: Star) -> DataFrame:
    """Each month's reported revenue split into what counts once, what repeats, and catalogue fan-out.

    Lines that are equal in all delivered fields are the same sale. They
    collapse to one row with their number of copies, on each task first, so
    that only distinct sales are typed and joined. A sale is reported once per
    copy and per catalogue row of its product:

    * ``single_revenue``: each sale once;
    * ``repeat_revenue``: its further copies;
    * ``fanout_revenue``: what further catalogue rows add.
    """
    sales = star.raw_sales.groupBy(*LINE_FIELDS).agg(F.count(F.lit(1)).alias("copies"))
    lines = typed_sale_lines(sales, star.labels, keep=("copies",)).where(
        F.col("product_id").isNotNull() & F.col("sale_date").isNotNull()
    )
    catalogue = star.raw_products.groupBy(clean_text("product_id").alias("product_id")).agg(F.count(F.lit(1)).alias("catalogue_rows"))
    kept = lines.join(star.located_stores.select("store_id"), "store_id").join(catalogue, "product_id", "left")
    reported = F.col("copies") * F.coalesce("catalogue_rows", F.lit(1))

    def times(revenue: Column, count: Column) -> Column:
        # 23 + 14 digits and the sign fit a decimal of 38 with all 9 decimals.
        return total(revenue * count.cast("decimal(14,0)"))

    focal = segment_revenue("focal")
    sums = kept.groupBy(month_start("sale_date").alias("month")).agg(
        times(F.col("revenue"), reported).alias("reported_revenue"),
        total("revenue").alias("single_revenue"),
        times(F.col("revenue"), F.col("copies") - 1).alias("repeat_revenue"),
        times(focal, reported).alias("reported_focal"),
        total(focal).alias("single_focal"),
    )
    counted = add_totals("single_revenue", "repeat_revenue").cast("decimal(37,9)")
    return sums.select(
        "month",
        "reported_revenue",
        "single_revenue",
        "repeat_revenue",
        (F.col("reported_revenue").cast("decimal(37,9)") - counted).cast(TOTAL_TYPE).alias("fanout_revenue"),
        percent("reported_focal", "reported_revenue").alias("reported_share_pct"),
        percent("single_focal", "single_revenue").alias("single_share_pct"),
    )


def assortment_gaps(fact: DataFrame, territories: DataFrame) -> DataFrame:
    """Products that competitors sell in a territory and the focal company does not.

    One aggregate per territory and product shows who sells there, so no
    second pass looks for what is absent. ``focal_territories`` counts the
    territories where the focal company does sell the product; that window
    holds at most one row per territory.
    """
    focal = F.col("segment") == "focal"
    sold = (
        fact.where(F.col("product_id") != "")
        .groupBy("territory_key", "product_id")
        .agg(
            F.count_if(focal).alias("focal_lines"),
            F.count_if(~focal).alias("competitor_lines"),
            total(F.when(~focal, F.col("revenue"))).alias("competitor_revenue"),
        )
    )
    reach = F.count_if(F.col("focal_lines") > 0).over(Window.partitionBy("product_id"))
    gaps = sold.withColumn("focal_territories", reach).where((F.col("focal_lines") == 0) & (F.col("competitor_lines") > 0))
    return gaps.join(territories.select("territory_key", "territory"), "territory_key", "left").select(
        "territory_key", "territory", "product_id", "competitor_lines", "competitor_revenue", "focal_territories"
    )


def share_change_drivers(fact: DataFrame) -> DataFrame:
    """Why the focal share moved since the month before, by territory.

    ``within_pp`` is share won or lost inside the territory, ``mix_pp`` the
    effect of its changed weight in the market; a month's territories add up
    to its change of share. Only months are listed whose share and that of the
    calendar month before are known. Everything after the first aggregate has
    one row per month and territory.
    """
    sums = (
        fact.where(F.col("sale_date").isNotNull())
        .groupBy(month_start("sale_date").alias("month"), "territory_key")
        .agg(total(segment_revenue("focal")).alias("focal"), total("revenue").alias("revenue"))
    )
    market = sums.groupBy("month").agg(total("focal").alias("all_focal"), total("revenue").alias("all_revenue"))
    overall = market.select("month", "all_revenue", percent("all_focal", "all_revenue").alias("overall"))
    parts = sums.join(overall, "month").select(
        "month",
        "territory_key",
        F.try_divide(F.col("revenue").cast("double"), F.col("all_revenue").cast("double")).alias("weight"),
        percent("focal", "revenue").alias("focal_share_pct"),
        percent("focal", "all_revenue").alias("part"),
    )

    def month_later(df: DataFrame) -> DataFrame:
        """``df`` as the month before of the month that follows."""
        names = [c if c in ("month", "territory_key") else f"prev_{c}" for c in df.columns]
        return df.toDF(*names).withColumn("month", F.add_months("month", 1))

    shares = overall.select("month", "overall")
    changes = shares.join(month_later(shares), "month").where(F.col("overall").isNotNull() & F.col("prev_overall").isNotNull())
    both = parts.join(month_later(parts), ["month", "territory_key"], "full").join(changes, "month")
    both = both.fillna(0.0, ["weight", "prev_weight", "part", "prev_part"])
    within = F.coalesce(
        (F.col("weight") + F.col("prev_weight")) / 2 * (F.col("focal_share_pct") - F.col("prev_focal_share_pct")), F.lit(0.0)
    )
    moved = (F.col("weight") - F.col("prev_weight")) * (F.col("overall") + F.col("prev_overall")) / 2
    return both.withColumn("within_pp", within).select(
        "month",
        "territory_key",
        "weight",
        "prev_weight",
        "focal_share_pct",
        F.col("prev_focal_share_pct").alias("prev_share_pct"),
        "within_pp",
        (F.col("part") - F.col("prev_part") - F.col("within_pp") - moved).alias("mix_pp"),
    )
