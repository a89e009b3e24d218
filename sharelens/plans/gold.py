"""Dashboard tables derived from the star schema.

Revenue is split by the segment of each fact row: focal, chain or other, so
focal + chain + other = market on every row. A product's all-time focal
share is aggregated once per product and joined back (the product table is
small), rather than computed with a window per product, which would send all
lines of a hot product to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharelens.functions import month_start, percent
from sharelens.operators.keys import running_total
from sharelens.settings import TOTAL_TYPE

SEGMENTS = ("focal", "chain", "other")


def segment_revenue(name: str) -> Column:
    """Revenue of the row if its segment is ``name``, else 0."""
    return F.when(F.col("segment") == name, F.col("revenue")).otherwise(F.lit(0).cast("decimal(23,9)"))


def total(c: Column | str) -> Column:
    """Sum of a column as a decimal(38,9) total."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c).cast(TOTAL_TYPE)


def add_totals(*parts: Column | str) -> Column:
    """Exact sum of revenue totals.

    Spark widens ``decimal(38,9) + decimal(38,9)`` by dropping a decimal, so
    the parts are narrowed to 37 digits (still far above any real total)
    before adding.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    out = cols[0].cast("decimal(37,9)")
    for c in cols[1:]:
        out = (out + c.cast("decimal(37,9)")).cast("decimal(37,9)")
    return out.cast(TOTAL_TYPE)


def split_sums() -> list[Column]:
    """focal, chain, other and market revenue sums of the rows in a group."""
    return [
        total(segment_revenue("focal")).alias("focal_revenue"),
        total(segment_revenue("chain")).alias("chain_revenue"),
        total(segment_revenue("other")).alias("other_revenue"),
        total("revenue").alias("market_revenue"),
    ]


def summed_sales(fact: DataFrame) -> DataFrame:
    """Revenue and ``lines`` per product id and name, segment and month.

    The tables below that only add up revenue take these few rows in place of
    the fact rows, so that several of them read the fact once.
    """
    keys = ("product_id", "product_name", "segment", month_start("sale_date").alias("sale_date"))
    return fact.groupBy(*keys).agg(total("revenue").alias("revenue"), F.count(F.lit(1)).alias("lines"))


def summed_products(sums: DataFrame) -> DataFrame:
    """The ``summed_sales`` of all months together, for tables that do not look at dates."""
    return sums.groupBy("product_id", "product_name", "segment").agg(total("revenue").alias("revenue"), F.sum("lines").alias("lines"))


def product_share(fact: DataFrame) -> DataFrame:
    """Per product id: name, revenue split and all-time focal share.

    ``product_name`` is the smallest non-null catalogue name of the id's rows;
    the share is 0 when the product's market revenue is 0. The blank id is a
    group of its own. Rows are summed per id and name first: a minimum of
    texts needs sorted input, and this way only the sums are sorted.
    """
    lines = F.sum("lines") if "lines" in fact.columns else F.count(F.lit(1))
    sums = fact.groupBy("product_id", "product_name").agg(*split_sums(), lines.alias("lines"))
    revenues = [f"{name}_revenue" for name in (*SEGMENTS, "market")]
    return (
        sums.groupBy("product_id")
        .agg(F.min("product_name").alias("product_name"), *[total(r).alias(r) for r in revenues], F.sum("lines").alias("lines"))
        .withColumn("focal_share_pct", percent("focal_revenue", "market_revenue", default=0.0))
    )


def sales_share_detail(fact_sales: DataFrame, territories: DataFrame, products: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per keyed fact row with labels, revenue split and product share.

    ``fact_sales`` is the keyed fact (with a ``segment`` column), ``fact``
    the fact rows that give each product's share; passing the keyed fact
    again reads its checkpoint instead of parsing the sale lines twice.
    """
    shares = product_share(fact).select("product_id", "focal_share_pct")
    labels = territories.select("territory_key", "territory")
    names = products.select("product_key", "product_name")
    rows = (
        fact_sales.drop("product_name", "territory")
        .join(shares, "product_id")
        .join(labels, "territory_key", "left")
        .join(names, "product_key", "left")
    )
    zero = F.lit(0).cast("decimal(23,9)")
    return rows.select(
        "sale_key",
        "territory_key",
        "product_key",
        "territory",
        "product_id",
        "product_name",
        F.when(F.col("segment") == "other", F.col("revenue")).otherwise(zero).alias("other_revenue"),
        F.when(F.col("segment") == "chain", F.col("revenue")).otherwise(zero).alias("chain_revenue"),
        F.when(F.col("segment") == "focal", F.col("revenue")).otherwise(zero).alias("focal_revenue"),
        F.col("revenue").alias("market_revenue"),
        "focal_share_pct",
        "loaded_at",
    )


def market_split(fact: DataFrame) -> DataFrame:
    """Three rows (focal, other, chain): revenue and percentage of the market.

    One aggregate over the fact rows, unpivoted, so the table is read once.
    With no rows the three revenues and shares are null.
    """
    totals = fact.agg(*split_sums())
    stacked = totals.select(
        "market_revenue",
        F.inline(
            F.array(
                F.struct(F.lit("focal").alias("segment"), F.col("focal_revenue").alias("revenue")),
                F.struct(F.lit("other").alias("segment"), F.col("other_revenue").alias("revenue")),
                F.struct(F.lit("chain").alias("segment"), F.col("chain_revenue").alias("revenue")),
            )
        ),
    )
    return stacked.select(
        "segment",
        F.col("revenue").cast(TOTAL_TYPE).alias("revenue"),
        percent("revenue", "market_revenue").alias("share_pct"),
    )


PRODUCT_COLUMNS = ("product_id", "product_name", "focal_revenue", "other_revenue", "chain_revenue", "focal_share_pct")


def top_products_by_share(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest all-time focal share, ties by id."""
    ranked = product_share(fact).orderBy(F.desc("focal_share_pct"), F.asc("product_id")).limit(k)
    return ranked.select(*PRODUCT_COLUMNS)


def leading_product(fact: DataFrame) -> DataFrame:
    """The product with the highest all-time focal share, however small its revenue."""
    return top_products_by_share(fact, 1)


def market_summary(fact: DataFrame) -> DataFrame:
    """One-row card over the detail rows; no row when there are no sales.

    Every fact row counts once, so products weigh by their line counts. The
    mean is computed from per-product sums; the lower median (the share at
    position floor((n + 1) / 2)) walks the per-product shares in order with
    a running line count (``operators.keys.running_total``, distributed when
    the product table is large). The per-product table is materialized once
    and both the card and the median read it, so the fact is read once.
    """
    n = F.col("sale_count")
    shares = running_total(
        product_share(fact), [F.col("focal_share_pct"), F.col("product_id")], "lines", "running_lines"
    )
    running = shares.select("focal_share_pct", "running_lines")
    card = shares.agg(
        F.sum("lines").cast("long").alias("sale_count"),
        total("market_revenue").alias("market_revenue"),
        (F.sum(F.col("focal_share_pct") * F.col("lines")) / F.sum("lines")).alias("mean_share_pct"),
        F.max("focal_share_pct").alias("max_share_pct"),
        F.min("focal_share_pct").alias("min_share_pct"),
        total("focal_revenue").alias("focal_revenue"),
        add_totals(total("chain_revenue"), total("other_revenue")).alias("competitor_revenue"),
    ).where(n > 0)
    target = F.floor((n + 1) / 2)
    median = (
        running.crossJoin(F.broadcast(card.select("sale_count")))
        .where(F.col("running_lines") >= target)
        .agg(F.min("focal_share_pct").alias("median_share_pct"))
    )
    return card.crossJoin(F.broadcast(median)).select(
        "sale_count",
        "market_revenue",
        "mean_share_pct",
        "median_share_pct",
        "max_share_pct",
        "min_share_pct",
        "focal_revenue",
        "competitor_revenue",
    )


def monthly_share(fact: DataFrame) -> DataFrame:
    """Per month with dated sales: focal and chain revenue and their shares.

    The month total includes "other" rows but is not output, so the two
    shares may sum to less than 100. Months without sales are absent.
    """
    monthly = (
        fact.where(F.col("sale_date").isNotNull())
        .groupBy(month_start("sale_date").alias("month"))
        .agg(
            total(segment_revenue("focal")).alias("focal_revenue"),
            total(segment_revenue("chain")).alias("chain_revenue"),
            total("revenue").alias("market_revenue"),
        )
    )
    return monthly.select(
        "month",
        "focal_revenue",
        "chain_revenue",
        percent("focal_revenue", "market_revenue").alias("focal_share_pct"),
        percent("chain_revenue", "market_revenue").alias("chain_share_pct"),
    )
