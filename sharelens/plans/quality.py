"""Data-quality reports: what the cleaning rules drop, flag or repair.

These tables let a team accept or reject a load: rejected lines with their
reason, counts per integrity check, unknown products, idle stores,
conflicting master data, per-file delivery statistics and data freshness.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharelens.functions import (
    clean_text,
    coerce_double,
    exact_amount,
    is_exact_amount,
    month_start,
    parse_sale_date,
    passes_number_rule,
    segment,
    utc_date,
)
from sharelens.operators.dedupe import duplicate_count, first_by, upsert
from sharelens.plans.star import LINE_FIELDS, SOURCE_FIELDS, typed_sale_lines
from sharelens.settings import AMOUNT_TYPE, TOTAL_TYPE, Labels

SALE_COLUMNS = (*LINE_FIELDS, *SOURCE_FIELDS)


class IntegrityError(RuntimeError):
    """A load broke one of its configured integrity limits."""


def _with_store_match(sales: DataFrame, stores: DataFrame) -> DataFrame:
    known = stores.select(F.col("store_id").alias("__store"), F.lit(True).alias("__known_store"))
    return sales.join(known, clean_text(sales["store_id"]) == F.col("__store"), "left").drop("__store")


def _kept(raw_product: Column, raw_store: Column) -> Column:
    return raw_product.isNotNull() & raw_store.isNotNull() & F.col("__known_store").isNotNull()


def coerce_revenue(sales: DataFrame) -> DataFrame:
    """Sale lines as delivered, with revenue read as a double (invalid text: null)."""
    cols = [coerce_double("revenue").alias("revenue_value") if c == "revenue" else F.col(c) for c in SALE_COLUMNS]
    return sales.select(*cols)


def coercion_audit(sales: DataFrame, columns: tuple[str, ...] = ("quantity", "unit_price", "revenue")) -> DataFrame:
    """Per numeric sale field: non-null texts and those the number rule loses.

    One aggregate over the table; ``lost_pct`` is rounded half-to-even to 2
    places and null for an empty table.
    """
    aggs: list[Column] = [F.count(F.lit(1)).alias("__rows")]
    for c in columns:
        aggs.append(F.count(c).alias(f"{c}__non_null"))
        aggs.append(F.count_if(F.col(c).isNotNull() & ~passes_number_rule(c)).alias(f"{c}__lost"))
    totals = sales.agg(*aggs)
    stacked = totals.select(
        "__rows",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"),
                        F.col(f"{c}__non_null").alias("non_null_before"),
                        F.col(f"{c}__lost").alias("lost"),
                    )
                    for c in columns
                ]
            )
        ),
    )
    return stacked.select(
        "column",
        "non_null_before",
        "lost",
        F.bround(F.try_divide(F.lit(100.0) * F.col("lost"), F.col("__rows")), 2).alias("lost_pct"),
        (F.col("lost") > 0).alias("warn"),
    )


def dedupe_stores(stores: DataFrame) -> DataFrame:
    """One clean row per trimmed, non-empty store id, values chosen repeatably.

    Each attribute is the smallest non-empty trimmed value among the id's
    rows; ``n_territories`` counts its distinct territories.
    """
    trimmed = stores.select(*[clean_text(c).alias(c) for c in ("store_id", "territory", "region", "store_cluster")])
    valid = trimmed.where(F.col("store_id").isNotNull() & (F.col("store_id") != ""))

    def non_empty(c: str) -> Column:
        return F.when(F.col(c) != "", F.col(c))

    return valid.groupBy("store_id").agg(
        F.min(non_empty("territory")).alias("territory"),
        F.min(non_empty("region")).alias("region"),
        F.min(non_empty("store_cluster")).alias("store_cluster"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(non_empty("territory")).alias("n_territories"),
    )


def store_territory_conflicts(stores: DataFrame) -> DataFrame:
    """Store ids whose rows disagree on territory, region or cluster after cleaning."""
    cols = ("store_id", "territory", "region", "store_cluster")
    trimmed = stores.select(*[clean_text(c).alias(c) for c in cols])
    cleaned = trimmed.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in cols]).where(
        F.col("store_id").isNotNull()
    )
    grouped = cleaned.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("territory")).alias("territories"),
        F.array_sort(F.collect_set("region")).alias("regions"),
        F.array_sort(F.collect_set("store_cluster")).alias("clusters"),
    )
    conflict = (F.size("territories") > 1) | (F.size("regions") > 1) | (F.size("clusters") > 1)
    return grouped.where(conflict).select("store_id", "rows", "territories", "regions", "clusters")


def product_id_conflicts(products: DataFrame) -> DataFrame:
    """Catalogue ids on more than one row, which multiply their sales in the fact."""
    trimmed = products.where(F.col("product_id").isNotNull()).select(
        clean_text("product_id").alias("product_id"),
        clean_text("category").alias("category"),
        clean_text("product_name").alias("product_name"),
    )
    grouped = trimmed.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("category", "product_name")).alias("distinct_versions"),
        F.array_sort(F.collect_set("category")).alias("categories"),
    )
    return grouped.where(F.col("rows") > 1)


def rejected_sale_lines(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Sale lines the fact leaves out, as delivered, with the reason.

    'null_product' before 'null_store' before 'unknown_store'.
    """
    flagged = _with_store_match(sales, stores)
    reason = (
        F.when(F.col("product_id").isNull(), F.lit("null_product"))
        .when(F.col("store_id").isNull(), F.lit("null_store"))
        .when(F.col("__known_store").isNull(), F.lit("unknown_store"))
    )
    return flagged.select(*SALE_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


CHECKS = (
    "null_product",
    "null_store",
    "unknown_store",
    "unknown_product",
    "bad_date",
    "bad_quantity",
    "bad_unit_price",
    "bad_revenue",
    "exact_repeat",
    "fanout_extra",
)


def integrity_validation(sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Lines each rule drops, flags or repairs, with their share of the input.

    One pass over the sale lines (the store ids and per-id catalogue row
    counts are small lookup tables) plus one grouping for exact repeats.
    """
    catalogue = products.groupBy(F.col("product_id").alias("__product")).agg(
        F.count(F.lit(1)).alias("__catalogue_rows")
    )
    flagged = _with_store_match(sales, stores).join(
        catalogue, clean_text(F.col("product_id")) == F.col("__product"), "left"
    )
    kept = _kept(F.col("product_id"), F.col("store_id"))

    def bad(c: str) -> Column:
        return F.count_if(F.col(c).isNotNull() & ~is_exact_amount(c))

    counts = flagged.agg(
        F.count(F.lit(1)).alias("__input"),
        F.count_if(F.col("product_id").isNull()).alias("null_product"),
        F.count_if(F.col("store_id").isNull()).alias("null_store"),
        F.count_if(F.col("store_id").isNotNull() & F.col("__known_store").isNull()).alias("unknown_store"),
        F.count_if(kept & F.col("__catalogue_rows").isNull()).alias("unknown_product"),
        F.count_if(F.col("sale_date").isNotNull() & parse_sale_date("sale_date").isNull()).alias("bad_date"),
        bad("quantity").alias("bad_quantity"),
        bad("unit_price").alias("bad_unit_price"),
        bad("revenue").alias("bad_revenue"),
        F.coalesce(F.sum(F.when(kept, F.col("__catalogue_rows") - 1)), F.lit(0)).cast("long").alias("fanout_extra"),
    )
    repeats = duplicate_count(sales.select(*SALE_COLUMNS)).select(F.col("duplicate_rows").alias("exact_repeat"))
    both = counts.crossJoin(F.broadcast(repeats))
    stacked = both.select(
        "__input",
        F.inline(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("lines")) for c in CHECKS])),
    )
    return stacked.select(
        "check",
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
        F.try_divide(F.lit(100.0) * F.coalesce(F.col("lines"), F.lit(0)), F.col("__input")).alias("pct"),
    )


def enforce_limits(checks: DataFrame, limits: Mapping[str, float], on: str = "pct") -> DataFrame:
    """Raise ``IntegrityError`` when a check's ``on`` value exceeds its limit.

    ``checks`` is the integrity table; the collected result has one row per
    check. Returns ``checks`` unchanged when every limit holds.
    """
    if not limits:
        return checks
    values = {r["check"]: r[on] for r in checks.select("check", on).collect()}
    broken = {c: values.get(c) for c, limit in limits.items() if values.get(c) is not None and values[c] > limit}
    if broken:
        raise IntegrityError(f"integrity limits exceeded: {broken}")
    return checks


def unknown_products_report(fact: DataFrame) -> DataFrame:
    """Product ids sold in the fact but absent from the catalogue, largest revenue first."""
    unknown = fact.where(F.col("product_key").isNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("revenue").cast(TOTAL_TYPE).alias("revenue"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )
    return unknown.orderBy(F.desc("revenue"), F.asc("product_id"))


def inactive_stores(stores: DataFrame, fact: DataFrame) -> DataFrame:
    """Dimension stores without any fact line."""
    active = fact.select("store_key").distinct()
    return stores.join(active, "store_key", "left_anti").select(
        "store_key", "store_id", "territory_key", "region", "store_cluster"
    )


def file_delivery_summary(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Per delivered file: lines, repeats, rejections, sale dates and receipt window."""
    flagged = _with_store_match(sales, stores)
    kept = _kept(F.col("product_id"), F.col("store_id"))
    per_file = flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~kept).alias("rejected"),
        F.min(parse_sale_date("sale_date")).alias("first_sale"),
        F.max(parse_sale_date("sale_date")).alias("last_sale"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    repeats = duplicate_count(sales.select(*SALE_COLUMNS), by=["file_name"]).select(
        "file_name", F.col("duplicate_rows").alias("repeated_lines")
    )
    return per_file.join(repeats, "file_name").select(
        "file_name",
        "lines",
        "repeated_lines",
        "rejected",
        "first_sale",
        "last_sale",
        "first_received",
        "last_received",
    )


def late_arrivals_report(lines: DataFrame) -> DataFrame:
    """Per sale month: lines received within 3 and 30 days, and later.

    ``lines`` are typed sale lines. The delay is whole days from the sale
    date to the UTC date of receipt, and may be negative.
    """
    dated = lines.where(F.col("sale_date").isNotNull()).withColumn(
        "__delay", F.datediff(utc_date("received_at"), F.col("sale_date"))
    )
    late = F.col("__delay") > 30
    return dated.groupBy(month_start("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("__delay") <= 3).alias("lines_within_3"),
        F.count_if(F.col("__delay") <= 30).alias("lines_within_30"),
        F.count_if(late).alias("lines_after_30"),
        F.coalesce(F.sum(F.when(late, F.col("revenue"))), F.lit(0)).cast(TOTAL_TYPE).alias("revenue_after_30"),
        F.max("__delay").cast("int").alias("max_delay_days"),
    )


def company_segments(sales: DataFrame, labels: Labels = Labels()) -> DataFrame:
    """How each raw company spelling maps to a segment, with lines and revenue."""
    sums = sales.groupBy("company").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(exact_amount("revenue")).cast(TOTAL_TYPE).alias("revenue")
    )
    return sums.select("company", segment("company", labels).alias("segment"), "lines", "revenue")


def revenue_anomaly_flags(sales: DataFrame) -> DataFrame:
    """Lines whose revenue differs from quantity × price by over 1 cent and 1 percent.

    Only lines whose three numbers all pass the number rule are checked.
    """
    valid = sales.where(is_exact_amount("quantity") & is_exact_amount("unit_price") & is_exact_amount("revenue"))
    typed = typed_sale_lines(valid)
    gap = F.abs(F.col("revenue") - F.col("line_amount"))
    cent = F.lit(Decimal("0.01"))
    flagged = typed.where((gap > cent) & (gap > cent * F.abs(F.col("line_amount"))))
    return flagged.select(
        "file_name",
        "line_no",
        "product_id",
        "store_id",
        "quantity",
        "unit_price",
        "revenue",
        "line_amount",
        (F.col("revenue") - F.col("line_amount")).try_cast(AMOUNT_TYPE).alias("difference"),
    )


def dedupe_sale_lines(sales: DataFrame) -> DataFrame:
    """One line per sale: equal delivered business fields, nulls equal, no trimming.

    Keeps the earliest receipt (then file, then line) and counts the copies.
    """
    picked = first_by(
        sales.select(*SALE_COLUMNS),
        keys=list(LINE_FIELDS),
        order=["received_at", "file_name", "line_no"],
        count_as="copies",
    )
    return picked.select(*SALE_COLUMNS, "copies")


MERGE_COLUMNS = ("file_name", "line_no", *LINE_FIELDS, "received_at")


def merge_sale_lines(target: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Upsert delivered lines into a line table keyed by (file, line); later receipts win."""
    incoming = deliveries.select(*MERGE_COLUMNS)
    return upsert(target.select(*MERGE_COLUMNS), incoming, ["file_name", "line_no"], "received_at")


def empty_sale_lines(spark) -> DataFrame:
    """An empty line table with the merge schema."""
    schema = (
        "file_name string, line_no bigint, sale_date string, product_id string, store_id string, "
        "company string, quantity string, unit_price string, revenue string, received_at timestamp"
    )
    return spark.createDataFrame([], schema)
