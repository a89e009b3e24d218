"""Product history from the catalogue and its change feed (type-2 versions).

Each product starts with one version from the catalogue (valid from the
beginning of time) and replays the feed in (changed_at, update_id) order:
an upsert with new content closes the current version and opens one; an
upsert equal to the current content does nothing; a delete closes the
current version. Because an upsert always leaves its own content current,
"does this event open a version" only depends on the event before it, so
the replay is a ``lag`` and a ``lead`` over the product's events instead of
a sequential loop. Both are taken per (product, day) with the neighbours
across days looked up from one row per (product, day), so a product with a
very long feed is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharelens.functions import clean_text, month_start
from sharelens.operators.sequence import bucketed_row_number, with_neighbour
from sharelens.settings import TOTAL_TYPE

def _day(ts: str):
    """Whole days since 1970 of an instant (UTC); null stays null."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000))


def _first_midnight(ts: str) -> Column:
    """Days since 1970 of the first midnight (UTC) at or after an instant; null stays null."""
    return F.ceil(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000))


HISTORY_COLUMNS = ("product_id", "version", "category", "product_name", "valid_from", "valid_to", "is_current")


def initial_versions(products: DataFrame) -> DataFrame:
    """One version per non-empty trimmed catalogue id: its smallest (category, name) row."""
    trimmed = products.select(
        clean_text("product_id").alias("product_id"),
        clean_text("category").alias("category"),
        clean_text("product_name").alias("product_name"),
    ).where(F.col("product_id").isNotNull() & (F.col("product_id") != ""))
    first = trimmed.groupBy("product_id").agg(F.min(F.struct("category", "product_name")).alias("v"))
    return first.select("product_id", F.col("v.category").alias("category"), F.col("v.product_name").alias("product_name"))


def product_history(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Type-2 history: one row per product version with its validity and current flag.

    Versions that would be valid for no time (opened and closed at the same
    instant) are dropped; ``version`` numbers the rest 1..n by ``valid_from``.
    """
    return _replay(initial_versions(products).select("product_id", "category", "product_name", *_event("upsert", F.lit(None))), updates)


def merge_product_updates(history: DataFrame, updates: DataFrame) -> DataFrame:
    """A written history with ``updates`` applied; updates it has already had change nothing.

    Feeds come in order of ``changed_at``. The history does not keep updates
    that repeated a product's content, so one that comes later than its
    successors may hold for longer than if it had come in time.
    """
    content = ("product_id", "category", "product_name")
    begins = history.select(*content, *_event("upsert", F.col("valid_from")))
    ends = history.where(F.col("valid_to").isNotNull()).select(*content, *_event("delete", F.col("valid_to")))
    return _replay(begins.unionByName(ends), updates)


def _event(kind: str, at: Column) -> list[Column]:
    """A known begin or end of a version as an event; at one instant ends come first, then begins, then the feed."""
    return [
        F.lit(kind).alias("kind"),
        at.cast("timestamp").alias("changed_at"),
        F.lit(0 if kind == "delete" else 1).alias("step"),
        F.lit(None).cast("long").alias("update_id"),
    ]


def _replay(start: DataFrame, updates: DataFrame) -> DataFrame:
    """The versions that follow from the events of ``start`` and a change feed."""
    feed = updates.select(
        clean_text("product_id").alias("product_id"),
        F.col("category"),
        F.col("product_name"),
        F.lower(clean_text("change_kind")).alias("kind"),
        F.col("changed_at").cast("timestamp").alias("changed_at"),
        F.lit(2).alias("step"),
        F.col("update_id").cast("long").alias("update_id"),
    ).where(F.col("kind").isin("upsert", "delete"))
    events = start.unionByName(feed).withColumn("__day", _day("changed_at"))
    order = ["changed_at", "step", "update_id"]

    with_prev = with_neighbour(
        events, ["product_id"], order, "__day", ["kind", "category", "product_name"], "prev_"
    )
    same_content = F.col("prev_category").eqNullSafe(F.col("category")) & F.col("prev_product_name").eqNullSafe(
        F.col("product_name")
    )
    opens = (F.col("kind") == "upsert") & (
        F.col("prev_kind").isNull() | (F.col("prev_kind") == "delete") | ~same_content
    )
    boundaries = (
        with_prev.withColumn("opens", opens)
        .where(F.col("opens") | (F.col("kind") == "delete"))
        .drop("prev_kind", "prev_category", "prev_product_name")
    )
    with_next = with_neighbour(boundaries, ["product_id"], order, "__day", ["changed_at"], "next_", "next")
    versions = (
        with_next.where(F.col("opens"))
        .withColumn("valid_to", F.col("next_changed_at"))
        .where(F.coalesce(F.col("changed_at") != F.col("valid_to"), F.lit(True)))
        .select(
            "product_id",
            "category",
            "product_name",
            F.col("changed_at").alias("valid_from"),
            "valid_to",
            "update_id",
            "__day",
        )
    )
    numbered = bucketed_row_number(versions, ["product_id"], ["valid_from", "update_id"], "__day", "version")
    return numbered.select(
        "product_id",
        "version",
        "category",
        "product_name",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def product_history_changes(history: DataFrame) -> DataFrame:
    """Per product, how many versions changed its category or name, and when the last one took effect.

    Each version is compared with the one numbered before it; two nulls are equal.
    """
    before = history.select(
        "product_id", (F.col("version") + 1).alias("version"), F.col("category").alias("__category"), F.col("product_name").alias("__name")
    )
    compared = history.join(before.withColumn("__later", F.lit(True)), ["product_id", "version"], "left")
    category = F.col("__later") & ~F.col("category").eqNullSafe(F.col("__category"))
    name = F.col("__later") & ~F.col("product_name").eqNullSafe(F.col("__name"))
    return compared.groupBy("product_id").agg(
        F.count_if(category).alias("category_changes"),
        F.count_if(name).alias("name_changes"),
        F.max(F.when(category | name, F.col("valid_from"))).alias("last_change_at"),
    )


def product_current_snapshot(history: DataFrame) -> DataFrame:
    """The current version of every product that still has one, with its version count."""
    counts = history.groupBy("product_id").agg(F.count(F.lit(1)).cast("int").alias("versions"))
    current = history.where(F.col("is_current")).select("product_id", "category", "product_name", "valid_from")
    return current.join(counts, "product_id")


def product_as_of_sales(fact_lines: DataFrame, history: DataFrame) -> DataFrame:
    """Lines and revenue by month and the category each product had on the sale date.

    ``fact_lines`` are the typed lines the fact keeps, each once (no
    catalogue fan-out). They are first summed per (product, date). Of the
    versions only those that hold at some midnight (UTC) matter, at most one
    per product and day, so a product's days and versions in order are never
    longer than the calendar, however often it changed. Each day takes the
    version that began last, unless that one has ended.
    """
    daily = (
        fact_lines.where(F.col("sale_date").isNotNull())
        .groupBy("product_id", "sale_date")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue"))
        .withColumn("day", F.unix_date("sale_date").cast("long"))
    )
    begins, ends = _first_midnight("valid_from"), _first_midnight("valid_to")
    versions = history.select(
        "product_id", begins.alias("day"), F.struct("category", ends.alias("ends")).alias("version")
    ).where(F.coalesce(F.col("day") < F.col("version.ends"), F.lit(True)))
    # On the day a version begins it comes before the day's sales.
    order = Window.partitionBy("product_id").orderBy(F.col("day").asc_nulls_first(), F.col("sale_date").asc_nulls_first())
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = (
        daily.unionByName(versions, allowMissingColumns=True)
        .withColumn("version", F.last("version", ignorenulls=True).over(upto))
        .where(F.col("sale_date").isNotNull())
    )
    holds = F.col("product_id").isNotNull() & F.coalesce(F.col("day") < F.col("version.ends"), F.lit(True))
    category = F.when(holds, F.col("version.category"))
    return matched.groupBy(month_start("sale_date").alias("month"), category.alias("category_as_of")).agg(
        F.sum("lines").cast("long").alias("lines"), F.sum("revenue").cast(TOTAL_TYPE).alias("revenue")
    )
