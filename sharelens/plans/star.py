"""Star schema: typed sale lines, territory, store and product dimensions, sale fact.

Keep rules of the fact:

* a line with a null store or product id, or whose trimmed store id is not a
  dimension store, is left out;
* a line with a blank or unknown product, a bad date or bad numbers stays;
* repeated lines stay, and a product id that occurs on several catalogue rows
  repeats the line once per row (the catalogue snapshot is not deduplicated).

Surrogate keys are gap-free and follow binary (code-point) string order, so
'10 - X' sorts before '2 - X'; they are renumbered on every build.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharelens.functions import clean_text, exact_amount, parse_sale_date, segment
from sharelens.operators.keys import group_sequence_key, sequence_key
from sharelens.settings import AMOUNT_TYPE, TOTAL_TYPE, Labels

LINE_FIELDS = ("sale_date", "product_id", "store_id", "company", "quantity", "unit_price", "revenue")
SOURCE_FIELDS = ("file_name", "line_no", "received_at")


def run_timestamp(run_ts: datetime | None = None) -> Column:
    """One literal timestamp for every row a run writes (now, unless given)."""
    ts = run_ts or datetime.now(timezone.utc)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return F.lit(ts).cast("timestamp")


def typed_sale_lines(sales: DataFrame, labels: Labels = Labels(), keep: tuple[str, ...] = SOURCE_FIELDS) -> DataFrame:
    """Every staged sale line, typed: trimmed keys, parsed date, exact numbers, segment.

    Repeats are kept. Invalid numbers become 0 and ``line_amount`` is
    quantity × unit price. The columns in ``keep`` stay as they are.
    """
    typed = sales.select(
        parse_sale_date("sale_date").alias("sale_date"),
        clean_text("product_id").alias("product_id"),
        clean_text("store_id").alias("store_id"),
        clean_text("company").alias("company"),
        exact_amount("quantity").alias("quantity"),
        exact_amount("unit_price").alias("unit_price"),
        exact_amount("revenue").alias("revenue"),
        segment("company", labels).alias("segment"),
        *keep,
    )
    # A step of its own, so that the two numbers are parsed once.
    amount = F.coalesce((F.col("quantity") * F.col("unit_price")).try_cast(AMOUNT_TYPE), F.lit(0).cast(AMOUNT_TYPE))
    return typed.select(*LINE_FIELDS, amount.alias("line_amount"), "segment", *keep)


def dim_territory(stores: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """One keyed row per distinct trimmed, non-empty territory label.

    Rows without a store id count too. Territory labels are a fixed list of
    the business, so the key is a plain ordered window.
    """
    label = clean_text("territory")
    labels = stores.select(label.alias("territory")).where(F.col("territory") != "").distinct()
    keyed = sequence_key(labels, [F.col("territory")], "territory_key", bounded=True)
    return keyed.select("territory_key", "territory", (run_ts if run_ts is not None else run_timestamp()).alias("loaded_at"))


def _first_non_empty(c: str) -> Column:
    text = clean_text(c)
    return F.min(F.when(text != "", text)).alias(c)


def located_stores(stores: DataFrame, territories: DataFrame) -> DataFrame:
    """One row per trimmed store id with region, cluster and territory key.

    Rows with a null raw id or territory are ignored. Per store the smallest
    non-empty trimmed territory, region and cluster are taken, so padded and
    repeated rows merge repeatably. Stores whose territory is not in the
    territory dimension drop out.
    """
    merged = (
        stores.where(F.col("store_id").isNotNull() & F.col("territory").isNotNull())
        .groupBy(clean_text("store_id").alias("store_id"))
        .agg(_first_non_empty("territory"), _first_non_empty("region"), _first_non_empty("store_cluster"))
    )
    return merged.join(territories.select("territory", "territory_key"), "territory").drop("territory")


def dim_store(stores: DataFrame, territories: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """The ``located_stores``, numbered by territory key and store id.

    The store file grows with the business, so a large one gets ranged keys.
    """
    keyed = sequence_key(located_stores(stores, territories), [F.col("territory_key"), F.col("store_id")], "store_key")
    return keyed.select(
        "store_key",
        "store_id",
        "region",
        "store_cluster",
        "territory_key",
        (run_ts if run_ts is not None else run_timestamp()).alias("loaded_at"),
    )


STORE_RANGES = 64


def with_store_range(stores: DataFrame) -> DataFrame:
    """``stores`` with a ``store_range`` that never falls as the store id rises.

    Ranges start at store ids picked by their hash, so they hold about as many
    stores each however ids are given out.
    """
    picked = stores.select("store_id").orderBy(F.xxhash64("store_id"), "store_id").limit(STORE_RANGES)
    starts = picked.agg(F.collect_list("store_id").alias("starts"))
    place = F.size(F.filter("starts", lambda start: start <= F.col("store_id")))
    return stores.crossJoin(F.broadcast(starts)).withColumn("store_range", place).drop("starts")


def revenue_by_product(sales: DataFrame) -> DataFrame:
    """Exact staged revenue and line count per trimmed product id.

    Every line with a non-null product id counts, repeats and lines of
    unknown stores included; invalid revenue counts as 0. The empty id is a
    group of its own.
    """
    return (
        sales.where(F.col("product_id").isNotNull())
        .groupBy(clean_text("product_id").alias("product_id"))
        .agg(
            F.sum(exact_amount("revenue")).cast(TOTAL_TYPE).alias("revenue"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )


def dim_product(products: DataFrame, sales: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """Product snapshot: one row per catalogue row with a product id.

    Repeated ids are kept. ``product_revenue`` is the staged revenue of the
    id (0 if never sold). Every row is current, with an open validity that
    starts at the run time. The catalogue is fixed by the business, so keys
    come from a plain ordered window over it.
    """
    ts = run_ts if run_ts is not None else run_timestamp()
    catalogue = products.where(F.col("product_id").isNotNull()).select(
        clean_text("product_id").alias("product_id"),
        clean_text("category").alias("category"),
        clean_text("product_name").alias("product_name"),
    )
    totals = revenue_by_product(sales).select("product_id", F.col("revenue").alias("product_revenue"))
    priced = catalogue.join(totals, "product_id", "left").withColumn(
        "product_revenue", F.coalesce("product_revenue", F.lit(0).cast(TOTAL_TYPE)).cast(TOTAL_TYPE)
    )
    keyed = sequence_key(
        priced,
        [F.col("product_id"), F.col("category").asc_nulls_first(), F.col("product_name").asc_nulls_first()],
        "product_key",
        bounded=True,
    )
    return keyed.select(
        "product_key",
        "product_id",
        "category",
        "product_name",
        "product_revenue",
        ts.alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def fact_lines(lines: DataFrame, stores: DataFrame, products: DataFrame, with_product: tuple[str, ...] = ()) -> DataFrame:
    """Typed lines kept by the fact, with store, territory and product keys.

    ``lines`` are typed sale lines; ``stores`` and ``products`` are the store
    and product dimensions; stores without keys give rows without a store
    key. The result also carries the store's region and
    cluster and the product's category and name, which Catalyst prunes when a
    query does not use them. No sale key: aggregates read this directly.
    ``with_product`` names further columns on which lines and products are joined.
    """
    store_cols = stores.drop("loaded_at")
    keys = ["product_id", *with_product]
    product_cols = products.select(*keys, "product_key", "category", "product_name")
    kept = lines.where(F.col("product_id").isNotNull()).join(store_cols, "store_id")
    return kept.join(product_cols, keys, "left")


FACT_ORDER = (
    "sale_date",
    "store_id",
    "product_id",
    "company",
    "quantity",
    "unit_price",
    "revenue",
    "product_key",
)

FACT_COLUMNS = (
    "sale_key",
    "store_key",
    "territory_key",
    "product_key",
    "sale_date",
    "product_id",
    "store_id",
    "company",
    "quantity",
    "unit_price",
    "revenue",
    "line_amount",
    "loaded_at",
)


def fact_sales(fact: DataFrame, run_ts: Column | None = None, extra: tuple[str, ...] = (), written: bool = False) -> DataFrame:
    """The sale fact: ``fact_lines`` rows numbered 1..N by the sale order.

    The order is sale date (nulls first), store id, product id, company
    (nulls first), quantity, unit price, revenue and product key (nulls
    first). ``extra`` names further ``fact_lines`` columns to keep;
    ``written`` says that lines and dimensions are read from written tables.
    Most stores sell a line or two a day, so rows that carry a ``store_range``
    are counted by day and range, which are far fewer than days and stores.
    """
    ts = run_ts if run_ts is not None else run_timestamp()
    part = "store_range" if "store_range" in fact.columns else "store_id"
    rows = fact.select(*[c for c in FACT_COLUMNS if c not in ("sale_key", "loaded_at")], *extra, *({part} - {"store_id"}))
    # No real date is as early as the number that stands for a missing one.
    day = F.coalesce(F.unix_date("sale_date"), F.lit(-(1 << 31)))
    within = [F.col(c).asc_nulls_first() for c in FACT_ORDER if c not in ("sale_date", part)]
    keyed = group_sequence_key(rows, [day, F.col(part)], within, "sale_key", written)
    return keyed.select(*FACT_COLUMNS[:-1], ts.alias("loaded_at"), *extra)


class Star:
    """The dimensions and fact rows of one run, built once and reused.

    ``Star.build`` derives everything from raw tables; attributes are lazy
    DataFrames except where a gap-free key forces a checkpoint.
    """

    def __init__(
        self,
        stores: DataFrame,
        products: DataFrame,
        sales: DataFrame,
        labels: Labels = Labels(),
        run_ts: datetime | None = None,
    ) -> None:
        self.labels = labels
        self.loaded_at = run_timestamp(run_ts)
        self.raw_stores = stores
        self.raw_products = products
        self.raw_sales = sales
        self._cache: dict[str, DataFrame] = {}

    def use(self, name: str, df: DataFrame) -> None:
        """Use ``df`` (e.g. a table read back from disk) for ``name`` from now on."""
        self._cache[name] = df

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def lines(self) -> DataFrame:
        return self._get("lines", lambda: typed_sale_lines(self.raw_sales, self.labels))

    @property
    def territories(self) -> DataFrame:
        return self._get("territories", lambda: dim_territory(self.raw_stores, self.loaded_at))

    @property
    def stores(self) -> DataFrame:
        return self._get("stores", lambda: dim_store(self.raw_stores, self.territories, self.loaded_at))

    @property
    def products(self) -> DataFrame:
        return self._get("products", lambda: dim_product(self.raw_products, self.raw_sales, self.loaded_at))

    @property
    def fact(self) -> DataFrame:
        """Fact rows without a sale key (typed, keyed by dimensions, fanned out)."""
        return self._get("fact", lambda: fact_lines(self.lines, self.stores, self.products))

    @property
    def located_stores(self) -> DataFrame:
        """The stores without keys."""
        return self._get("located_stores", lambda: located_stores(self.raw_stores, self.territories))

    @property
    def market(self) -> DataFrame:
        """Fact rows without store keys, for tables that show none: the stores need not be numbered."""
        return self._get("market", lambda: fact_lines(self.lines, self.located_stores, self.products))

    @property
    def fact_sales(self) -> DataFrame:
        return self._get("fact_sales", lambda: fact_sales(self.fact, self.loaded_at))
