"""Ready-to-run jobs: each takes a SparkSession and the folder of raw tables.

Every job reads the raw Parquet tables of the folder (see
``sharelens.sources.tables``), runs one table of the library over all of
their rows and returns the result as a DataFrame, e.g.::

    from sharelens import jobs
    jobs.monthly_share(spark, "/data/raw").write.parquet("/data/gold/monthly_share")

Jobs that write tables (the layered build, merges, incremental loads) write
under a new folder inside the session's checkpoint folder and return what
they wrote; call the underlying functions with your own locations instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharelens.operators.checkpoints import reliable_checkpoint, scratch_dir, stored
from sharelens.plans import analytics, audits, catalog, cube, dashboard, gold, history, landing, layers, quality, reports, withdrawals
from sharelens.plans.star import Star, fact_sales as keyed_fact
from sharelens.plans.star import revenue_by_product as staged_revenue_by_product
from sharelens.plans.star import typed_sale_lines as type_lines
from sharelens.sources import landed_csv, read_table

RAW_PROFILED = ("branches", "products", "sale_records")


def star(spark: SparkSession, folder: str) -> Star:
    """The star schema of the raw tables in ``folder``."""
    return Star(
        read_table(spark, folder, "branches"),
        read_table(spark, folder, "products"),
        read_table(spark, folder, "sale_records"),
    )


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sale_records")


def _raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in RAW_PROFILED}


# Typed lines and star schema -------------------------------------------------


def typed_sale_lines(spark: SparkSession, folder: str) -> DataFrame:
    return type_lines(_sales(spark, folder))


def dim_territory(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder).territories


def dim_store(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder).stores


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder).products


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder).fact_sales


# Dashboard tables --------------------------------------------------------------


def sales_share_detail(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    keyed = keyed_fact(s.fact, s.loaded_at, extra=("segment", "product_name"))
    return gold.sales_share_detail(keyed, s.territories, s.products, keyed)


def market_split(spark: SparkSession, folder: str) -> DataFrame:
    return gold.market_split(star(spark, folder).market)


def leading_product(spark: SparkSession, folder: str) -> DataFrame:
    return gold.leading_product(star(spark, folder).market)


def top_products_by_share(spark: SparkSession, folder: str) -> DataFrame:
    return gold.top_products_by_share(star(spark, folder).market)


def market_summary(spark: SparkSession, folder: str) -> DataFrame:
    return gold.market_summary(star(spark, folder).market)


def monthly_share(spark: SparkSession, folder: str) -> DataFrame:
    return gold.monthly_share(star(spark, folder).market)


# Analytics -------------------------------------------------------------------------


def monthly_share_mom(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_share_mom(monthly_share(spark, folder))


def price_gap(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.price_gap(star(spark, folder).market)


def price_gap_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.price_gap_monthly(star(spark, folder).market)


def territory_growth_potential(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return analytics.territory_growth_potential(s.market, s.territories)


def sales_by_territory_month_category(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return analytics.sales_by_territory_month_category(s.market, s.territories)


def territory_share(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return analytics.territory_share(s.fact, s.territories)


def daily_market_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_market_revenue(star(spark, folder).market)


def store_share_ranking(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return analytics.store_share_ranking(s.fact, s.stores)


def product_share_trend(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.product_share_trend(star(spark, folder).market)


def rolling_3m_share(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rolling_3m_share(star(spark, folder).market)


def share_by_region_cluster(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.share_by_region_cluster(star(spark, folder).market)


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.category_share(star(spark, folder).market)


def approx_distinct_stores_per_product(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_stores_per_product(star(spark, folder).fact)


def approx_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_revenue_quantiles(star(spark, folder).market)


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_top_products(star(spark, folder).market)


def store_share_trend(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.store_share_trend(star(spark, folder).fact)


def territory_category_share(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return analytics.territory_category_share(s.market, s.territories)


# Audits of the reported share ---------------------------------------------------------


def share_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return audits.share_restatements(star(spark, folder).market)


def double_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.double_count_audit(star(spark, folder))


def share_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return audits.share_change_drivers(star(spark, folder).market)


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dashboard_kpis(star(spark, folder).market)


def preview_store_master(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the current stores with those of the landed store files, whose rejected lines are written too."""
    parsed = stored(landed_csv.parse_lines(read_table(spark, folder, "branch_lines"), landed_csv.STORE_FIELDS), "store-lines")
    return dashboard.preview_store_master(star(spark, folder), landed_csv.good_lines(parsed))


def assortment_gaps(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return audits.assortment_gaps(s.market, s.territories)


# Cleaning and data quality -----------------------------------------------------------


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    return landed_csv.normalize_headers(read_table(spark, folder, "landing_lines"))


def ingest_landed_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the parsed sale lines and, with their reason, the rejected ones; return the good lines."""
    parsed = stored(landed_csv.parse_lines(read_table(spark, folder, "landing_lines")), "landed-lines")
    return landed_csv.good_lines(parsed)


def landed_csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    _, rejected = landed_csv.ingest_landed_csv(read_table(spark, folder, "landing_lines"))
    return rejected


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return landed_csv.preview_rows(read_table(spark, folder, "landing_lines"))


def coerce_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return quality.coerce_revenue(_sales(spark, folder))


def coercion_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.coercion_audit(_sales(spark, folder))


def dedupe_stores(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dedupe_stores(read_table(spark, folder, "branches"))


def dedupe_sale_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dedupe_sale_lines(_sales(spark, folder))


def merge_sale_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all delivered lines into an empty line table, write it, merge again.

    The second merge of the same deliveries must leave the written target
    unchanged; the written target is returned. Lines are merged as delivered,
    so there is no parsing to spread over the cores before they are dealt out.
    """
    target = f"{scratch_dir(spark, 'merge_sale_lines')}/sale_lines"
    deliveries = read_table(spark, folder, "sale_records", min_splits=1)
    merged = quality.merge_sale_lines(quality.empty_sale_lines(spark), deliveries)
    merged.write.mode("errorifexists").parquet(target)
    rerun = quality.merge_sale_lines(spark.read.parquet(target), deliveries)
    rerun.write.mode("errorifexists").parquet(f"{target}_rerun")
    return spark.read.parquet(f"{target}_rerun")


def revenue_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return staged_revenue_by_product(_sales(spark, folder))


def company_segments(spark: SparkSession, folder: str) -> DataFrame:
    return quality.company_segments(_sales(spark, folder))


def revenue_anomaly_flags(spark: SparkSession, folder: str) -> DataFrame:
    return quality.revenue_anomaly_flags(_sales(spark, folder))


def integrity_validation(spark: SparkSession, folder: str, limits: dict[str, float] | None = None) -> DataFrame:
    """The checks over a load; with ``limits`` (check to highest percentage), a breach fails the run."""
    s = star(spark, folder)
    checks = quality.integrity_validation(s.raw_sales, s.stores, s.products)
    return quality.enforce_limits(checks, limits) if limits else checks


def rejected_sale_lines(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return stored(quality.rejected_sale_lines(s.raw_sales, s.stores), "rejected-lines")


def unknown_products_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unknown_products_report(star(spark, folder).market)


def inactive_stores(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return quality.inactive_stores(s.stores, s.fact)


def store_territory_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.store_territory_conflicts(read_table(spark, folder, "branches"))


def product_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.product_id_conflicts(read_table(spark, folder, "products"))


def file_delivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    return quality.file_delivery_summary(s.raw_sales, s.stores)


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrivals_report(type_lines(_sales(spark, folder)))


# Product history -----------------------------------------------------------------------


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return history.product_history(read_table(spark, folder, "products"), read_table(spark, folder, "product_updates"))


def product_scd2_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product history, write it, and apply the same feed to the written table.

    The second run must leave the history unchanged; the table it writes is returned.
    """
    path = f"{scratch_dir(spark, 'product_history')}/product_history"
    _history(spark, folder).write.mode("errorifexists").parquet(path)
    rerun = history.merge_product_updates(spark.read.parquet(path), read_table(spark, folder, "product_updates"))
    rerun.write.mode("errorifexists").parquet(f"{path}_rerun")
    return spark.read.parquet(f"{path}_rerun")


def product_current_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return history.product_current_snapshot(_history(spark, folder))


def product_history_changes(spark: SparkSession, folder: str) -> DataFrame:
    return history.product_history_changes(_history(spark, folder))


def product_as_of_sales(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    kept = s.lines.where(s.lines["product_id"].isNotNull()).join(s.located_stores.select("store_id"), "store_id")
    return history.product_as_of_sales(kept, _history(spark, folder))


# Profiles and reports --------------------------------------------------------------------


def profile_shape(spark: SparkSession, folder: str) -> DataFrame:
    return reports.profile_shape(_raw(spark, folder))


def profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return reports.profile_nulls(_raw(spark, folder))


def profile_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.profile_duplicates(_raw(spark, folder))


def profile_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return reports.profile_cardinality(_raw(spark, folder))


def profile_top_values(spark: SparkSession, folder: str) -> DataFrame:
    return reports.profile_top_values(_raw(spark, folder))


def profile_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return reports.profile_numeric(_raw(spark, folder))


def profile_star_measures(spark: SparkSession, folder: str) -> DataFrame:
    s = star(spark, folder)
    tables = {"dim_territory": s.territories, "dim_store": s.located_stores, "dim_product": s.products, "fact_sales": s.market}
    return reports.profile_measures(tables)


def profile_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    return reports.profile_raw_tables(_raw(spark, folder))


def sales_report_data(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_report_data(_sales(spark, folder))


def revenue_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_histogram(_sales(spark, folder))


def revenue_by_company(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_company(_sales(spark, folder))


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products_by_revenue(_sales(spark, folder))


# Layered build ---------------------------------------------------------------------------


def _warehouse(spark: SparkSession, name: str) -> layers.Warehouse:
    return layers.Warehouse(scratch_dir(spark, name))


def load_staging(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return layers.load_staging(raw["branches"], raw["products"], raw["sale_records"], _warehouse(spark, "warehouse"))


def build_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the raw tables, then build and write the star schema from staging."""
    raw = _raw(spark, folder)
    warehouse = _warehouse(spark, "warehouse")
    layers.load_staging(raw["branches"], raw["products"], raw["sale_records"], warehouse).collect()
    return layers.build_silver(*layers.read_staging(spark, warehouse), warehouse)


def build_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Stage and build the star schema, then build and write the dashboard tables."""
    raw = _raw(spark, folder)
    warehouse = _warehouse(spark, "warehouse")
    layers.load_staging(raw["branches"], raw["products"], raw["sale_records"], warehouse).collect()
    layers.build_silver(*layers.read_staging(spark, warehouse), warehouse).collect()
    return layers.build_gold(spark, warehouse)


def run_all_layers(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return layers.run_all_layers(raw["branches"], raw["products"], raw["sale_records"], _warehouse(spark, "warehouse"))


def publish_catalog_tables(spark: SparkSession, folder: str, staging: str = "staging", dataset: str = "dataset") -> DataFrame:
    """Build all layers and publish their tables by name in the session's catalog."""
    raw, warehouse = _raw(spark, folder), _warehouse(spark, "warehouse")
    layers.run_all_layers(raw["branches"], raw["products"], raw["sale_records"], warehouse)
    return catalog.publish_layers(spark, warehouse, staging, dataset)


def csv_files_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Build all layers from the landed CSV files; return the sale detail with shares."""
    lines = (read_table(spark, folder, name) for name in ("branch_lines", "product_lines", "landing_lines"))
    return landing.csv_files_to_gold(*lines, _warehouse(spark, "warehouse"))


def incremental_gold_update(spark: SparkSession, folder: str, runs: int = 3) -> DataFrame:
    """Apply the delivered files to the stored sales cube in ``runs`` updates; return the cube.

    The files are listed once and dealt by a hash of their names.
    """
    s, root = star(spark, folder), scratch_dir(spark, "cube")
    files = reliable_checkpoint(s.raw_sales.select("file_name").distinct())
    for run in range(runs):
        cube.update_cube(s, root, files.where(F.pmod(F.xxhash64("file_name"), F.lit(runs)) == run))
    return cube.read_cube(spark, root)


def incremental_file_load(spark: SparkSession, folder: str, runs: int = 3) -> DataFrame:
    """Load the delivered files in ``runs`` incremental runs; return the loaded rows, equal to one full load.

    The files are listed once and dealt by a hash of their names.
    """
    s = star(spark, folder)
    root = scratch_dir(spark, "incremental")
    files = reliable_checkpoint(s.raw_sales.select("file_name").distinct())
    for run in range(runs):
        layers.incremental_file_load(s, root, files=files.where(F.pmod(F.xxhash64("file_name"), F.lit(runs)) == run))
    return layers.committed_rows(spark, root)


def withdraw_sale_files(spark: SparkSession, folder: str, suffix: str = ".resend") -> DataFrame:
    """Load every delivered file, then withdraw those whose names end in ``suffix``; return the change of share."""
    s, fact_root, cube_root = star(spark, folder), scratch_dir(spark, "incremental"), scratch_dir(spark, "cube")
    layers.incremental_file_load(s, fact_root)
    cube.update_cube(s, cube_root)
    files = layers.loaded_files(spark, fact_root).where(F.col("file_name").endswith(suffix))
    return withdrawals.withdraw_sale_files(s, fact_root, cube_root, files)
