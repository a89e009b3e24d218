"""The layered batch build: raw files to staging, star schema and dashboard tables.

Tables are Parquet folders under one root: ``<root>/<layer>/<table>``. Each
build writes its tables into new ``run_id=<id>`` folders and records the run
when all are written; readers take every table of a layer at its newest
recorded run, so a rerun replaces every table for its readers without
deleting anything, and a build stopped halfway leaves the previous tables
readable. Rows written are counted by ``DataFrame.observe`` during the write
rather than by a second read. Every layer reads the previous layer from
disk, so a failed layer can be rerun alone and no plan grows across layers.
"""

from __future__ import annotations

import logging
import warnings
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sharelens.functions import coerce_double, segment
from sharelens.functions.headers import with_clean_headers
from sharelens.operators.checkpoints import reliable_checkpoint, stored
from sharelens.plans import gold
from sharelens.plans.schemas import SILVER_SCHEMAS
from sharelens.plans.star import Star, fact_lines, fact_sales, typed_sale_lines, with_store_range
from sharelens.settings import Labels

log = logging.getLogger(__name__)

STAGING = ("stg_stores", "stg_products", "stg_sales")
SILVER = ("dim_territory", "dim_store", "dim_product", "fact_sales")
GOLD = (
    "sales_share_detail",
    "market_split",
    "leading_product",
    "top_products_by_share",
    "market_summary",
    "monthly_share",
)


# Beside a layer's tables: the runs whose tables were all written.
FINISHED = "finished_runs"


class LayerFailed(RuntimeError):
    """A layer of the build failed; later layers were not run."""


def new_run_id() -> str:
    """A run id that sorts by start time (UTC) and never reads as a number."""
    return "r" + datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f")


@dataclass(frozen=True)
class Warehouse:
    """Where the layers live: ``<root>/<layer>/<table>/run_id=<id>`` Parquet folders."""

    root: str
    run_id: str = field(default_factory=new_run_id)

    def next_run(self) -> "Warehouse":
        """The same warehouse with a new run id, for a new build."""
        return Warehouse(self.root)

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def run_path(self, layer: str, table: str, run_id: str) -> str:
        return f"{self.path(layer, table)}/run_id={run_id}"

    def newest_run(self, spark: SparkSession, layer: str) -> str:
        """The layer's newest finished build; tables that belong together are read at one run."""
        return spark.read.schema("run_id string").parquet(self.path(layer, FINISHED)).agg(F.max("run_id")).first()[0]

    def read(self, spark: SparkSession, layer: str, table: str) -> DataFrame:
        """A single table of the layer's newest finished build."""
        return self.read_run(spark, layer, table, self.newest_run(spark, layer))

    def read_run(self, spark: SparkSession, layer: str, table: str, run_id: str) -> DataFrame:
        """A table as one build wrote it."""
        return spark.read.parquet(self.run_path(layer, table, run_id))

    def finish(self, spark: SparkSession, layer: str) -> None:
        """Show this run's tables of a layer to readers, all at once: the record is one row in one file."""
        spark.createDataFrame([(self.run_id,)], "run_id string").coalesce(1).write.mode("append").parquet(self.path(layer, FINISHED))

    def write(self, df: DataFrame, layer: str, table: str, extra: dict | None = None) -> dict:
        """Write a table as this run's version; returns the observed row count
        (and any ``extra`` metrics). An existing folder is never overwritten."""
        obs = Observation(f"{layer}.{table}.{self.run_id}")
        metrics = [F.count(F.lit(1)).alias("rows")] + [expr.alias(name) for name, expr in (extra or {}).items()]
        target = self.run_path(layer, table, self.run_id)
        df.observe(obs, *metrics).write.mode("errorifexists").parquet(target)
        return obs.get


def _report(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def load_staging(stores: DataFrame, products: DataFrame, sales: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write stg_stores, stg_products and stg_sales, replacing earlier loads.

    Columns get snake-case names; text stays as delivered. In stg_sales the
    revenue is read as a double (invalid text becomes null) and the
    delivered text is kept beside it as ``revenue_text``, so later layers
    can still read the exact decimal. Warns when revenue values were lost.
    Returns (table_name, rows_written, lost_revenue_values).
    """
    spark = sales.sparkSession
    warehouse = warehouse.next_run()
    staged_sales = with_clean_headers(sales)
    coerced = (
        staged_sales.withColumn("revenue_text", F.col("revenue"))
        .withColumn("revenue", coerce_double("revenue_text"))
    )
    lost = F.count_if(F.col("revenue_text").isNotNull() & F.col("revenue").isNull())
    results = [
        ("stg_stores", warehouse.write(with_clean_headers(stores), "staging", "stg_stores"), 0),
        ("stg_products", warehouse.write(with_clean_headers(products), "staging", "stg_products"), 0),
    ]
    sales_metrics = warehouse.write(coerced, "staging", "stg_sales", {"lost": lost})
    lost_values = int(sales_metrics.get("lost") or 0)
    if lost_values:
        warnings.warn(f"{lost_values} revenue values could not be read as numbers", stacklevel=2)
    results.append(("stg_sales", sales_metrics, lost_values))
    warehouse.finish(spark, "staging")
    rows = [(name, int(m["rows"]), lost_n) for name, m, lost_n in results]
    return _report(spark, rows, "table_name string, rows_written long, lost_revenue_values long")


def read_staging(spark: SparkSession, warehouse: Warehouse) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Staged (stores, products, sales) with sales revenue back as delivered text."""
    run = warehouse.newest_run(spark, "staging")
    stores, products, sales = (warehouse.read_run(spark, "staging", table, run) for table in STAGING)
    return stores, products, sales.drop("revenue").withColumnRenamed("revenue_text", "revenue")


def build_silver(
    stores: DataFrame,
    products: DataFrame,
    sales: DataFrame,
    warehouse: Warehouse,
    run_ts: datetime | None = None,
    labels: Labels = Labels(),
) -> DataFrame:
    """Write dim_territory, dim_store, dim_product and fact_sales; returns (table_name, row_count).

    The three inputs are staged tables, which are read more than once.
    The dimensions are written first and the fact is keyed against the
    written dimensions; each table is cast to its declared schema
    (``plans.schemas``). One run timestamp is shared by all four tables.
    """
    spark = sales.sparkSession
    warehouse = warehouse.next_run()
    star = Star(stores, products, sales, labels, run_ts or datetime.now(timezone.utc))
    counts = {}
    for table, attr in (("dim_territory", "territories"), ("dim_store", "stores"), ("dim_product", "products")):
        counts[table] = warehouse.write(getattr(star, attr).to(SILVER_SCHEMAS[table]), "silver", table)["rows"]
        star.use(attr, warehouse.read_run(spark, "silver", table, warehouse.run_id))
    star.use("stores", with_store_range(star.stores))
    fact = fact_sales(star.fact, star.loaded_at, written=True).to(SILVER_SCHEMAS["fact_sales"])
    counts["fact_sales"] = warehouse.write(fact, "silver", "fact_sales")["rows"]
    warehouse.finish(spark, "silver")
    rows = [(t, int(counts[t])) for t in SILVER]
    return _report(spark, rows, "table_name string, row_count long")


def build_gold(spark: SparkSession, warehouse: Warehouse, labels: Labels = Labels()) -> DataFrame:
    """Write the six dashboard tables from the written star schema; returns (table_name, row_count).

    The fact is summed once; all shares and summaries come from the stored
    sums, whose revenue split is the same as the detail's. Only the monthly
    table needs them by month.
    """
    warehouse = warehouse.next_run()
    silver = warehouse.newest_run(spark, "silver")
    territories, _, products, sales = (warehouse.read_run(spark, "silver", table, silver) for table in SILVER)
    fact = sales.join(products.select("product_key", "product_name"), "product_key", "left").withColumn(
        "segment", segment("company", labels)
    )
    months = stored(gold.summed_sales(fact), "summed-sales")
    sums = stored(gold.summed_products(months), "summed-products")
    tables = {
        "sales_share_detail": lambda: gold.sales_share_detail(fact, territories, products, sums),
        "market_split": lambda: gold.market_split(sums),
        "leading_product": lambda: gold.leading_product(sums),
        "top_products_by_share": lambda: gold.top_products_by_share(sums),
        "market_summary": lambda: gold.market_summary(sums),
        "monthly_share": lambda: gold.monthly_share(months),
    }
    counts = {name: warehouse.write(build(), "gold", name)["rows"] for name, build in tables.items()}
    warehouse.finish(spark, "gold")
    rows = [(t, int(counts[t])) for t in GOLD]
    return _report(spark, rows, "table_name string, row_count long")


def run_all_layers(
    stores: DataFrame,
    products: DataFrame,
    sales: DataFrame,
    warehouse: Warehouse,
    run_ts: datetime | None = None,
    labels: Labels = Labels(),
) -> DataFrame:
    """Raw tables to staging, star schema and dashboard tables, in order.

    Logs the start and end of each layer. When a layer fails, later layers
    are not run and ``LayerFailed`` is raised. Returns (layer, table_name,
    row_count) for the thirteen tables written.
    """
    spark = sales.sparkSession
    rows: list[tuple[str, str, int]] = []

    def run(layer: str, step):
        log.info("layer %s: start", layer)
        try:
            report = step().collect()
        except Exception as exc:
            log.error("layer %s: failed", layer)
            raise LayerFailed(f"layer {layer} failed; later layers were not run") from exc
        log.info("layer %s: end", layer)
        return report

    for r in run("staging", lambda: load_staging(stores, products, sales, warehouse)):
        rows.append(("staging", r["table_name"], int(r["rows_written"])))
    staged = read_staging(spark, warehouse)
    for r in run("silver", lambda: build_silver(*staged, warehouse, run_ts, labels)):
        rows.append(("silver", r["table_name"], int(r["row_count"])))
    for r in run("gold", lambda: build_gold(spark, warehouse, labels)):
        rows.append(("gold", r["table_name"], int(r["row_count"])))
    return _report(spark, rows, "layer string, table_name string, row_count long")


# Incremental load by delivered file ---------------------------------------------

LOG_SCHEMA = "file_name string, run_id string"
INCREMENTAL_COLUMNS = (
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
    "file_name",
    "line_no",
    "received_at",
)


def fact_append_rows(star: Star, lines: DataFrame | None = None) -> DataFrame:
    """Fact rows (without sale key) plus the source file, line and receipt time."""
    typed = typed_sale_lines(lines, star.labels) if lines is not None else star.lines
    return fact_lines(typed, star.stores, star.products).select(*INCREMENTAL_COLUMNS)


def files_to_load(star: Star, root: str, files: DataFrame | None = None) -> DataFrame:
    """The delivered files, or those among ``files``, that were neither loaded yet nor withdrawn.

    Whether any of their lines will count does not matter.
    """
    spark = star.raw_sales.sparkSession
    files = files if files is not None else star.raw_sales.select("file_name").distinct()
    new = files.join(loaded_files(spark, root).select("file_name"), "file_name", "left_anti")
    return new.join(withdrawn_files(spark, root).select("file_name"), "file_name", "left_anti")


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    """(file_name, run_id) of every file a finished load run took, withdrawn since or not."""
    return read_or_empty(spark, f"{root.rstrip('/')}/loaded_files", LOG_SCHEMA)


def withdrawn_files(spark: SparkSession, root: str) -> DataFrame:
    """(file_name, run_id) of every file taken back out of the results stored under ``root``."""
    return read_or_empty(spark, f"{root.rstrip('/')}/withdrawn_files", LOG_SCHEMA)


def record_files(files: DataFrame, run_id: str, log_path: str) -> None:
    """Add a run's files to a log, in one file, so that a run is recorded with all its files or not at all."""
    files.select("file_name", F.lit(run_id).alias("run_id")).coalesce(1).write.mode("append").parquet(log_path)


def incremental_file_load(star: Star, root: str, max_files: int | None = None, files: DataFrame | None = None) -> DataFrame:
    """Append the sale lines of files not loaded before, then record those files.

    A run writes its rows under ``<root>/fact/run_id=<id>`` and only then
    appends its files to ``<root>/loaded_files``; readers take the rows of
    recorded runs only. A run stopped before recording leaves nothing
    visible, so its files load again next time, and a file is never loaded
    twice. ``files`` (file_name) names the files to load, else all are;
    ``max_files`` bounds the files per run (by file name), and repeated runs
    load the rest. Returns every committed fact row.
    """
    spark = star.raw_sales.sparkSession
    fact_path = f"{root.rstrip('/')}/fact"
    new = files_to_load(star, root, files)
    if max_files is not None:
        new = new.orderBy("file_name").limit(max_files)
    files = reliable_checkpoint(new)
    if not files.isEmpty():
        run_id = new_run_id()
        lines = star.raw_sales.join(files, "file_name", "left_semi")
        fact_append_rows(star, lines).write.mode("errorifexists").parquet(f"{fact_path}/run_id={run_id}")
        record_files(files, run_id, f"{root.rstrip('/')}/loaded_files")
    return committed_rows(spark, root)


def committed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows of the runs recorded in the load log, without those of withdrawn files."""
    return recorded_rows(spark, root).join(withdrawn_files(spark, root).select("file_name"), "file_name", "left_anti").select(*INCREMENTAL_COLUMNS)


def recorded_rows(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows of the runs recorded in the load log, those of withdrawn files too."""
    runs = loaded_files(spark, root).select("run_id").distinct()
    rows = read_or_empty(spark, f"{root.rstrip('/')}/fact", _incremental_schema() + ", run_id string")
    return rows.join(runs, "run_id", "left_semi").select(*INCREMENTAL_COLUMNS)


def withdraw_from_fact(spark: SparkSession, root: str, files: DataFrame) -> None:
    """Hide the rows of ``files`` (file_name) from readers of the stored fact and keep them out of later loads."""
    new = reliable_checkpoint(files.join(withdrawn_files(spark, root), "file_name", "left_anti"))
    if not new.isEmpty():
        record_files(new, new_run_id(), f"{root.rstrip('/')}/withdrawn_files")


def _incremental_schema() -> str:
    return (
        "store_key long, territory_key long, product_key long, sale_date date, product_id string, "
        "store_id string, company string, quantity decimal(23,9), unit_price decimal(23,9), "
        "revenue decimal(23,9), line_amount decimal(23,9), file_name string, line_no long, received_at timestamp"
    )


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or no rows where nothing was written yet; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
