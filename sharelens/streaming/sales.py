"""Streaming loads of sale lines.

Sale lines arrive as Parquet files in a landing folder. The dimensions are
static DataFrames joined to each micro-batch (stream-static joins), so the
keep rules and the catalogue fan-out are those of the batch fact. Progress
lives in the checkpoint folder: a stopped query restarts where it left off
without losing or repeating a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sharelens.plans.gold import segment_revenue, total
from sharelens.plans.layers import INCREMENTAL_COLUMNS
from sharelens.functions import month_start, percent
from sharelens.plans.star import Star, fact_lines, typed_sale_lines

SALE_LINE_SCHEMA = (
    "sale_date string, product_id string, store_id string, company string, quantity string, "
    "unit_price string, revenue string, file_name string, line_no bigint, received_at timestamp"
)

PRODUCT_SHARES = 8


def read_sale_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Sale-line files of ``landing`` as a stream, oldest files first."""
    reader = spark.readStream.schema(SALE_LINE_SCHEMA).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def streaming_fact_rows(lines: DataFrame, star: Star) -> DataFrame:
    """Typed, kept and keyed fact rows of a stream of raw sale lines.

    A best-seller can have a tenth of all lines, and a stream does not split
    large groups by itself. So every product is joined in ``PRODUCT_SHARES``
    shares, each with its part of the product's lines.
    """
    share = F.pmod(F.xxhash64("file_name", "line_no"), F.lit(PRODUCT_SHARES)).cast("int")
    typed = typed_sale_lines(lines, star.labels).withColumn("share", share)
    products = star.products.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(PRODUCT_SHARES - 1))))
    return fact_lines(typed, star.stores, products.hint("merge"), with_product=("share",)).drop("share")


def start_sales_to_fact(
    lines: DataFrame, star: Star, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append the fact rows of each micro-batch to a Parquet sink (exactly once)."""
    rows = streaming_fact_rows(lines, star).select(*INCREMENTAL_COLUMNS)
    writer = rows.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    writer = writer.outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def monthly_state(lines: DataFrame, star: Star) -> DataFrame:
    """Running focal, chain and total revenue per sale month of a stream.

    No watermark: a line a year late still updates its month. The state
    holds one row per month, bounded by the calendar.
    """
    fact = streaming_fact_rows(lines, star).where(F.col("sale_date").isNotNull())
    return fact.groupBy(month_start("sale_date").alias("month")).agg(
        total(segment_revenue("focal")).alias("focal_revenue"),
        total(segment_revenue("chain")).alias("chain_revenue"),
        total("revenue").alias("market_revenue"),
    )


def series_from_state(state: DataFrame) -> DataFrame:
    """The monthly share table from the running month sums."""
    return state.select(
        "month",
        "focal_revenue",
        "chain_revenue",
        percent("focal_revenue", "market_revenue").alias("focal_share_pct"),
        percent("chain_revenue", "market_revenue").alias("chain_share_pct"),
    )


def start_monthly_share(
    lines: DataFrame, star: Star, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the monthly share table at ``table`` current while lines stream in.

    Each micro-batch writes the whole (small) series from the aggregation
    state as ``<table>/batch_id=<n>``; ``read_series`` returns the newest
    batch, which always equals the series over all lines so far. A replayed
    batch rewrites only its own folder.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        series_from_state(batch).write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")

    writer = monthly_state(lines, star).writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_series(spark: SparkSession, table: str) -> DataFrame:
    """The newest monthly series written by ``start_monthly_share``."""
    batches = spark.read.parquet(table)
    latest = batches.select(F.max("batch_id")).first()[0]
    return batches.where(F.col("batch_id") == latest).drop("batch_id")
