"""Landed CSV files of stores, products and sales taken through every layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.plans.layers import Warehouse, run_all_layers
from sharelens.settings import Labels
from sharelens.sources.landed_csv import PRODUCT_FIELDS, SALE_FIELDS, STORE_FIELDS, good_lines, parse_lines

# Table, wanted fields, and what a dot in a header stands for: product files put it between words.
KINDS = {"stores": (STORE_FIELDS, ""), "products": (PRODUCT_FIELDS, "_"), "sales": (SALE_FIELDS, "")}


def land_files(lines: dict[str, DataFrame], warehouse: Warehouse) -> Warehouse:
    """Parse the lines of each kind of file once and write them as layer ``landed``.

    A kind's table holds its good lines and, with their reason, its rejected
    ones; ``good_lines`` and ``rejected_lines`` tell them apart. All three
    are shown at once, and colliding header names fail before that.
    """
    run = warehouse.next_run()
    for kind, (fields, dot) in KINDS.items():
        run.write(parse_lines(lines[kind], fields, dot), "landed", kind)
    run.finish(lines["sales"].sparkSession, "landed")
    return run


def csv_files_to_gold(
    store_lines: DataFrame, product_lines: DataFrame, sale_lines: DataFrame, warehouse: Warehouse, labels: Labels = Labels()
) -> DataFrame:
    """Build all layers from landed CSV files; returns the written sale detail with shares.

    Each input has one row per line of a file (file_name, line_no, line).
    Landed lines carry no receipt time, so that of the sales is null.
    """
    spark = sale_lines.sparkSession
    run = land_files({"stores": store_lines, "products": product_lines, "sales": sale_lines}, warehouse)
    stores, products, sales = (good_lines(run.read_run(spark, "landed", kind, run.run_id)) for kind in KINDS)
    received = sales.withColumn("received_at", F.lit(None).cast("timestamp"))
    run_all_layers(stores.select(*STORE_FIELDS), products.select(*PRODUCT_FIELDS), received, warehouse, labels=labels)
    return warehouse.read(spark, "gold", "sales_share_detail")
