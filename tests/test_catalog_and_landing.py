"""Named catalog tables, and all layers from landed CSV files."""

import csv
import io

import pytest

from sharelens.operators.checkpoints import scratch_dir
from sharelens.plans import catalog, gold, landing, layers
from sharelens.plans.star import Star, fact_sales
from sharelens.sources.landed_csv import rejected_lines

from fixtures import PRODUCTS, RUN_TS, SALES, STORES, frames

LINES = "file_name string, line_no bigint, line string"


@pytest.mark.filterwarnings("ignore:.*revenue values")
def test_published_tables_are_replaced_under_their_names(spark):
    names = ("test_staging", "test_dataset")
    spark.sql("CREATE DATABASE IF NOT EXISTS test_dataset")
    spark.sql("CREATE TABLE test_dataset.notes AS SELECT 1 AS n")
    warehouse = layers.Warehouse(scratch_dir(spark, "it's published"))
    try:
        layers.run_all_layers(*frames(spark), warehouse, RUN_TS)
        first = {r.table_name: (r.namespace, r.row_count, r.column_count) for r in catalog.publish_layers(spark, warehouse, *names).collect()}
        assert len(first) == 13 and first["stg_sales"] == ("test_staging", 11, 10) and first["fact_sales"] == (names[1], 8, 13)
        layers.run_all_layers(*frames(spark, sales=SALES[:1]), warehouse, RUN_TS)
        assert spark.table("test_dataset.fact_sales").count() == 8  # the old build until it is published again
        second = {r.table_name: r.row_count for r in catalog.publish_layers(spark, warehouse, *names).collect()}
        assert second["stg_sales"] == 1 and second["fact_sales"] == 1
        assert spark.sql("SELECT sum(revenue) AS r FROM test_dataset.fact_sales").first().r == 30
        assert spark.table("test_dataset.notes").count() == 1
    finally:
        spark.sql("DROP DATABASE test_staging CASCADE")
        spark.sql("DROP DATABASE test_dataset CASCADE")


def csv_lines(file, header, rows):
    out = []
    for row in rows:
        text = io.StringIO()
        csv.writer(text, lineterminator="").writerow(["" if v is None else v for v in row])
        out.append(text.getvalue())
    return [(file, i, line) for i, line in enumerate([header, *out], 1)]


@pytest.mark.filterwarnings("ignore:.*revenue values")
def test_csv_files_give_the_tables_of_their_rows(spark):
    stores = csv_lines("s.csv", "﻿Store-ID, TERRITORY. ,Region.,Store/Cluster", STORES)
    products = csv_lines("p.csv", " PRODUCT.ID ,Category,Product.Name", PRODUCTS) + [("p.csv", 9, "P7,cut")]
    sales = csv_lines("w.csv", "Sale Date,Product ID,Store ID,Company,Quantity,Unit Price,Revenue\r", SALES)
    warehouse = layers.Warehouse(scratch_dir(spark, "landed-test"))
    inputs = [spark.createDataFrame(lines, LINES) for lines in (stores, products, sales)]
    detail = landing.csv_files_to_gold(*inputs, warehouse).drop("loaded_at")

    star = Star(*frames(spark))
    keyed = fact_sales(star.fact, star.loaded_at, extra=("segment",))
    expected = gold.sales_share_detail(keyed, star.territories, star.products, star.fact).drop("loaded_at")
    assert sorted(map(repr, detail.collect())) == sorted(map(repr, expected.collect()))
    (rejected,) = rejected_lines(warehouse.read(spark, "landed", "products")).collect()
    assert tuple(rejected) == ("p.csv", 9, "P7,cut", "field_count")

    colliding = spark.createDataFrame([("p.csv", 1, "Product.ID,product_id"), ("p.csv", 2, "1,2")], LINES)
    with pytest.raises(Exception, match="colliding header names"):
        landing.csv_files_to_gold(inputs[0], colliding, inputs[2], warehouse)
