"""Incremental loads, merges, staging and integrity limits."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sharelens.operators.checkpoints import scratch_dir
from sharelens.operators.dedupe import changed_keys, upsert
from sharelens.plans import layers, quality
from sharelens.plans.star import Star

from fixtures import RUN_TS, frames


def test_incremental_load_converges_to_one_full_load(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    from sharelens import jobs

    star = jobs.star(spark, folder)
    full = layers.fact_append_rows(star)
    root = scratch_dir(spark, "incremental-test")
    files = star.raw_sales.select("file_name").distinct().count()
    first = layers.incremental_file_load(star, root, max_files=files // 3)
    loaded = first.count()
    # A run stopped after writing its rows but before recording its files leaves nothing visible.
    stopped = star.raw_sales.select("file_name").distinct().orderBy(F.desc("file_name")).limit(5)
    lines = star.raw_sales.join(stopped, "file_name", "left_semi")
    layers.fact_append_rows(star, lines).write.mode("overwrite").parquet(f"{root}/fact/run_id=stopped")
    assert layers.committed_rows(spark, root).count() == loaded
    for _ in range(10):
        before = layers.committed_rows(spark, root).count()
        rows = layers.incremental_file_load(star, root, max_files=files // 3 + 1)
        if rows.count() == before:
            break
    assert rows.exceptAll(full).count() == 0 and full.exceptAll(rows).count() == 0
    loaded = spark.read.parquet(f"{root}/loaded_files")
    assert loaded.count() == loaded.select("file_name").distinct().count()


def test_merge_is_idempotent(spark):
    _, _, sales = frames(spark)
    target = quality.merge_sale_lines(quality.empty_sale_lines(spark), sales)
    again = quality.merge_sale_lines(target, sales)
    assert sorted(map(tuple, target.collect())) == sorted(map(tuple, again.collect()))
    assert target.count() == sales.select("file_name", "line_no").distinct().count()


def test_later_receipt_wins(spark):
    schema = "file_name string, line_no bigint, sale_date string, product_id string, store_id string, company string, quantity string, unit_price string, revenue string, received_at timestamp"
    old = spark.createDataFrame([("f", 2, "2024-01-01", "P1", "F1", "Own", "1", "1", "1", None)], schema).withColumn(
        "received_at", F.to_timestamp(F.lit("2024-01-02 00:00:00"))
    )
    new = old.withColumn("revenue", F.lit("2")).withColumn("received_at", F.to_timestamp(F.lit("2024-01-03 00:00:00")))
    merged = quality.merge_sale_lines(quality.merge_sale_lines(quality.empty_sale_lines(spark), new), old)
    assert [r.revenue for r in merged.collect()] == ["2"]


def test_merge_compares_only_changed_lines(spark):
    schema = "file_name string, line_no bigint, revenue string, received_at timestamp"

    def lines(*rows):
        return spark.createDataFrame([(f, n, v, day and datetime(2024, 1, day)) for f, n, v, day in rows], schema)

    keys = ["file_name", "line_no"]
    target = lines(("a", 1, "1", 5), ("a", 2, "2", 5), ("a", 3, "3", 5), (None, 1, "4", 5), ("b", 1, "5", None), ("c", 1, "6", 5), ("c", 1, "7", 6))
    incoming = lines(("a", 1, "1", 5), ("a", 2, "20", 4), ("a", 3, "30", 6), (None, 1, "40", 6), ("b", 1, "50", 1), ("d", 1, "8", 5), ("d", 1, "9", 6))
    changed = changed_keys(target, incoming, keys, "received_at")
    assert {tuple(r) for r in changed.collect()} == {("a", 3), (None, 1), ("b", 1), ("c", 1), ("d", 1)}
    assert changed_keys(target.where("file_name = 'a'"), target.where("file_name = 'a'"), keys, "received_at").isEmpty()
    merged = upsert(target, incoming, keys, "received_at").select("file_name", "line_no", "revenue")
    want = [("a", 1, "1"), ("a", 2, "2"), ("a", 3, "30"), (None, 1, "40"), ("b", 1, "50"), ("c", 1, "7"), ("d", 1, "9")]
    assert sorted(map(str, map(tuple, merged.collect()))) == sorted(map(str, want))


def test_layers_write_thirteen_tables_and_rerun(spark):
    stores, products, sales = frames(spark)
    warehouse = layers.Warehouse(scratch_dir(spark, "layers-test"))
    with pytest.warns(UserWarning):
        first = {r.table_name: r.row_count for r in layers.run_all_layers(stores, products, sales, warehouse, RUN_TS).collect()}
    assert len(first) == 13
    assert first["fact_sales"] == 8 and first["stg_sales"] == 11 and first["market_split"] == 3
    gold_fact = warehouse.read(spark, "gold", "sales_share_detail")
    assert gold_fact.count() == 8
    with pytest.warns(UserWarning):
        second = {r.table_name: r.row_count for r in layers.run_all_layers(stores, products, sales, warehouse, RUN_TS).collect()}
    assert first == second
    staged = warehouse.read(spark, "staging", "stg_sales")
    assert dict(staged.dtypes)["revenue"] == "double" and "revenue_text" in staged.columns


def test_integrity_limits(spark):
    stores, products, sales = frames(spark)
    star = Star(stores, products, sales, run_ts=RUN_TS)
    checks = quality.integrity_validation(sales, star.stores, star.products)
    got = {r.check: r.lines for r in checks.collect()}
    assert got["null_product"] == 2 and got["unknown_store"] == 1 and got["bad_revenue"] == 1
    assert got["exact_repeat"] == 1 and got["unknown_product"] == 3 and got["bad_date"] == 1
    quality.enforce_limits(checks, {"null_product": 50.0})
    with pytest.raises(quality.IntegrityError):
        quality.enforce_limits(checks, {"null_product": 5.0})
    rejected = quality.rejected_sale_lines(sales, star.stores)
    assert rejected.count() + star.fact.select("file_name", "line_no").count() == sales.count()
