"""Loads and builds that stop halfway, and input that used to be lost."""

import datetime

import pytest

from sharelens import jobs
from sharelens.operators.checkpoints import scratch_dir
from sharelens.plans import analytics, history, layers
from sharelens.sources.landed_csv import ingest_landed_csv

SALE = "sale_date string, product_id string, store_id string, company string, quantity string, unit_price string, revenue string, file_name string, line_no long, received_at timestamp"


def tables(spark, files):
    """One store, one product and a line per file; a file of None sells in an unknown store."""
    now = datetime.datetime(2024, 1, 1)
    stores = spark.createDataFrame([("F1", "1 - North", "N", "Mixed")], "store_id string, territory string, region string, store_cluster string")
    products = spark.createDataFrame([("P1", "c", "n")], "product_id string, category string, product_name string")
    rows = [("2024-01-01", "P1", store, "Own", "1", "2.00", "2.00", name, 2, now) for name, store in files.items()]
    return stores, products, spark.createDataFrame(rows, SALE)


def test_a_file_without_valid_lines_does_not_end_the_load(spark, tmp_path):
    stores, products, sales = tables(spark, {"a": "F1", "b": "FX", "c": "F1", "d": "F1"})
    for name, df in (("branches", stores), ("products", products), ("sale_records", sales)):
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    rows = jobs.incremental_file_load(spark, str(tmp_path), runs=4)
    assert sorted(r.file_name for r in rows.collect()) == ["a", "c", "d"]


def test_an_unreadable_load_log_is_an_error(spark, tmp_path):
    (tmp_path / "loaded_files").mkdir()
    (tmp_path / "loaded_files" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception):
        layers.committed_rows(spark, str(tmp_path)).collect()


def test_readers_keep_the_last_finished_build(spark, monkeypatch):
    warehouse = layers.Warehouse(scratch_dir(spark, "stopped-build"))
    stores, products, sales = tables(spark, {"a": "F1"})
    layers.run_all_layers(stores, products, sales, warehouse).collect()
    more = spark.createDataFrame([("F0", "0 - New", "N", "Mixed")], stores.schema).union(stores)
    monkeypatch.setattr(layers, "fact_sales", lambda *a: 1 / 0)
    with pytest.raises(layers.LayerFailed):  # the new territories are written, the fact is not
        layers.run_all_layers(more, products, sales, warehouse)
    layers.build_gold(spark, warehouse).collect()
    detail = warehouse.read(spark, "gold", "sales_share_detail")
    assert [r.territory for r in detail.collect()] == ["1 - North"]


def test_long_quoted_fields_parse(spark):
    long = "x" * 100_000 + '""' + ","
    lines = [("f", 1, "sale_date,product_id,store_id,company,quantity,unit_price,revenue"), ("f", 2, f'2024-01-01,P1,F1,"{long}",1,2,2')]
    rows, rejected = ingest_landed_csv(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    assert rows.first().company == long.replace('""', '"') and rejected.count() == 0


def test_store_trend_compares_with_the_month_before_only(spark):
    fact = spark.createDataFrame(
        [(1, "F1", "2024-01-05", "focal", "1"), (1, "F1", "2024-01-06", "chain", "3"), (1, "F1", "2024-02-01", "focal", "1"), (1, "F1", "2024-04-01", "chain", "1")],
        "store_key long, store_id string, d string, segment string, r string",
    ).selectExpr("store_key", "store_id", "date(d) sale_date", "segment", "cast(r as decimal(23,9)) revenue")
    rows = sorted(analytics.store_share_trend(fact).collect(), key=lambda r: r.month)
    assert [(r.focal_share_pct, r.prev_share_pct, r.share_change_pp) for r in rows] == [(25.0, None, None), (100.0, 25.0, 75.0), (0.0, None, None)]


def test_history_changes_count_against_the_version_before(spark):
    day = datetime.datetime
    rows = [("A", 1, "x", "n", day(2022, 1, 1)), ("A", 2, None, "n", day(2022, 2, 1)), ("A", 3, None, "m", day(2022, 3, 1)), ("A", 4, None, "m", day(2022, 4, 1)), ("B", 1, "x", None, day(2022, 1, 1))]
    versions = spark.createDataFrame(rows, "product_id string, version int, category string, product_name string, valid_from timestamp")
    found = {r.product_id: tuple(r)[1:] for r in history.product_history_changes(versions).collect()}
    assert found == {"A": (1, 1, day(2022, 3, 1)), "B": (0, 0, None)}
