"""Streams over files that arrive in two waves, with a restart between them."""

from datetime import date
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from sharelens.plans.star import Star, fact_lines, typed_sale_lines
from sharelens.streaming.landed import read_landed_stream, read_sink, start_landed_ingest
from sharelens.streaming.sales import read_sale_stream, read_series, start_monthly_share, start_sales_to_fact, streaming_fact_rows

from fixtures import RUN_TS, SALES, SOURCE_SCHEMA, frames, with_source


@pytest.fixture(scope="module")
def star(spark):
    return Star(*frames(spark), run_ts=RUN_TS)


def arrive(spark, rows, schema, landing):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def test_fact_takes_each_line_once(spark, star, tmp_path):
    landing, fact, progress = (str(tmp_path / name) for name in ("landing", "fact", "progress"))
    lines, sizes = with_source(SALES), []
    for wave in (lines[:4], lines[4:], []):  # the last start finds nothing new
        if wave:
            arrive(spark, wave, SOURCE_SCHEMA, landing)
        start_sales_to_fact(read_sale_stream(spark, landing), star, fact, progress).awaitTermination()
        sizes.append(spark.read.parquet(fact).count())
    assert sizes == [4, 8, 8]
    rows = {(r.line_no, r.store_key, r.product_key, r.revenue) for r in spark.read.parquet(fact).collect()}
    revenue = {2: 30, 3: 50, 4: 20, 5: 60, 6: 40, 7: 0, 8: 20, 12: 10}
    store = {2: 2, 3: 1, 4: 2, 5: 1, 6: 2, 7: 2, 8: 2, 12: 1}
    product = {2: 1, 3: 1, 4: 2, 5: 2, 7: 3}
    assert rows == {(n, store[n], product.get(n), Decimal(revenue[n])) for n in revenue}


def test_monthly_series_goes_on_after_a_restart(spark, star, tmp_path):
    landing, table, progress = (str(tmp_path / name) for name in ("landing", "series", "progress"))
    lines, seen = with_source(SALES), []
    for wave in (lines[:4], lines[4:]):
        arrive(spark, wave, SOURCE_SCHEMA, landing)
        start_monthly_share(read_sale_stream(spark, landing), star, table, progress).awaitTermination()
        seen.append({r.month: (r.focal_revenue, r.chain_revenue) for r in read_series(spark, table).collect()})
    january, february, march = (date(2024, m, 1) for m in (1, 2, 3))
    assert seen == [{january: (30, 50), february: (60, 0)}, {january: (30, 50), february: (70, 0), march: (0, 0)}]


def test_landed_files_are_parsed_once_each(spark, tmp_path):
    # Made-up files: the second has its columns in another order and a line that is cut short.
    landing, sink, rejects, progress = (str(tmp_path / name) for name in ("landing", "sink", "rejects", "progress"))
    first = [("a.csv", 1, "sale_date,product_id,store_id,company,quantity,unit_price,revenue"), ("a.csv", 2, "2024-01-05,P1,F1,Own,2,15,30")]
    second = [
        ("b.csv", 1, "Revenue,Sale Date,Product ID,Store ID,Company,Quantity,Unit Price"),
        ("b.csv", 2, "50,2024-01-20,P1,F2,Chain,5,10"), ("b.csv", 3, "50,2024-01-20"),
    ]
    for wave in (first, second):
        arrive(spark, wave, "file_name string, line_no bigint, line string", landing)
        start_landed_ingest(read_landed_stream(spark, landing), sink, rejects, progress).awaitTermination()
    assert {(r.file_name, r.line_no, r.store_id, r.revenue) for r in read_sink(spark, sink).collect()} == {("a.csv", 2, "F1", "30"), ("b.csv", 2, "F2", "50")}
    assert [(r.file_name, r.line_no) for r in read_sink(spark, rejects).collect()] == [("b.csv", 3)]


def test_lines_of_a_best_seller_are_joined_by_several_tasks(spark, star):
    # Made-up lines: the first one many times over, at other places of its file.
    lines = spark.createDataFrame(with_source(SALES), SOURCE_SCHEMA)
    many = lines.limit(1).crossJoin(spark.range(100, 1100)).withColumn("line_no", F.col("id")).drop("id")
    lines = lines.unionByName(many)
    adaptive, size = (spark.conf.get(name) for name in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = streaming_fact_rows(lines, star)
        tasks = rows.where("line_no >= 100").groupBy(F.spark_partition_id()).count().collect()
        plain = fact_lines(typed_sale_lines(lines), star.stores, star.products).select(*rows.columns)
        assert rows.exceptAll(plain).count() == plain.exceptAll(rows).count() == 0
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    assert sum(t["count"] for t in tasks) == 1000 and max(t["count"] for t in tasks) < 500
