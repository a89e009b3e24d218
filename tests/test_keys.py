"""Gap-free ordered keys: 1..N, in order, whatever the partitioning, with hot keys."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from sharelens.operators.keys import group_sequence_key, sequence_key
from sharelens.plans.star import fact_sales, with_store_range


@pytest.mark.parametrize("partitions", [1, 3, 8])
@pytest.mark.parametrize("bounded", [False, True])
def test_keys_are_gap_free_and_ordered(spark, partitions, bounded):
    # A third of the rows are one repeated key; nulls sort first.
    rows = [("hot", 1)] * 300 + [(f"k{i % 97}", i % 5) for i in range(600)] + [(None, 0)] * 7
    df = spark.createDataFrame(rows, "k string, v int").repartition(partitions)
    keyed = sequence_key(df, [F.col("k").asc_nulls_first(), F.col("v")], "key", bounded=bounded, partitions=5)
    got = keyed.orderBy("key").collect()
    assert [r.key for r in got] == list(range(1, len(rows) + 1))
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    assert [(r.k, r.v) for r in got] == expected


def test_keys_repeat_on_rerun(spark):
    df = spark.createDataFrame([(i % 13, i) for i in range(200)], "a int, b int")
    first = {(r.a, r.b): r.key for r in sequence_key(df, [F.col("a"), F.col("b")], "key").collect()}
    second = {(r.a, r.b): r.key for r in sequence_key(df.repartition(7), [F.col("a"), F.col("b")], "key").collect()}
    assert first == second


def test_empty_input(spark):
    df = spark.createDataFrame([], "a int")
    assert sequence_key(df, [F.col("a")], "key").count() == 0


def test_store_ranking_ranks_within_territory(spark):
    from sharelens.operators import keys
    from sharelens.plans import analytics

    fact = spark.createDataFrame(
        [(1, "s", 1, "10"), (1, "s", 2, "30"), (2, "s", 1, "20"), (3, "s", 2, "30"), (4, "s", 2, "5")],
        "store_key long, segment string, territory_key long, revenue string",
    ).selectExpr("store_key", "segment", "cast(revenue as decimal(23,9)) as revenue")
    stores = spark.createDataFrame(
        [(1, "F1", 1), (2, "F2", 1), (3, "F3", 2), (4, "F4", 2)], "store_key long, store_id string, territory_key long"
    )
    expected = {1: 1, 2: 2, 3: 1, 4: 2}
    got = {r.store_key: r.rank_in_territory for r in analytics.store_share_ranking(fact, stores).collect()}
    assert got == expected


def test_ranged_keys_match_a_plain_window_when_bounds_are_sampled(spark):
    # Enough rows that range bounds come from a sample rather than from every row.
    df = spark.range(60000).select(
        (F.col("id") % 1777).alias("a"), (F.col("id") * 7919 % 60000).alias("b")
    ).repartition(6)
    ranged = sequence_key(df, [F.col("a"), F.col("b")], "key", partitions=7)
    window = sequence_key(df, [F.col("a"), F.col("b")], "key", bounded=True)
    assert ranged.exceptAll(window).count() == 0 and window.exceptAll(ranged).count() == 0


@pytest.mark.parametrize("bounded", [False, True])
def test_running_total_matches_window(spark, bounded):
    from pyspark.sql import Window

    from sharelens.operators import keys

    # Many ties on the order value, one of them holding a third of the rows.
    rows = [(0.5, f"p{i}", 1) for i in range(400)] + [(float(i % 37), f"q{i}", i % 5 + 1) for i in range(800)]
    df = spark.createDataFrame(rows, "share double, pid string, lines int").repartition(4)
    got = keys.running_total(df, [F.col("share"), F.col("pid")], "lines", "run", bounded=bounded, partitions=6)
    want = df.withColumn("run", F.sum("lines").over(Window.orderBy("share", "pid").rowsBetween(Window.unboundedPreceding, 0)))
    assert {(r.pid, r.run) for r in got.collect()} == {(r.pid, r.run) for r in want.collect()}


def test_rows_of_written_tables_are_numbered_without_a_copy(spark, tmp_path):
    spark.range(3000).selectExpr("id % 7 as day", "cast(id % 11 as string) as store", "id").write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    keyed = group_sequence_key(rows, [F.col("day"), F.col("store")], [F.col("id")], "key", written=True)
    expected = sorted(((r.day, r.store, r.id) for r in rows.collect()))
    assert [(r.key, r.day, r.store, r.id) for r in keyed.orderBy("key").collect()] == [(i, *r) for i, r in enumerate(expected, 1)]
    assert "ExistingRDD" not in keyed._jdf.queryExecution().executedPlan().toString()


def test_sales_are_counted_by_ranges_of_stores(spark):
    stores = with_store_range(spark.range(1000).selectExpr("concat('F', id) AS store_id")).orderBy("store_id").collect()
    ranges = [r.store_range for r in stores]
    assert ranges == sorted(ranges) and 60 <= len(set(ranges)) <= 65

    columns = "store_key long, territory_key long, product_key long, sale_date date, product_id string, store_id string, company string"
    rows = [(i, 1, i, date(2024, 1, 1 + i % 3) if i % 4 else None, f"P{i % 5}", f"F{i * 7 % 90}", "Own") for i in range(400)]
    fact = spark.createDataFrame(rows, columns)
    for amount in ("quantity", "unit_price", "revenue", "line_amount"):
        fact = fact.withColumn(amount, F.lit(1).cast("decimal(23,9)"))
    ranged = fact.join(with_store_range(fact.select("store_id").distinct()), "store_id")
    keys = [{(r.sale_key, r.store_key) for r in fact_sales(f).collect()} for f in (fact, ranged)]
    assert keys[0] == keys[1] and {k for k, _ in keys[0]} == set(range(1, 401))
