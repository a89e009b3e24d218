"""Approximate reach, quantiles and heavy hitters against exact answers on the given tables."""

import math

import pytest
from pyspark.sql import functions as F

from sharelens import jobs
from sharelens.plans import analytics


@pytest.fixture(scope="module")
def fact(spark, data_dir):
    return jobs.star(spark, f"{data_dir}/sf0.01").fact


def test_distinct_store_estimates_within_five_percent(fact):
    est = analytics.approx_distinct_stores_per_product(fact)
    exact = fact.groupBy("product_id").agg(F.count_distinct("store_key").alias("exact"), F.count(F.lit(1)).alias("n"))
    rows = est.join(exact, "product_id").collect()
    assert len(rows) == exact.count()
    for r in rows:
        assert abs(r.stores_estimate - r.exact) <= 0.05 * r.exact
        assert r.lines == r.n


def test_quantiles_within_one_percent_of_rank(fact):
    got = {r.category: r for r in analytics.approx_revenue_quantiles(fact).collect()}
    by_cat = fact.select("category", "revenue").collect()
    groups = {}
    for r in by_cat:
        groups.setdefault(r.category, []).append(r.revenue)
    assert set(got) == set(groups)
    for cat, values in groups.items():
        values.sort()
        n = len(values)
        assert got[cat].lines == n
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = max(1, math.ceil(q * n))
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[cat][name]]
            assert ranks, f"{cat} {name} is not a value of the group"
            assert min(abs(rk - target) for rk in ranks) <= slack


def test_heavy_hitters(fact):
    n = fact.count()
    got = {r.product_id: r.lines_estimate for r in analytics.approx_top_products(fact).collect()}
    exact = {r.product_id: r["count"] for r in fact.groupBy("product_id").count().collect()}
    for pid, count in exact.items():
        if count >= 0.01 * n:
            assert pid in got
        if count < 0.005 * n:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.005 * n
