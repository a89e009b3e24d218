"""Star schema, dashboard tables and raw profile of the hand-checked data set."""

from decimal import Decimal

import pytest
from sharelens.plans import gold
from sharelens.plans.star import Star, fact_sales
from sharelens.plans.quality import coercion_audit

from fixtures import PRODUCTS, RUN_TS, frames


@pytest.fixture(scope="module")
def star(spark):
    return Star(*frames(spark), run_ts=RUN_TS)


def approx(x, places=7):
    return None if x is None else round(x, places)


def test_territories_sort_as_text(star):
    rows = star.territories.orderBy("territory_key").collect()
    assert [(r.territory_key, r.territory) for r in rows] == [(1, "10 - T10"), (2, "2 - T2"), (3, "7 - T7")]
    assert {r.loaded_at for r in rows} == {RUN_TS.replace(tzinfo=None)}


def test_stores_merge_padded_ids_and_drop_unusable_territories(star):
    rows = star.stores.orderBy("store_key").collect()
    assert [(r.store_key, r.store_id, r.territory_key) for r in rows] == [(1, "F2", 1), (2, "F1", 2)]


def test_products_carry_staged_revenue(star):
    rows = star.products.orderBy("product_key").collect()
    assert [(r.product_key, r.product_id, r.product_revenue) for r in rows] == [
        (1, "P1", Decimal("180")),
        (2, "P2", Decimal("80")),
        (3, "P3", Decimal("0")),
        (4, "P4", Decimal("0")),
    ]
    assert all(r.is_current and r.valid_to is None for r in rows)


def test_fact_keys_and_amounts(star):
    rows = star.fact_sales.orderBy("sale_key").collect()
    got = [
        (r.sale_key, r.sale_date and r.sale_date.isoformat(), r.store_id, r.product_id, r.product_key, r.revenue, r.line_amount)
        for r in rows
    ]
    assert got == [
        (1, None, "F1", "P9", None, Decimal("20"), Decimal("0")),
        (2, "2024-01-05", "F1", "P1", 1, Decimal("30"), Decimal("30")),
        (3, "2024-01-20", "F2", "P1", 1, Decimal("50"), Decimal("50")),
        (4, "2024-01-25", "F1", "P2", 2, Decimal("20"), Decimal("20")),
        (5, "2024-02-01", "F2", "P2", 2, Decimal("60"), Decimal("60")),
        (6, "2024-02-10", "F1", "P9", None, Decimal("40"), Decimal("40")),
        (7, "2024-02-15", "F2", "P9", None, Decimal("10"), Decimal("10")),
        (8, "2024-03-03", "F1", "P3", 3, Decimal("0"), Decimal("9")),
    ]


def test_detail_shares(star):
    keyed = fact_sales(star.fact, star.loaded_at, extra=("segment",))
    detail = gold.sales_share_detail(keyed, star.territories, star.products, star.fact)
    shares = {r.sale_key: approx(r.focal_share_pct) for r in detail.collect()}
    assert shares == {1: 14.2857143, 2: 37.5, 3: 37.5, 4: 75.0, 5: 75.0, 6: 14.2857143, 7: 14.2857143, 8: 0.0}
    for r in detail.collect():
        assert r.focal_revenue + r.chain_revenue + r.other_revenue == r.market_revenue


def test_market_split(star):
    rows = {r.segment: (r.revenue, approx(r.share_pct)) for r in gold.market_split(star.fact).collect()}
    assert rows == {
        "focal": (Decimal("100"), 43.4782609),
        "other": (Decimal("60"), 26.0869565),
        "chain": (Decimal("70"), 30.4347826),
    }


def test_top_products_and_leader(star):
    top = gold.top_products_by_share(star.fact).collect()
    got = [(r.product_id, r.product_name, r.focal_revenue, r.other_revenue, r.chain_revenue, approx(r.focal_share_pct)) for r in top]
    assert got == [
        ("P2", "Beta", Decimal("60"), Decimal("20"), Decimal("0"), 75.0),
        ("P1", "Alpha", Decimal("30"), Decimal("0"), Decimal("50"), 37.5),
        ("P9", None, Decimal("10"), Decimal("40"), Decimal("20"), 14.2857143),
        ("P3", "Gamma", Decimal("0"), Decimal("0"), Decimal("0"), 0.0),
    ]
    assert gold.leading_product(star.fact).collect() == top[:1]


def test_summary_uses_lower_median(star):
    (r,) = gold.market_summary(star.fact).collect()
    assert r.sale_count == 8
    assert r.market_revenue == Decimal("230")
    assert approx(r.mean_share_pct) == 33.4821429
    assert approx(r.median_share_pct) == 14.2857143
    assert (r.max_share_pct, r.min_share_pct) == (75.0, 0.0)
    assert (r.focal_revenue, r.competitor_revenue) == (Decimal("100"), Decimal("130"))


def test_monthly_series(star):
    rows = gold.monthly_share(star.fact).orderBy("month").collect()
    got = [(r.month.month, r.focal_revenue, r.chain_revenue, approx(r.focal_share_pct), approx(r.chain_share_pct)) for r in rows]
    assert got == [
        (1, Decimal("30"), Decimal("50"), 30.0, 50.0),
        (2, Decimal("70"), Decimal("0"), 63.6363636, 0.0),
        (3, Decimal("0"), Decimal("0"), None, None),
    ]


def test_repeated_catalogue_id_fans_out(spark):
    star = Star(*frames(spark, products=PRODUCTS + [("P2", "Care", "Beta bis")]), run_ts=RUN_TS)
    assert star.fact.count() == 10
    (total,) = star.fact.agg({"revenue": "sum"}).first()
    assert total == Decimal("310")


def test_no_sales(spark):
    star = Star(*frames(spark, sales=[]), run_ts=RUN_TS)
    split = gold.market_split(star.fact).collect()
    assert sorted(r.segment for r in split) == ["chain", "focal", "other"]
    assert all(r.revenue is None and r.share_pct is None for r in split)
    for table in (gold.top_products_by_share(star.fact), gold.market_summary(star.fact), gold.monthly_share(star.fact)):
        assert table.count() == 0
    assert star.fact_sales.count() == 0


def test_refund_gives_share_above_100(spark):
    sales = [("2024-01-05", "P1", "F1", "Own", "1", "30", "30"), ("2024-01-06", "P1", "F1", "Chain", "1", "-10", "-10")]
    star = Star(*frames(spark, sales=sales), run_ts=RUN_TS)
    (r,) = gold.leading_product(star.fact).collect()
    assert approx(r.focal_share_pct) == 150.0
