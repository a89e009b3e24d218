"""Filter choices, drivers of the share and a new store master, against laws and the plain tables."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sharelens import jobs
from sharelens.plans import analytics, audits, dashboard, gold
from sharelens.plans.star import Star

from fixtures import RUN_TS, STORE_SCHEMA, STORES, frames


@pytest.fixture(scope="module")
def real(spark, data_dir):
    return jobs.star(spark, f"{data_dir}/sf0.001")


def test_drivers_add_up_to_the_change_of_share(real):
    found = audits.share_change_drivers(real.market).groupBy("month").agg(F.sum(F.col("within_pp") + F.col("mix_pp")).alias("change"))
    changes = {r.month: r.share_change_pp for r in analytics.monthly_share_mom(gold.monthly_share(real.market)).collect()}
    known = {month: change for month, change in changes.items() if change is not None}
    assert {r.month: r.change for r in found.collect()} == pytest.approx(known, abs=1e-9) and known


def test_drivers_of_a_hand_worked_month(spark):
    # North goes from 10 of 20 to 30 of 30; South sells in January only, 0 of 20.
    stores = [("F1", "North", "R", "C"), ("F2", "South", "R", "C")]
    sales = [
        ("2024-01-01", "P1", "F1", "Own", "1", "1", "10"), ("2024-01-01", "P1", "F1", "Chain", "1", "1", "10"),
        ("2024-01-01", "P1", "F2", "Chain", "1", "1", "20"), ("2024-02-01", "P1", "F1", "Own", "1", "1", "30"),
    ]
    star = Star(*frames(spark, sales=sales, stores=stores), run_ts=RUN_TS)
    north, south = audits.share_change_drivers(star.market).orderBy("territory_key").collect()
    assert tuple(north)[2:] == (1.0, 0.5, 100.0, 50.0, 37.5, pytest.approx(75 - 37.5 - 0.5 * 62.5))
    assert tuple(south)[2:] == (0.0, 0.5, None, 0.0, 0.0, pytest.approx(0.5 * 62.5))


def test_each_choice_of_filters_equals_its_own_table(real):
    rows = {(tuple(r)[:3], r.territory_key, r.month, r.category): r for r in dashboard.dashboard_kpis(real.market).collect()}
    everything = rows[(False, False, False), None, None, None]
    market = analytics.price_gap(real.market).where("product_id IS NULL").first()
    first = analytics.territory_growth_potential(real.market, real.territories).where("rank = 1").first()
    assert everything.price_gap_pct == pytest.approx(market.gap_pct) and everything.top_territory_key == first.territory_key

    def shares(chosen):
        return {key[1:]: (r.market_revenue, r.focal_share_pct) for key, r in rows.items() if key[0] == chosen}

    by_territory = analytics.territory_share(real.fact, real.territories).collect()
    assert shares((True, False, False)) == {(r.territory_key, None, None): (r.market_revenue, r.focal_share_pct) for r in by_territory}
    by_category = analytics.category_share(real.market).collect()
    assert shares((False, False, True)) == {(None, None, r.category): (r.market_revenue, r.focal_share_pct) for r in by_category}
    months = {r.month: r.focal_share_pct for r in gold.monthly_share(real.market).collect()}
    assert {month: share for (_, month, _), (_, share) in shares((False, True, False)).items()} == months


def test_new_store_master_moves_stores_between_territories(spark):
    star = Star(*frames(spark), run_ts=RUN_TS)
    same = dashboard.preview_store_master(star, star.raw_stores).collect()
    assert {r.territory for r in same} == {"2 - T2", "10 - T10", "7 - T7"}
    assert all((r.stores_before, r.revenue_before, r.share_before_pct) == (r.stores_after, r.revenue_after, r.share_after_pct) for r in same)
    assert all(r.stores_gained == r.stores_lost == 0 for r in same)

    # F1 moves to a new territory and F3 gets one.
    new = [("F1", "9 - T9", "South", "Mixed"), ("F3", "10 - T10", "South", "Budget"), *STORES[2:3]]
    rows = {r.territory: tuple(r)[1:] for r in dashboard.preview_store_master(star, spark.createDataFrame(new, STORE_SCHEMA)).collect()}
    assert rows["2 - T2"] == (1, 0, 0, 1, Decimal(110), Decimal(0), pytest.approx(100 * 30 / 110), None)
    assert rows["9 - T9"] == (0, 1, 1, 0, Decimal(0), Decimal(110), None, pytest.approx(100 * 30 / 110))
    assert rows["10 - T10"] == (1, 2, 1, 0, Decimal(120), Decimal(220), pytest.approx(100 * 70 / 120), pytest.approx(100 * 170 / 220))
    assert rows["7 - T7"] == (0, 0, 0, 0, Decimal(0), Decimal(0), None, None)
