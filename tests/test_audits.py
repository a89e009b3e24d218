"""Restatements, double counting, assortment gaps and measure profiles on hand-worked sale lines."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from sharelens.plans import audits
from sharelens.plans.star import Star

from fixtures import PRODUCT_SCHEMA, RUN_TS, SOURCE_SCHEMA, STORE_SCHEMA

STORES = [("F1", "North", "R", "C"), ("F2", "South", "R", "C")]
PRODUCTS = [("P1", "Pain", "One"), ("P2", "Care", "Two"), ("P2", "Care", "Two again")]
JANUARY, FEBRUARY, APRIL = datetime(2024, 1, 31, 23, 59), datetime(2024, 2, 1), datetime(2024, 4, 9)


def line(day, product, store, company, revenue, received, number):
    return (day, product, store, company, "1", revenue, revenue, "f.csv", number, received)


SALES = [
    line("2024-01-05", "P1", "F1", "Own", "30", JANUARY, 2),
    line("2024-01-06", "P1", "F1", "Chain", "10", JANUARY, 3),
    line("2024-01-07", "P1", "F2", "Chain", "20", FEBRUARY, 4),
    line("2024-01-07", "P1", "F2", "Chain", "20", APRIL, 5),  # the same sale again
    line("2024-01-08", "P2", "F2", "Own", "5", APRIL, 6),  # on two catalogue rows
    line("2024-02-08", "p2", "F2", "Shop", "7", APRIL, 7),
    line("2024-02-08", "P2", "F1", "Shop", "7", APRIL, 8),
    line("2024-02-09", " ", "F1", "Shop", "1", APRIL, 9),
    line("2024-02-09", "P1", "F9", "Shop", "1", APRIL, 10),
    line("someday", "P2", "F1", "Chain", "2", APRIL, 11),
]


@pytest.fixture(scope="module")
def star(spark):
    tables = ((STORES, STORE_SCHEMA), (PRODUCTS, PRODUCT_SCHEMA), (SALES, SOURCE_SCHEMA))
    return Star(*(spark.createDataFrame(rows, schema) for rows, schema in tables), run_ts=RUN_TS)


def test_shares_are_restated_as_lines_arrive(star):
    rows = [tuple(r) for r in audits.share_restatements(star.market).orderBy("month", "as_of").collect()]
    first, second, third, other = rows
    assert first == (date(2024, 1, 1), date(2024, 1, 1), 2, Decimal(30), Decimal(40), 75.0, None)
    assert second == (date(2024, 1, 1), date(2024, 2, 1), 1, Decimal(30), Decimal(60), 50.0, -25.0)
    # The repeated line and both rows of the product with two catalogue rows arrive in April.
    assert third[:5] == (date(2024, 1, 1), date(2024, 4, 1), 3, Decimal(40), Decimal(90))
    assert third[5] == pytest.approx(100 * 40 / 90) and third[6] == pytest.approx(100 * 40 / 90 - 50)
    assert other == (date(2024, 2, 1), date(2024, 4, 1), 4, Decimal(0), Decimal(22), 0.0, None)


def test_reported_revenue_splits_by_cause(star):
    january, february = audits.double_count_audit(star).orderBy("month").collect()
    assert tuple(january)[:5] == (date(2024, 1, 1), Decimal(90), Decimal(65), Decimal(20), Decimal(5))
    assert january.reported_share_pct == pytest.approx(100 * 40 / 90)
    assert january.single_share_pct == pytest.approx(100 * 35 / 65)
    assert tuple(february)[:5] == (date(2024, 2, 1), Decimal(22), Decimal(15), Decimal(0), Decimal(7))


def test_gaps_are_products_that_only_competitors_sell(star):
    rows = audits.assortment_gaps(star.market, star.territories).collect()
    assert {(r.territory, r.product_id): tuple(r)[3:] for r in rows} == {
        ("South", "P1"): (2, Decimal(40), 1),
        ("South", "p2"): (1, Decimal(7), 0),
        ("North", "P2"): (4, Decimal(18), 1),  # undated lines count too
    }
    assert {r.territory_key for r in rows} == {1, 2}
