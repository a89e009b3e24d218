"""Analysis and audit tables on the hand-checked data set, with every expected row worked out by hand."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from sharelens import jobs

from fixtures import PRODUCT_SCHEMA, PRODUCTS, SALES, SOURCE_SCHEMA, STORE_SCHEMA, STORES, with_source

# A store that sells nothing, a second and contrary row of F2, and an unsold
# product that is listed twice. None of them changes a sale.
MORE_STORES = [("F5", "7 - T7", "North", "Budget"), (" F2", "7 - T7", "West", None)]
MORE_PRODUCTS = [("P5", "Pain", "Epsilon"), (" P5 ", "Care", "Epsilon")]

JAN, FEB, MAR = (date(2024, m, 1) for m in (1, 2, 3))
RECEIVED = datetime(2024, 4, 1, 12, 0, tzinfo=timezone.utc)
EAST, SOUTH = "10 - T10", "2 - T2"

WORKED = {
    "price_gap": [
        ("P1", 15.0, 10.0, 50.0, 1, 1),
        ("P2", 20.0, 20.0, 0.0, 1, 1),
        ("P3", 9.0, None, None, 1, 0),
        ("P9", 10.0, 10.0, 0.0, 1, 1),
        (None, 15.571429, 11.0, 41.558442, 4, 3),
    ],
    "price_gap_monthly": [(JAN, 15.0, 11.666667, 28.571429), (FEB, 17.5, 10.0, 75.0), (MAR, 9.0, None, None)],
    "territory_share": [(1, EAST, 70, 50, 0, 120, 58.333333, 1, 3), (2, SOUTH, 30, 20, 60, 110, 27.272727, 1, 5)],
    "territory_growth_potential": [(1, 2, SOUTH, 30, 80, 110, 27.272727), (2, 1, EAST, 70, 50, 120, 58.333333)],
    "sales_by_territory_month_category": [
        (JAN, 1, EAST, "Pain", 1, 5, 50, 0, 50, 0),
        (JAN, 2, SOUTH, "Care", 1, 1, 20, 0, 0, 20),
        (JAN, 2, SOUTH, "Pain", 1, 2, 30, 30, 0, 0),
        (FEB, 1, EAST, "Care", 1, 3, 60, 60, 0, 0),
        (FEB, 1, EAST, None, 1, 1, 10, 10, 0, 0),
        (FEB, 2, SOUTH, None, 1, 4, 40, 0, 0, 40),
        (MAR, 2, SOUTH, "Care", 1, 1, 0, 0, 0, 0),
    ],
    "daily_market_revenue": [
        (date(2024, 1, 5), 30, 0, 0, 30, 1),
        (date(2024, 1, 20), 0, 50, 0, 50, 1),
        (date(2024, 1, 25), 0, 0, 20, 20, 1),
        (date(2024, 2, 1), 60, 0, 0, 60, 1),
        (date(2024, 2, 10), 0, 0, 40, 40, 1),
        (date(2024, 2, 15), 10, 0, 0, 10, 1),
        (date(2024, 3, 3), 0, 0, 0, 0, 1),
    ],
    "rolling_3m_share": [
        (1, JAN, 0, 50, 0.0),
        (1, FEB, 70, 120, 58.333333),
        (2, JAN, 30, 50, 60.0),
        (2, FEB, 30, 90, 33.333333),
        (2, MAR, 30, 90, 33.333333),
    ],
    "share_by_region_cluster": [("East", "Premium", 70, 50, 0, 120, 58.333333), ("South", "Mixed", 30, 20, 60, 110, 27.272727)],
    "category_share": [("Care", 3, 60, 0, 20, 80, 75.0), ("Pain", 2, 30, 50, 0, 80, 37.5), (None, 3, 10, 20, 40, 70, 14.285714)],
    "territory_category_share": [
        (1, EAST, "Care", 1, 60, 0, 0, 60, 100.0),
        (1, EAST, "Pain", 1, 0, 50, 0, 50, 0.0),
        (1, EAST, None, 1, 10, 0, 0, 10, 100.0),
        (2, SOUTH, "Care", 2, 0, 0, 20, 20, 0.0),
        (2, SOUTH, "Pain", 1, 30, 0, 0, 30, 100.0),
        (2, SOUTH, None, 2, 0, 20, 40, 60, 0.0),
    ],
    "store_share_trend": [
        (1, "F2", JAN, 0, 50, 0.0, None, None),
        (1, "F2", FEB, 70, 70, 100.0, 0.0, 100.0),
        (2, "F1", JAN, 30, 50, 60.0, None, None),
        (2, "F1", FEB, 0, 40, 0.0, 60.0, -60.0),
        (2, "F1", MAR, 0, 0, None, 0.0, None),
    ],
    "dedupe_stores": [
        ("F1", SOUTH, "South", "Mixed", 2, 1),
        ("F2", EAST, "East", "Premium", 2, 2),
        ("F3", None, "South", "Budget", 1, 0),
        ("F4", None, "South", "Budget", 1, 0),
        ("F5", "7 - T7", "North", "Budget", 1, 1),
    ],
    "company_segments": [
        (" CHAIN ", "chain", 1, 50),
        ("Chain", "chain", 1, 20),
        ("Corner", "other", 1, 40),
        ("Own", "focal", 6, 150),
        ("own", "focal", 1, 60),
        (None, "other", 1, 20),
    ],
    "unknown_products_report": [("P9", 3, 70, date(2024, 2, 10), date(2024, 2, 15))],
    "inactive_stores": [(3, "F5", 3, "North", "Budget")],
    "store_territory_conflicts": [("F2", 2, [EAST, "7 - T7"], ["East", "West"], ["Premium"])],
    "product_id_conflicts": [("P5", 2, 2, ["Care", "Pain"])],
    "file_delivery_summary": [("week1.csv", 11, 1, 3, date(2024, 1, 5), date(2024, 3, 3), RECEIVED, RECEIVED)],
    "late_arrivals_report": [(JAN, 6, 0, 0, 6, 210, 87), (FEB, 3, 0, 0, 3, 110, 60), (MAR, 1, 0, 1, 0, 0, 29)],
    "revenue_anomaly_flags": [],
}


def save(spark, folder, sales):
    spark.createDataFrame(STORES + MORE_STORES, STORE_SCHEMA).write.parquet(f"{folder}/branches.parquet")
    spark.createDataFrame(PRODUCTS + MORE_PRODUCTS, PRODUCT_SCHEMA).write.parquet(f"{folder}/products.parquet")
    spark.createDataFrame(sales, SOURCE_SCHEMA).write.parquet(f"{folder}/sale_records.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return save(spark, tmp_path_factory.mktemp("worked"), with_source(SALES))


def plain(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (float, Decimal)):
        return round(float(value), 6)
    return value


def in_order(rows):
    return sorted(([plain(v) for v in row] for row in rows), key=repr)


@pytest.mark.parametrize("name", WORKED)
def test_table_equals_the_rows_worked_out(spark, folder, name):
    assert in_order(getattr(jobs, name)(spark, folder).collect()) == in_order(WORKED[name])


def test_report_panels_hold_the_numbers_worked_out(spark, folder):
    rows = {(r.panel, r.label): r.value for r in jobs.sales_report_data(spark, folder).collect() if r.panel != "histogram" or r.value}
    company = {"Own": 150, "own": 60, " CHAIN ": 50, "Corner": 40, "Chain": 20, None: 20}
    products = {"P1": 130, "P2": 80, "P9": 70, " P1 ": 50, None: 10}
    bins = {"0": 2, "4": 2, "1": 1, "7": 1, "11": 1, "14": 1, "17": 1, "29": 1}
    nulls = dict.fromkeys(SOURCE_SCHEMA.replace(" string", "").replace(" bigint", "").replace(" timestamp", "").split(", "), 0)
    nulls |= {"product_id": 18.18, "company": 9.09, "quantity": 9.09}
    panels = {"company": company, "top_products": products, "histogram": bins, "nulls": nulls}
    assert rows == {(panel, label): value for panel, values in panels.items() for label, value in values.items()}


def test_first_receipt_of_a_repeated_sale_stays_and_wrong_revenue_is_flagged(spark, tmp_path):
    # Quantity, price and revenue; the second and fourth are off by more than a cent and one percent.
    amounts = [("2", "10", "20.2"), ("2", "10", "20.21"), ("1", "0.5", "0.51"), ("1", "0.5", "0.52"), ("x", "10", "99")]
    early = RECEIVED.replace(day=1, month=3)
    lines = [("2024-01-05", "P1", "F1", "Own", *a, "b.csv", i, RECEIVED) for i, a in enumerate(amounts)]
    again = [(*lines[0][:7], "c.csv", 9, early), (*lines[0][:7], "a.csv", 8, early), (*lines[0][:7], "a.csv", 7, early)]
    folder = save(spark, tmp_path, lines + again)
    kept = {(r.file_name, r.line_no, r.copies) for r in jobs.dedupe_sale_lines(spark, folder).collect()}
    assert kept == {("a.csv", 7, 4), ("b.csv", 1, 1), ("b.csv", 2, 1), ("b.csv", 3, 1), ("b.csv", 4, 1)}
    flagged = {(r.line_no, r.difference) for r in jobs.revenue_anomaly_flags(spark, folder).collect()}
    assert flagged == {(1, Decimal("0.21")), (3, Decimal("0.02"))}
