"""A small hand-checked retail data set: six store rows, four products, eleven sale lines.

Values are made up for the tests. Expected results were worked out by hand
from the rules, not by running the code.
"""

from datetime import datetime, timezone

STORES = [
    ("F1", "2 - T2", "South", "Mixed"),
    (" F1 ", "2 - T2", "South", "Mixed"),
    ("F2", "10 - T10", "East", "Premium"),
    ("F3", "  ", "South", "Budget"),
    ("F4", None, "South", "Budget"),
    (None, "7 - T7", "South", "Mixed"),
]
STORE_SCHEMA = "store_id string, territory string, region string, store_cluster string"

PRODUCTS = [("P1", "Pain", "Alpha"), ("P2", "Care", "Beta"), ("P3", "Care", "Gamma"), ("P4", "Pain", "Delta")]
PRODUCT_SCHEMA = "product_id string, category string, product_name string"

SALES = [
    ("2024-01-05", "P1", "F1", "Own", "2", "15", "30"),
    ("2024-01-20 10:00:00", " P1 ", "F2", " CHAIN ", "5", "10", "50"),
    ("2024-01-25", "P2", "F1", None, "1", "20", "20"),
    ("2024-02-01", "P2", "F2", "own", "3", "20", "60"),
    ("2024-02-10", "P9", "F1", "Corner", "4", "10", "40"),
    ("2024-03-03", "P3", "F1", "Own", "1", "9", "oops"),
    ("05/03/2024", "P9", "F1", "Chain", None, "10", "20"),
    ("2024-01-07", "P1", "F3", "Own", "1", "100", "100"),
    ("2024-01-08", None, "F1", "Own", "1", "5", "5"),
    ("2024-01-08", None, "F1", "Own", "1", "5", "5"),
    ("2024-02-15", "P9", "F2", "Own", "1", "10", "10"),
]
SALE_SCHEMA = (
    "sale_date string, product_id string, store_id string, company string, "
    "quantity string, unit_price string, revenue string"
)
SOURCE_SCHEMA = SALE_SCHEMA + ", file_name string, line_no bigint, received_at timestamp"

RUN_TS = datetime(2025, 1, 1, tzinfo=timezone.utc)


def with_source(rows):
    """Sale lines with file, line and receipt time; the two identical lines share them."""
    out = []
    for i, r in enumerate(rows):
        line = 10 if i == 9 else i + 2
        out.append((*r, "week1.csv", line, datetime(2024, 4, 1, 12, 0, tzinfo=timezone.utc)))
    return out


def frames(spark, sales=SALES, products=PRODUCTS, stores=STORES):
    return (
        spark.createDataFrame(stores, STORE_SCHEMA),
        spark.createDataFrame(products, PRODUCT_SCHEMA),
        spark.createDataFrame(with_source(sales), SOURCE_SCHEMA),
    )
