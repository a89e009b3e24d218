"""Declared schemas of the star schema, enforced when the tables are written."""

from pyspark.sql import types as T

_AMOUNT = T.DecimalType(23, 9)
_TOTAL = T.DecimalType(38, 9)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


DIM_TERRITORY = _schema(("territory_key", T.LongType()), ("territory", T.StringType()), ("loaded_at", T.TimestampType()))

DIM_STORE = _schema(
    ("store_key", T.LongType()),
    ("store_id", T.StringType()),
    ("region", T.StringType()),
    ("store_cluster", T.StringType()),
    ("territory_key", T.LongType()),
    ("loaded_at", T.TimestampType()),
)

DIM_PRODUCT = _schema(
    ("product_key", T.LongType()),
    ("product_id", T.StringType()),
    ("category", T.StringType()),
    ("product_name", T.StringType()),
    ("product_revenue", _TOTAL),
    ("valid_from", T.TimestampType()),
    ("valid_to", T.TimestampType()),
    ("is_current", T.BooleanType()),
)

FACT_SALES = _schema(
    ("sale_key", T.LongType()),
    ("store_key", T.LongType()),
    ("territory_key", T.LongType()),
    ("product_key", T.LongType()),
    ("sale_date", T.DateType()),
    ("product_id", T.StringType()),
    ("store_id", T.StringType()),
    ("company", T.StringType()),
    ("quantity", _AMOUNT),
    ("unit_price", _AMOUNT),
    ("revenue", _AMOUNT),
    ("line_amount", _AMOUNT),
    ("loaded_at", T.TimestampType()),
)

SILVER_SCHEMAS = {
    "dim_territory": DIM_TERRITORY,
    "dim_store": DIM_STORE,
    "dim_product": DIM_PRODUCT,
    "fact_sales": FACT_SALES,
}
