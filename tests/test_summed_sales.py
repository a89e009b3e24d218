"""Dashboard tables from stored sums equal those from the fact rows."""

from sharelens.plans import gold


def test_tables_from_sums_equal_those_from_fact_rows(spark):
    rows = [
        ("a", "A", "focal", "2024-01-03", "10.5"), ("a", "A", "focal", "2024-01-30", "1"), ("a", "A2", "chain", "2024-02-01", "4"),
        ("b", None, "other", None, "7"), ("b", None, "focal", "2024-02-02", "0"), ("", None, "chain", "2024-02-02", "-3"), ("a", "A", "focal", "2024-01-03", "10.5"),
    ]
    fact = spark.createDataFrame(rows, "product_id string, product_name string, segment string, sale_date string, revenue string").selectExpr(
        "product_id", "product_name", "segment", "date(sale_date) AS sale_date", "CAST(revenue AS decimal(23,9)) AS revenue"
    )
    sums = gold.summed_sales(fact)
    assert sums.count() == 5 and sums.agg({"lines": "sum"}).first()[0] == len(rows)
    for table in (gold.market_split, gold.leading_product, gold.top_products_by_share, gold.market_summary, gold.monthly_share, gold.product_share):
        assert table(sums).dtypes == table(fact).dtypes
        assert sorted(map(str, table(sums).collect())) == sorted(map(str, table(fact).collect())), table.__name__
    products = gold.summed_products(sums)
    for table in (gold.market_split, gold.leading_product, gold.top_products_by_share, gold.market_summary, gold.product_share):
        assert table(products).dtypes == table(fact).dtypes
        assert sorted(map(str, table(products).collect())) == sorted(map(str, table(fact).collect())), table.__name__
