"""Raw CSV files read as text with missing-value tokens as null."""

from sharelens.sources.csv_files import read_csv_table

# Made-up store and sale files in the shape of the raw deliveries.
STORES = 'Store ID,Territory,Region,Cluster\nF1,2 - T2,South,Mixed\n" F1 ",2 - T2,South,Mixed\nF3,"  ",South,Budget\nF4,,South,Budget\n'
SALES = 'Sale Date,Product-ID,Revenue\n2024-01-05,001,30\n2024-01-06,NA,#N/A\n2024-01-07,"P ""x""",n/a\n'


def test_text_columns_and_missing_tokens(spark, tmp_path):
    (tmp_path / "stores.csv").write_text(STORES)
    (tmp_path / "sales.csv").write_text(SALES)
    stores = read_csv_table(spark, str(tmp_path / "stores.csv"))
    assert stores.columns == ["store_id", "territory", "region", "cluster"]
    assert [tuple(r) for r in stores.collect()] == [
        ("F1", "2 - T2", "South", "Mixed"),
        (" F1 ", "2 - T2", "South", "Mixed"),
        ("F3", "  ", "South", "Budget"),
        ("F4", None, "South", "Budget"),
    ]
    sales = read_csv_table(spark, str(tmp_path / "sales.csv"))
    assert dict(sales.dtypes) == {"sale_date": "string", "product_id": "string", "revenue": "string"}
    assert [tuple(r) for r in sales.collect()] == [
        ("2024-01-05", "001", "30"),
        ("2024-01-06", None, None),
        ("2024-01-07", 'P "x"', None),
    ]
