"""Physical plans: no Python in the hot path, one scan where one suffices, no global window over fact rows."""

import re

from sharelens import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for name in ("monthly_share", "typed_sale_lines", "ingest_landed_csv", "profile_raw_tables", "product_scd2_merge"):
        text = plan(getattr(jobs, name)(spark, folder))
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_market_split_reads_sales_once(spark, data_dir):
    text = plan(jobs.market_split(spark, f"{data_dir}/sf0.001"))
    assert text.count("sale_records.parquet") == 1


def test_scan_prunes_columns(spark, data_dir):
    df = jobs.monthly_share(spark, f"{data_dir}/sf0.001")
    df.collect()
    text = plan(df)
    assert "ReadSchema: struct<sale_date:string,product_id:string,store_id:string,company:string,revenue:string>" in text or (
        "quantity" not in text.split("sale_records.parquet")[1].split("\n")[0]
    )


def test_fact_key_has_no_single_partition_window_over_rows(spark, data_dir):
    keyed = jobs.fact_sales(spark, f"{data_dir}/sf0.01")
    keyed.collect()
    text = plan(keyed)
    windows = [line for line in text.splitlines() if "Window [" in line]
    # Rows are numbered within a day and store; only the running sum over the days' row counts spans everything.
    whole = [line for line in windows if re.search(r"windowspecdefinition\(\S+ (ASC|DESC)", line)]
    assert len(windows) > len(whole) and all("sum(" in line and "__major" in line and "row_number" not in line for line in whole)


def test_month_changes_read_sales_once(spark, data_dir):
    for name in ("monthly_share_mom", "product_share_trend"):
        text = plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
        assert text.count("sale_records.parquet") == 1, name
