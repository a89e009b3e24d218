"""Every table with expected SQL equals what the SQL states, on clean and odd tables.

Expected SQL named ``<table>_rows`` states a table without its run
timestamp columns, which no SQL can know in advance. The SQL names
territories where tables hold their keys; the keys themselves are checked on
hand-worked rows.
"""

import pytest
from pyspark.sql import functions as F

from sharelens import jobs
from sharelens.plans.sql import available, expected_sql

from sqlcheck import assert_same_rows, duck

RUN_TIME_COLUMNS = ("loaded_at", "valid_from")
JOB_FOR = {"fact_rows_with_source": "incremental_file_load"}
NAMES = available()


def job_result(spark, name, folder):
    if name in JOB_FOR:
        return getattr(jobs, JOB_FOR[name])(spark, folder)
    if not hasattr(jobs, name) and name.endswith("_rows"):
        df = getattr(jobs, name[: -len("_rows")])(spark, folder)
        return df.drop(*[c for c in RUN_TIME_COLUMNS if c in df.columns])
    return getattr(jobs, name)(spark, folder)


def with_territory_names(spark, df, folder):
    """``df`` with each territory key replaced by the name that the territory dimension gives it."""
    if "territory_key" not in df.columns:
        return df
    names = jobs.dim_territory(spark, folder).select("territory_key", F.col("territory").alias("territory_name"))
    return df.join(names, "territory_key", "left").withColumn("territory_key", F.col("territory_name")).select(df.columns)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cube_kept_by_file_equals_the_full_build(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    sql = expected_sql("sales_by_territory_month_category")
    df = with_territory_names(spark, jobs.incremental_gold_update(spark, folder), folder)
    assert_same_rows(df, duck(folder), sql)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    df = with_territory_names(spark, job_result(spark, name, folder), folder)
    assert_same_rows(df, duck(folder), expected_sql(name), name)
