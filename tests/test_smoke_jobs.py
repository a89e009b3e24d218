"""Every job runs to its end on the smallest tables; other tests check what it returns."""

import inspect

import pytest

from sharelens import jobs

JOBS = [
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "star"
]


@pytest.mark.parametrize("name", JOBS)
def test_job_runs(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    df.collect()
    assert len(set(df.columns)) == len(df.columns) > 0
