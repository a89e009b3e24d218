"""Sale files taken back out of the stored fact and cube, also when the withdrawal stops halfway."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sharelens.operators.checkpoints import scratch_dir
from sharelens.plans import cube, layers, withdrawals
from sharelens.plans.star import Star

from fixtures import RUN_TS, frames


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def star(spark):
    """The sample sales in three files; 'b' holds the lines of 20 January, 1 February and 3 and 5 March."""
    stores, products, sales = frames(spark)
    day = F.col("sale_date")
    b = day.startswith("2024-01-20") | day.isin("2024-02-01", "2024-03-03", "05/03/2024")
    files = F.when(b, "b").when(day.startswith("2024-02"), "c").otherwise("a")
    return Star(stores, products, sales.withColumn("file_name", files), run_ts=RUN_TS)


def names(spark, *files):
    return spark.createDataFrame([(f,) for f in files], "file_name string")


def stored(spark, star, *files):
    """The two stored results after loading ``files``."""
    fact, sums = scratch_dir(spark, "withdrawn-fact"), scratch_dir(spark, "withdrawn-cube")
    layers.incremental_file_load(star, fact, files=names(spark, *files))
    cube.update_cube(star, sums, names(spark, *files))
    return fact, sums


def contents(spark, fact, sums):
    return rows(layers.committed_rows(spark, fact)), rows(cube.read_cube(spark, sums).select(*cube.KEYS, "lines", *cube.SUMS))


def test_withdrawn_files_leave_no_trace_and_stay_out(spark, star):
    fact, sums = stored(spark, star, "a", "b", "c")
    without = contents(spark, *stored(spark, star, "a", "c"))
    full = contents(spark, fact, sums)
    assert withdrawals.withdraw_sale_files(star, fact, sums, names(spark)).count() == 0
    assert contents(spark, fact, sums) == full != without

    report = withdrawals.withdraw_sale_files(star, fact, sums, names(spark, "b", "b"))
    # January: own 30, chain 50 (withdrawn), other 20. February: own 60 (withdrawn) and 10, other 40.
    # March has one line without a readable revenue, and its other line has no readable date.
    expected = [
        (date(2024, 1, 1), 1, Decimal(50), pytest.approx(100 * 30 / 100), pytest.approx(100 * 30 / 50)),
        (date(2024, 2, 1), 1, Decimal(60), pytest.approx(100 * 70 / 110), pytest.approx(100 * 10 / 50)),
        (date(2024, 3, 1), 1, Decimal(0), None, None),
    ]
    assert sorted(map(tuple, report.collect())) == expected
    assert contents(spark, fact, sums) == without
    layers.incremental_file_load(star, fact)
    cube.update_cube(star, sums)
    assert contents(spark, fact, sums) == without


def test_a_stopped_withdrawal_is_finished_by_repeating_it(spark, star, monkeypatch):
    whole, halved = stored(spark, star, "a", "b", "c"), stored(spark, star, "a", "b", "c")
    report = rows(withdrawals.withdraw_sale_files(star, *whole, names(spark, "b", "c")))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(layers, "withdraw_from_fact", stop)
        withdrawals.withdraw_sale_files(star, *halved, names(spark, "b", "c"))
    for _ in range(2):
        assert rows(withdrawals.withdraw_sale_files(star, *halved, names(spark, "c", "b"))) == report
        assert contents(spark, *halved) == contents(spark, *whole)


def test_files_are_withdrawn_before_they_come_or_refused(spark, star):
    fact, sums = stored(spark, star, "a")
    assert withdrawals.withdraw_sale_files(star, fact, sums, names(spark, "b")).count() == 0
    layers.incremental_file_load(star, fact)
    cube.update_cube(star, sums)
    assert contents(spark, fact, sums) == contents(spark, *stored(spark, star, "a", "c"))
    empty = scratch_dir(spark, "withdrawn-fact")
    with pytest.raises(withdrawals.NotLoaded):
        withdrawals.withdraw_sale_files(star, empty, sums, names(spark, "a"))
