"""The stored sales cube after runs that stop halfway, repeat, or bring nothing new."""

from pyspark.sql import functions as F

from sharelens.operators.checkpoints import scratch_dir
from sharelens.plans import cube
from sharelens.plans.analytics import sales_by_territory_month_category
from sharelens.plans.star import Star

from fixtures import RUN_TS, frames


def rows(df):
    return sorted(map(repr, df.select(*cube.KEYS, "lines", *cube.SUMS).collect()))


def test_updates_equal_one_build_however_they_stop(spark):
    stores, products, sales = frames(spark)
    sales = sales.withColumn("file_name", F.concat(F.lit("week"), F.col("line_no") % 3))
    star, root = Star(stores, products, sales, run_ts=RUN_TS), scratch_dir(spark, "cube-test")
    assert cube.read_cube(spark, root).count() == 0

    def built(*files):
        some = Star(stores, products, sales, run_ts=RUN_TS)
        some.use("lines", star.lines.where(F.col("file_name").isin(*files)))
        return rows(sales_by_territory_month_category(some.market, star.territories))

    def files(*names):
        return spark.createDataFrame([(n,) for n in names], "file_name string")

    assert rows(cube.update_cube(star, root, files("week0"))) == built("week0")
    # A run that stopped before recording its files leaves a version that nobody reads.
    cube.read_cube(spark, root).limit(1).write.parquet(f"{root}/cube/run_id=r9")
    assert rows(cube.update_cube(star, root, files("week0", "week1"))) == built("week0", "week1")
    assert rows(cube.update_cube(star, root)) == built("week0", "week1", "week2")
    applied = cube.applied_files(spark, root).collect()
    assert rows(cube.update_cube(star, root)) == built("week0", "week1", "week2")
    assert sorted(applied) == sorted(cube.applied_files(spark, root).collect()) and len(applied) == 3
