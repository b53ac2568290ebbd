"""Late commits that incremental loads pass by, and forecasts; all rows are made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from kiln.jobs import product_jobs
from kiln.operators.forecast import demand
from kiln.sources.missed import land_missed, passed_by, with_latest

COLUMNS = ["id", "name", "updated_at"]


def seen_rows(spark):
    day = lambda n: n and dt.datetime(2025, 1, n)
    rows = [
        ("a", 0, 1, "first", day(5)), ("a", 1, 2, "no time", None),  # the first load takes all
        ("b", 0, 1, "late", day(4)), ("b", 1, 1, "first", day(5)), ("b", 2, 3, "new", day(7)), ("b", 3, None, "no id", day(5)),
        ("c", 0, 1, "late", day(4)), ("c", 1, 2, "again no time", None), ("c", 2, 3, "behind b", day(6)), ("c", 3, 3, "newer", day(8)),
    ]
    return spark.createDataFrame(rows, "load string, at int, id long, name string, updated_at timestamp_ntz")


def test_rows_behind_the_mark_are_found_once(spark):
    seen = seen_rows(spark)
    missed = passed_by(seen, COLUMNS, "load", ("load", "at"))
    found = {(r.load, r.at): r.is_latest for r in with_latest(missed, seen, "id").collect()}
    assert found == {("b", 0): False, ("b", 3): None, ("c", 1): True, ("c", 2): False}
    no_marks = seen.withColumn("updated_at", F.lit(None).cast("timestamp_ntz"))
    assert passed_by(no_marks, COLUMNS, "load", ("load", "at")).isEmpty()


def test_a_second_run_lands_nothing(spark, scratch_dir):
    missed = passed_by(seen_rows(spark), COLUMNS, "load", ("load", "at"))
    part = missed.where("name = 'late'")
    assert land_missed(part, COLUMNS, scratch_dir, "t", "1").count() == 1
    assert land_missed(missed, COLUMNS, scratch_dir, "t", "2").count() == 3
    assert land_missed(missed, COLUMNS, scratch_dir, "t", "2").count() == 3  # restarted: replaces its own batch
    assert land_missed(missed, COLUMNS, scratch_dir, "t", "3").count() == 0
    assert spark.read.parquet(f"{scratch_dir}/t").count() == 4


def test_forecast_of_worked_out_sales(spark):
    start = dt.date(2025, 6, 3)
    at = lambda days: dt.datetime(2025, 6, 3) + dt.timedelta(days=days)
    sales = [(1, at(-1), 6), (1, at(-28), 4), (1, at(-29), 8), (1, at(0), 5), (1, at(27.9), 1), (1, at(28), 99), (2, at(-28 * 12), 12), (2, at(-28 * 12 - 1), 50), (3, at(3), 7), (4, at(-1), None), (5, at(-1), 3), (1, None, 1)]
    sales = spark.createDataFrame(sales, "product_id long, sold_at timestamp_ntz, quantity long")
    products = spark.createDataFrame([(n,) for n in (1, 2, 3, 4, 6)], "product_id long")
    found = {r.product_id: (round(r.forecast_units, 3), r.actual_units, r.previous_units) for r in demand(sales, products, start).collect()}
    # means: 9, 1 and 0, so the median product sells 1
    assert found == {1: (round(19 / 3, 3), 6, 10), 2: (1.0, 0, 0), 3: (round(1 / 13, 3), 7, 0), 4: (0.5, 0, 0), 6: (round(1 / 13, 3), 0, 0)}


def test_forecast_is_better_than_the_last_period(spark, data_dir):
    rows = product_jobs.demand_forecast(spark, os.path.join(data_dir, "sf0.01")).collect()
    error = lambda column: sum(abs(r[column] - r.actual_units) for r in rows)
    assert len(rows) > 100 and min(r.forecast_units for r in rows) >= 0
    assert error("forecast_units") < 0.85 * error("previous_units")
