"""Physical plans: no Python in the hot path, no whole-key sorts, filters and pruning at the scan."""

import os

from kiln.jobs import check_jobs, mart_jobs
from kiln.jobs.common import DEFAULT_AS_OF, landed_tables
from kiln.plans import views


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_checks_and_marts_stay_in_the_jvm(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for df in (
        check_jobs.silver_checks(spark, folder),
        check_jobs.bronze_checks(spark, folder),
        mart_jobs.category_daily_revenue(spark, folder),
    ):
        plan = plan_of(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_dedup_aggregates_instead_of_sorting_a_window(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = plan_of(check_jobs.bronze_checks(spark, folder))
    assert "Window" not in plan
    kept = views.bronze_view(landed_tables(spark, folder, ["orders"]), "orders")
    plan = plan_of(kept)
    assert "Window" not in plan
    assert any(kind in plan for kind in ("HashAggregate", "ObjectHashAggregate", "SortAggregate"))


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    landed = landed_tables(spark, folder, ["customers", "orders"])
    silver_orders = views.silver_view(landed, "orders", DEFAULT_AS_OF, columns=["order_id", "status"])
    daily = silver_orders.groupBy("status").count()
    plan = plan_of(daily)
    assert "PushedFilters: [IsNotNull(order_id)" in plan
    # only the columns silver orders needs are read from the landed orders
    scan = [line for line in plan.splitlines() if "landing_orders" in line and "ReadSchema" in line]
    assert scan and "channel" not in scan[0]
