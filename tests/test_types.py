"""Result types of the reports: money totals are DECIMAL(28,2), counts BIGINT, means DOUBLE."""

import os

import pytest

from kiln.jobs import mart_jobs

MONEY_TOTALS = {
    "customer_revenue": "total_revenue",
    "product_sales": "total_revenue",
    "daily_revenue": "total_revenue",
    "orders_by_status": "total_revenue",
    "category_performance": "total_revenue",
    "revenue_by_country": "total_revenue",
    "monthly_revenue": "total_revenue",
    "daily_status_revenue": "total_revenue",
    "category_daily_revenue": "revenue",
    "channel_revenue": "total_revenue",
    "customer_cohorts": "total_revenue",
    "top_products_by_revenue": "total_revenue",
}


@pytest.mark.parametrize("job, column", sorted(MONEY_TOTALS.items()))
def test_money_totals_keep_their_decimal_type(spark, data_dir, job, column):
    df = getattr(mart_jobs, job)(spark, os.path.join(data_dir, "sf0.001"))
    assert df.schema[column].dataType.simpleString() == "decimal(28,2)"
    for f in df.schema.fields:
        if f.name.startswith("total_orders") or f.name in ("lines", "times_ordered", "customers", "active_customers"):
            assert f.dataType.simpleString() == "bigint", f.name
        if f.name == "avg_order_value":
            assert f.dataType.simpleString() == "double"
