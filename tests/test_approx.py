"""Approximate reports against exact answers computed by brute force in DuckDB."""

import math
import os

import pytest

from kiln.jobs import layer_jobs, mart_jobs
from oracle import duck

SILVER_ORDERS = layer_jobs.SILVER_ORDERS_SQL
SILVER_ITEMS = layer_jobs.SILVER_ORDER_ITEMS_SQL


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_daily_buyers_within_five_percent(spark, folder):
    con = duck(folder)
    exact = dict(
        con.execute(
            f"SELECT CAST(order_date AS DATE), count(DISTINCT customer_id) FROM ({SILVER_ORDERS}) "
            "WHERE order_date IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = {r.order_day: r.buyers for r in mart_jobs.daily_buyers_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def test_quantiles_within_rank_error(spark, folder):
    con = duck(folder)
    values = {}
    for status, amount in con.execute(
        f"SELECT status, total_amount FROM ({SILVER_ORDERS}) WHERE total_amount IS NOT NULL"
    ).fetchall():
        values.setdefault(status, []).append(amount)
    got = {r.status: r for r in mart_jobs.order_value_quantiles_approx(spark, folder).collect()}
    assert set(got) == set(values)
    for status, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[status]
        assert row.orders == n
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks, (status, q, est)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9, (status, q)


def test_heavy_hitters_bounds(spark, folder):
    con = duck(folder)
    exact = dict(con.execute(f"SELECT product_id, count(*) FROM ({SILVER_ITEMS}) GROUP BY 1").fetchall())
    n = sum(exact.values())
    got = {r.product_id: r for r in mart_jobs.product_heavy_hitters_approx(spark, folder).collect()}
    for pid, c in exact.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.005 * n:
            assert pid not in got
    for pid, r in got.items():
        assert exact[pid] - 0.005 * n <= r.lines <= exact[pid]
        assert math.isclose(r.share, r.lines / n)
