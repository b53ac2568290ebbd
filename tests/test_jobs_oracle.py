"""Every job with a SQL statement of its result, against DuckDB running that SQL.

Runs on the smallest scale and on the small copy whose rows carry NULLs,
repeats and repeated keys.
"""

import importlib
import os

import pytest

from oracle import assert_same, duck

MODULES = ["check_jobs", "layer_jobs", "mart_jobs", "landing_jobs", "load_jobs", "refresh_jobs", "customer_jobs", "product_jobs", "report_jobs"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"kiln.jobs.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and hasattr(mod, name[:-4].lower()):
                out.append((m, name[:-4].lower()))
    return out


CASES = _cases()
FOLDERS = ["sf0.001", "odd"]
_cons = {}


def _con(folder):
    if folder not in _cons:
        _cons[folder] = duck(folder)
    return _cons[folder]


@pytest.mark.parametrize("sub", FOLDERS)
@pytest.mark.parametrize("module, job", CASES)
def test_job_matches_sql(spark, data_dir, sub, module, job):
    folder = os.path.join(data_dir, sub)
    mod = importlib.import_module(f"kiln.jobs.{module}")
    df = getattr(mod, job)(spark, folder)
    assert_same(df, _con(folder), getattr(mod, job.upper() + "_SQL"))


def test_every_query_job_is_covered():
    names = {job for _, job in CASES}
    assert {"daily_revenue", "silver_orders", "bronze_checks", "incremental_load"} <= names
