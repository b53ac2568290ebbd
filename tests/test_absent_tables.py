"""Reports over a landing area in which some tables never landed."""

import os

import pytest

from kiln.jobs import landing_jobs, layer_jobs, load_jobs
from kiln.jobs.common import landed_tables

REPORTS = [
    landing_jobs.landing_scan, landing_jobs.landing_freshness, landing_jobs.repeated_landings, layer_jobs.check_metrics,
    layer_jobs.quarantine_reason_summary, layer_jobs.quarantine_by_batch, layer_jobs.bronze_layer, layer_jobs.silver_layer, load_jobs.incremental_load,
]


@pytest.fixture(scope="module")
def some_tables(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("some-tables"))
    source = os.path.join(data_dir, "sf0.001")
    for name, df in landed_tables(spark, source, ["products", "orders"]).items():
        df.write.parquet(f"{folder}/landing_{name}.parquet")
    spark.read.parquet(f"{source}/load_marks.parquet").write.parquet(f"{folder}/load_marks.parquet")
    return folder


@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.__name__)
def test_report_covers_the_tables_that_landed(spark, some_tables, report):
    rows = report(spark, some_tables).collect()
    assert {r["source_table" if "source_table" in r else "table_name"] for r in rows} == {"products", "orders"}
