"""The checks on small hand-built frames: the classic scenarios and the edge cases.

Every frame carries a landing position (``landed_file``, ``landed_row``),
since "first row" means first in landing order.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from kiln import retail
from kiln.operators.checks import (
    REASON,
    Duplicates,
    EmailFormat,
    NoFutureDates,
    NullIds,
    PositiveValues,
    ReferentialIntegrity,
    RequiredFields,
    annotate,
    first_rows,
    split,
    tag_rejects,
)

ORDERS = "order_id bigint, customer_id bigint, total_amount double, status string, landed_file string, landed_row bigint"


def orders(spark, ids):
    rows = [(i, 100 + n, 10.0 * (n + 1), "pending", "f/a.parquet", n) for n, i in enumerate(ids)]
    return spark.createDataFrame(rows, ORDERS)


def good_bad(df, checks):
    good, bad = split(annotate(df, checks))
    return good, bad


def counts(df, checks):
    good, bad = good_bad(df, checks)
    return good.count(), bad.count()


# -- bronze: missing ids and duplicates -----------------------------------

@pytest.mark.parametrize(
    "ids, expected",
    [([1, 2, 3, 4, 5], (5, 0)), ([1, None, None], (1, 2))],
)
def test_null_ids(spark, ids, expected):
    assert counts(orders(spark, ids), [NullIds("order_id")]) == expected


def test_null_ids_reason_and_tags(spark):
    good, bad = good_bad(orders(spark, [1, None, None]), [NullIds("order_id")])
    run_at = dt.datetime(2025, 1, 1, 12, 0)
    tagged = tag_rejects(bad, "orders", "BRONZE", run_at)
    assert tagged.columns[-4:] == ["source_table", "quarantine_reason", "quarantined_at", "pipeline_layer"]
    rows = tagged.collect()
    assert {r.quarantine_reason for r in rows} == {"NULL value in order_id"}
    assert {r.pipeline_layer for r in rows} == {"BRONZE"}
    assert {r.quarantined_at for r in rows} == {run_at}
    assert {r.source_table for r in rows} == {"orders"}
    assert REASON not in good.columns and "pipeline_layer" not in good.columns


@pytest.mark.parametrize("ids, expected", [([1, 2, 3, 4, 5], (5, 0)), ([1, 1, 2, 3], (3, 1))])
def test_duplicates(spark, ids, expected):
    assert counts(orders(spark, ids), [Duplicates(("order_id",))]) == expected


def test_duplicates_keep_the_earlier_file(spark):
    rows = [
        (7, 1, 1.0, "late", "t/load=2/a.parquet", 0),
        (7, 1, 2.0, "early", "t/load=1/a.parquet", 5),
        (7, 1, 3.0, "earliest-row", "t/load=1/a.parquet", 3),
    ]
    df = spark.createDataFrame(rows, ORDERS)
    for parts in (1, 3):
        good, bad = good_bad(df.repartition(parts), [Duplicates(("order_id",))])
        assert [r.status for r in good.collect()] == ["earliest-row"]
        assert {r.quarantine_reason for r in bad.collect()} == {"DUPLICATE on ['order_id']"}


def test_duplicates_composite_null_equals_null(spark):
    df = spark.createDataFrame(
        [(1, None, "f", 0), (1, None, "f", 1), (1, 2, "f", 2)],
        "a bigint, b bigint, landed_file string, landed_row bigint",
    )
    good, bad = good_bad(df, [Duplicates(("a", "b"))])
    assert sorted(r.landed_row for r in bad.collect()) == [1]
    assert bad.first().quarantine_reason == "DUPLICATE on ['a', 'b']"


@pytest.mark.parametrize(
    "ids, expected", [([1, 2, 3, 4, 5], (5, 0)), ([1, None, None], (1, 2)), ([1, 1, 2, 3], (3, 1)), ([1, 2, None, 2, 3], (3, 2))]
)
def test_bronze_runner(spark, ids, expected):
    assert counts(orders(spark, ids), retail.bronze_checks("orders")) == expected


def test_null_id_row_never_counts_first(spark):
    # the id is not the key: a NULL-id row landed first must not take first place
    df = spark.createDataFrame(
        [(None, "k", "f", 0), (5, "k", "f", 1)], "id bigint, k string, landed_file string, landed_row bigint"
    )
    good, bad = good_bad(df, [NullIds("id"), Duplicates(("k",))])
    assert [r.id for r in good.collect()] == [5]
    assert [r.quarantine_reason for r in bad.collect()] == ["NULL value in id"]


def test_nan_is_missing_but_empty_text_is_not(spark):
    df = spark.createDataFrame([(float("nan"), ""), (1.0, ""), (None, "x")], "x double, s string")
    assert counts(df, [NullIds("x")]) == (1, 2)
    assert counts(df.where(F.col("x") == 1.0), [RequiredFields(("x", "s"))]) == (1, 0)


def test_keep_last_keeps_the_latest_landed_row(spark):
    rows = [(7, 1, 1.0, "v1", "t/load=1/a.parquet", 0), (7, 1, 2.0, "v2", "t/load=2/a.parquet", 0), (8, 1, 3.0, "only", "t/load=1/a.parquet", 1)]
    df = spark.createDataFrame(rows, ORDERS)
    good, bad = good_bad(df, retail.bronze_checks("orders", keep_last=True))
    assert sorted(r.status for r in good.collect()) == ["only", "v2"]
    assert [r.status for r in bad.collect()] == ["v1"]
    kept = first_rows(df, ["order_id"], keep_last=True)
    assert sorted(r.status for r in kept.collect()) == ["only", "v2"]


def test_first_rows_matches_annotate(spark):
    df = orders(spark, [3, 1, None, 3, 2, 1])
    kept = first_rows(df, ["order_id"])
    good, _ = good_bad(df, retail.bronze_checks("orders"))
    assert sorted(kept.collect()) == sorted(good.collect())


# -- silver rules ----------------------------------------------------------

CUSTOMERS = "customer_id bigint, email string, first_name string"


def test_required_fields(spark):
    df = spark.createDataFrame([(1, "a@b.com", "A"), (None, "b@b.com", "B"), (3, None, "C")], CUSTOMERS)
    good, bad = good_bad(df, [RequiredFields(("customer_id", "email"))])
    assert good.count() == 1
    assert {r.quarantine_reason for r in bad.collect()} == {"NULL value in required fields ['customer_id', 'email']"}


# made-up addresses for the test, valid and malformed
@pytest.mark.parametrize(
    "email, ok",
    [
        ("a@b.com", True),
        ("zoë.brook1@example.com", True),
        ("josé@x.com", True),
        ("a.b@c.d.e", True),
        ("..@...x", True),
        ("a@b.com\n", True),
        ("a+t@x.com", False),
        ("a@b", False),
        (" a@b.com", False),
        ("a@b.com ", False),
        ("a@b.com\r", False),
        ("a@@b.com", False),
        ("", False),
        (None, False),
    ],
)
def test_email_format(spark, email, ok):
    df = spark.createDataFrame([(1, email, "A")], CUSTOMERS)
    good, bad = good_bad(df, [EmailFormat()])
    assert good.count() == (1 if ok else 0)
    if not ok:
        assert bad.first().quarantine_reason == "Invalid email format"


def test_checks_skip_absent_columns(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    checks = [EmailFormat(), PositiveValues(("price",)), NoFutureDates(("order_date",), dt.datetime(2025, 1, 1))]
    assert counts(df, checks) == (3, 0)


def test_positive_values(spark):
    df = spark.createDataFrame([(10.0, 1), (-5.0, 2), (20.0, 0), (None, 3), (float("nan"), 4), (-0.0, 5)], "price double, quantity bigint")
    good, bad = good_bad(df, [PositiveValues(("quantity", "price"))])
    assert sorted(r.quantity for r in bad.collect()) == [0, 2, 5]
    assert bad.first().quarantine_reason == "Non-positive value in ['quantity', 'price']"
    assert any(math.isnan(r.price) for r in good.collect() if r.price is not None)


def test_positive_reason_names_present_fields_only(spark):
    df = spark.createDataFrame([(-1,)], "quantity bigint")
    _, bad = good_bad(df, [PositiveValues(("quantity", "price"))])
    assert bad.first().quarantine_reason == "Non-positive value in ['quantity']"


def test_future_dates(spark):
    as_of = dt.datetime(2025, 7, 1)
    df = spark.createDataFrame(
        [(1, dt.datetime(2020, 1, 1)), (2, dt.datetime(2099, 1, 1)), (3, None), (4, as_of), (5, as_of + dt.timedelta(microseconds=1))],
        "id bigint, order_date timestamp_ntz",
    )
    good, bad = good_bad(df, [NoFutureDates(("order_date",), as_of)])
    assert sorted(r.id for r in bad.collect()) == [2, 5]
    assert bad.first().quarantine_reason == "Future date in ['order_date']"


def test_future_dates_from_text_and_junk_raises(spark):
    as_of = dt.datetime(2025, 1, 1)
    df = spark.createDataFrame([("2020-01-01",), ("2099-01-01",)], "order_date string")
    assert counts(df, [NoFutureDates(("order_date",), as_of)]) == (1, 1)
    junk = spark.createDataFrame([("junk",)], "order_date string")
    with pytest.raises(Exception):
        annotate(junk, [NoFutureDates(("order_date",), as_of)]).collect()


def test_future_dates_can_quarantine_unparseable_text(spark):
    # made-up dates for the test, one of them not a date at all
    df = spark.createDataFrame([("2020-01-01",), ("junk",), (None,), ("2099-01-01",)], "order_date string")
    check = NoFutureDates(("order_date",), dt.datetime(2025, 1, 1), reject_unparseable=True)
    good, bad = good_bad(df, [check])
    assert sorted(r.order_date for r in bad.collect()) == ["2099-01-01", "junk"]
    assert good.count() == 2


def test_referential_integrity(spark):
    parent = spark.createDataFrame([(1,), (2,), (3,), (3,), (None,)], "customer_id bigint")
    child = spark.createDataFrame([(10, 1), (11, 999), (12, None), (13, 3)], "order_id bigint, customer_id bigint")
    good, bad = good_bad(child, [ReferentialIntegrity("customer_id", parent, "customer_id")])
    assert sorted(r.order_id for r in good.collect()) == [10, 13]
    assert sorted(r.order_id for r in bad.collect()) == [11, 12]
    assert bad.first().quarantine_reason == "customer_id not found in customer_id"


def test_referential_integrity_empty_parent_and_absent_parent(spark):
    child = spark.createDataFrame([(10, 1), (11, 2)], "order_id bigint, customer_id bigint")
    empty = spark.createDataFrame([], "customer_id bigint")
    assert counts(child, [ReferentialIntegrity("customer_id", empty, "customer_id")]) == (0, 2)
    assert counts(child, [ReferentialIntegrity("customer_id", None, "customer_id")]) == (2, 0)


def test_silver_runner_first_failure_wins(spark):
    as_of = dt.datetime(2025, 1, 1)
    parent = spark.createDataFrame([(1,)], "customer_id bigint")
    df = spark.createDataFrame(
        [(1, 1, dt.datetime(2020, 1, 1)), (2, 999, dt.datetime(2099, 1, 1)), (3, None, dt.datetime(2099, 1, 1)), (4, 999, None)],
        "order_id bigint, customer_id bigint, order_date timestamp_ntz",
    )
    checks = retail.silver_checks("orders", as_of, {"customers": parent})
    reasons = {r.order_id: r.quarantine_reason for r in annotate(df, checks).collect()}
    assert reasons == {
        1: None,
        2: "Future date in ['order_date']",
        3: "NULL value in required fields ['order_id', 'customer_id']",
        4: "customer_id not found in customer_id",
    }


def test_silver_runner_skips_orphan_rule_without_parent(spark):
    df = spark.createDataFrame([(1, 999, None)], "order_id bigint, customer_id bigint, order_date timestamp_ntz")
    assert counts(df, retail.silver_checks("orders", dt.datetime(2025, 1, 1), {})) == (1, 0)


def test_annotate_refuses_existing_reason_column(spark):
    df = spark.createDataFrame([(1, "x")], "id bigint, quarantine_reason string")
    with pytest.raises(ValueError):
        annotate(df, [NullIds("id")])


def test_nan_keys_count_as_missing(spark):
    df = spark.createDataFrame(
        [(float("nan"), "f", 0), (None, "f", 1), (1.0, "f", 2)], "k double, landed_file string, landed_row bigint"
    )
    _, bad = good_bad(df, [Duplicates(("k",))])
    assert [r.landed_row for r in bad.collect()] == [1]
    parent = spark.createDataFrame([(1.0,), (float("nan"),)], "k double")
    _, orphans = good_bad(df, [ReferentialIntegrity("k", parent, "k")])
    assert sorted(r.landed_row for r in orphans.collect()) == [0, 1]


def test_zone_offsets_of_text_dates_count(spark):
    as_of = dt.datetime(2025, 1, 1)
    rows = [("2025-01-01T01:00:00+05:00",), ("2024-12-31T22:00:00-05:00",), ("2024-12-31 23:59:59",), ("2025-01-01 00:00:01",)]
    df = spark.createDataFrame(rows, "at string")
    good, bad = split(annotate(df, [NoFutureDates(("at",), as_of)]))
    assert {r["at"] for r in good.collect()} == {rows[0][0], rows[2][0]}
    assert {r["at"] for r in bad.collect()} == {rows[1][0], rows[3][0]}


def test_children_stay_in_place_when_keys_without_a_parent_are_looked_up_first(spark, scratch_dir):
    spark.range(0, 900).withColumnRenamed("id", "order_id").write.parquet(f"{scratch_dir}/parents")
    keys = F.when(F.col("id") % 100 != 7, F.col("id") % 1000)
    spark.range(0, 5000).select("id", keys.alias("order_id")).write.parquet(f"{scratch_dir}/children")
    parents, children = (spark.read.parquet(f"{scratch_dir}/{name}") for name in ("parents", "children"))
    check = ReferentialIntegrity("order_id", parents, "order_id")

    def save(keys):
        keys.write.parquet(f"{scratch_dir}/keys")
        return spark.read.parquet(f"{scratch_dir}/keys")

    found = annotate(children, [check.looked_up(children, save)])
    expected = annotate(children, [check])
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    assert found.where("quarantine_reason IS NOT NULL").count() == 5000 // 10 + 9 * 5
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
