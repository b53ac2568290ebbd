"""Customer and product operators against rows worked out by hand; all rows are made up for the tests."""

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal as D

from pyspark.sql import functions as F

from kiln.operators import customers
from kiln.operators.asof import value_at
from kiln.operators.baskets import bought_together
from kiln.operators.upsert import HistoryTable

JAN, FEB, MAR, APR = (dt.datetime(2025, m, 1, 12) for m in range(1, 5))


def test_history_is_the_same_for_any_order_of_arrival(spark, scratch_dir):
    schema = "customer_id long, city string, updated_at timestamp_ntz, landed_file string, landed_row long"
    rows = [
        (1, "Delft", JAN, "a", 0), (1, "Delft", MAR, "b", 0),  # unchanged, until a late version lands between the two
        (1, "Lyon", FEB, "c", 0), (1, None, APR, "c", 1), (1, None, APR, "d", 0),
        (2, "Bonn", None, "b", 1), (2, "Rome", JAN, "a", 1), (2, "Oslo", JAN, "c", 2), (None, "Nowhere", JAN, "a", 2),
    ]
    want = {
        (1, 1, "Delft", JAN, FEB, False), (1, 2, "Lyon", FEB, MAR, False), (1, 3, "Delft", MAR, APR, False), (1, 4, None, APR, None, True),
        (2, 1, "Bonn", None, JAN, False), (2, 2, "Rome", JAN, JAN, False), (2, 3, "Oslo", JAN, None, True),
    }
    for n, batches in enumerate([["abcd"], ["ab", "c", "d", "c"], ["d", "c", "b", "a"]]):
        table = HistoryTable(spark, scratch_dir, f"history{n}", ["customer_id"], ["city"])
        for files in batches:
            table.merge(spark.createDataFrame([r for r in rows if r[3] in files], schema))
        assert {tuple(r) for r in table.history().collect()} == want


def test_value_at_takes_the_latest_earlier_entry(spark):
    history = spark.createDataFrame(
        [(1, JAN, D(10), 0), (1, MAR, D(12), 1), (1, MAR, D(13), 2), (1, MAR + dt.timedelta(days=9), D(14), 0), (1, None, D(99), 0), (2, APR, D(5), 0), (None, JAN, D(1), 0)],
        "product_id long, since timestamp_ntz, price decimal(18,2), place long",
    )
    second = dt.timedelta(seconds=1)
    cases = [
        (1, JAN - second, None), (1, JAN, 10), (1, FEB, 10), (1, MAR - second, 10), (1, MAR, 13), (1, MAR + dt.timedelta(days=10), 14),
        (1, dt.datetime(2026, 1, 1), 14), (1, None, None), (2, MAR, None), (2, APR + second, 5), (3, APR, None), (None, APR, None),
    ]
    rows = spark.createDataFrame([(i, *c[:2]) for i, c in enumerate(cases)], "line long, product_id long, at timestamp_ntz")
    found = {r.line: r.price for r in value_at(rows, "product_id", "at", history, "since", "price", ["place"]).collect()}
    assert found == {i: None if c[2] is None else D(c[2]) for i, c in enumerate(cases)}


def test_bought_together_counts_orders_not_lines(spark):
    rng = random.Random(2)
    baskets = [(o, rng.choice([1, 1, 2, 3, 4, 5, 6, 7, 8])) for o in range(40) for _ in range(rng.randint(1, 6))]
    df = spark.createDataFrame([*baskets, (None, 1), (3, None)], "order_id long, product_id long")
    orders = {}
    for o, p in baskets:
        orders.setdefault(o, set()).add(p)
    sold = Counter(p for ps in orders.values() for p in ps)
    pairs = Counter(pair for ps in orders.values() for pair in itertools.permutations(ps, 2))
    want = set()
    for p in sold:
        best = sorted((-n, b) for (a, b), n in pairs.items() if a == p)[:5]
        want |= {(p, i, b, -n, -n / sold[p]) for i, (n, b) in enumerate(best, 1)}
    found = bought_together(df)
    assert {tuple(r) for r in found.collect()} == want
    assert "WindowGroupLimit" in found._jdf.queryExecution().toString()  # only the best partners leave a task


def test_pairs_of_many_and_large_orders_are_made_in_many_tasks(spark):
    rng = random.Random(3)
    baskets = {(0, p) for p in range(12)} | {(o, rng.randrange(12)) for o in range(1, 60) for _ in range(3)}
    df = spark.createDataFrame(sorted(baskets), "order_id long, product_id long")
    whole, dealt = bought_together(df), bought_together(df, rows_at_once=10, large_order=5)
    assert sorted(dealt.collect()) == sorted(whole.collect())
    # a task for each ten rows
    assert f", {len(baskets) // 10 + 1})" in dealt._jdf.queryExecution().toString()


def test_accounts_of_one_person_are_linked_through_others(spark):
    rows = [
        (5, " A@x.com\r\n", None), (3, "a@X.com", "1"), (9, "b@x.com", "1"), (9, "b@x.com", "1"), (7, "b@x.com", ""),  # one person
        (1, "no address", ""), (2, "no address", ""), (4, None, None), (None, "a@x.com", "1"),  # nobody is linked by these
    ]
    found = {tuple(r) for r in customers.same_person(spark.createDataFrame(rows, "customer_id long, email string, phone string")).collect()}
    assert found == {(5, 3, 4), (3, 3, 4), (9, 3, 4), (7, 3, 4), (1, 1, 1), (2, 2, 1), (4, 4, 1)}


def test_scores_are_exact_with_ties_and_missing_values(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice([None, 1, 1, 1, 2, 3, 5, 8, i])) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, spent int")
    scored = {r.id: r.score for r in customers.scored(df, {"score": "spent"}, F.col("id") >= 50).collect()}
    among = [-1 if v is None else v for i, v in rows if i >= 50]
    for i, v in rows:
        assert scored[i] == (None if i < 50 else 1 + 5 * sum(x < (-1 if v is None else v) for x in among) // len(among))
    nobody = customers.scored(df, {"score": "spent"}, F.lit(False))
    assert nobody.where("score IS NOT NULL").count() == 0
