"""Laws of the check runner on generated frames (Hypothesis)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kiln import retail
from kiln.operators.checks import annotate, split

ROW = st.tuples(
    st.one_of(st.none(), st.integers(1, 6)),  # order_id
    st.one_of(st.none(), st.integers(1, 4)),  # customer_id
    st.one_of(st.none(), st.datetimes(dt.datetime(2020, 1, 1), dt.datetime(2030, 1, 1))),
)
SCHEMA = "order_id bigint, customer_id bigint, order_date timestamp_ntz, landed_file string, landed_row bigint"
AS_OF = dt.datetime(2025, 7, 1)


def frame(spark, rows):
    data = [(o, c, d, f"orders/load={i // 3}/f.parquet", i % 3) for i, (o, c, d) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


def rows_of(df, drop_last=False):
    rows = [tuple(r)[:-1] if drop_last else tuple(r) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple((v is None, str(v)) for v in t))


def checks(spark):
    parent = spark.createDataFrame([(1,), (2,), (3,)], "customer_id bigint")
    return retail.bronze_checks("orders") + retail.silver_checks("orders", AS_OF, {"customers": parent})


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, max_size=12))
def test_good_plus_bad_is_the_input_and_stable(spark, rows):
    df = frame(spark, rows)
    good, bad = split(annotate(df, checks(spark)))
    both = sorted(rows_of(good) + rows_of(bad, drop_last=True), key=lambda t: tuple((v is None, str(v)) for v in t))
    assert both == rows_of(df)
    # rechecking the good rows rejects nothing
    _, again = split(annotate(good, checks(spark)))
    assert again.count() == 0
    # partitioning changes nothing
    g2, b2 = split(annotate(df.repartition(3), checks(spark)))
    assert rows_of(g2) == rows_of(good)
    assert rows_of(b2) == rows_of(bad)
