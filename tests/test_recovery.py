"""Recovery of rejected customers from later versions; all rows are made up for the tests."""

import datetime as dt

from kiln import retail
from kiln.plans import layers
from kiln.plans.recovery import recover
from kiln.sinks.store import LayerStore

AS_OF = dt.datetime(2025, 7, 1)


def test_first_later_version_that_passes_enters_silver_once(spark, scratch_dir):
    emails = [(1, "bad", "a", 0), (1, "still bad", "b", 0), (1, "one@example.com", "c", 0), (1, "later@example.com", "d", 0), (2, None, "a", 1), (3, "ok@example.com", "a", 2), (3, "new@example.com", "b", 1)]
    schema = retail.landed_schema("customers")
    rows = [tuple({"customer_id": i, "email": e, "landed_file": f, "landed_row": n, "landed_at": AS_OF}.get(c) for c in schema.names) for i, e, f, n in emails]
    store = LayerStore(spark, scratch_dir)
    layers.run_bronze(spark, {"customers": spark.createDataFrame(rows, schema)}, store)
    layers.run_silver(spark, store, AS_OF)
    assert recover(store, "orders", AS_OF) is None
    for _ in range(2):  # the second call finds the same and adds nothing
        found = {tuple(r)[1:] for r in recover(store, "customers", AS_OF).collect()}
        assert found == {(1, "Invalid email format", True, "c", 0), (2, "NULL value in required fields ['customer_id', 'email']", False, None, None)}
        assert sorted(r.email for r in store.table("silver", "customers").collect()) == ["ok@example.com", "one@example.com"]
