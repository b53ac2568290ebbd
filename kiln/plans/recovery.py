"""Recovering records that silver rejected, from versions that landed later.

Bronze keeps the first version of a record, so a record whose first version was faulty stays out
of silver even when its source has been corrected since. The corrected versions lie in the bronze
quarantine as duplicates.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln import retail
from kiln.operators.checks import REASON, TAG_COLUMNS, first_rows, passing
from kiln.plans.layers import BRONZE, SILVER
from kiln.session import written
from kiln.sinks.store import LayerStore


def recover(store: LayerStore, table: str, as_of: _dt.datetime) -> DataFrame | None:
    """Add to ``silver.<table>`` the first landed version that passes all rules, for each record that silver rejected.

    Returns a row for each rejected record: source_table, record_id, quarantine_reason, recovered, new_file and
    new_row (where the replacement landed); None if silver has no rejects of the table. Records that silver has are not
    touched, so a second call adds nothing.
    """
    key, rules = retail.ID_COLUMNS[table], retail.SILVER_RULES[table]
    rejects, later = store.read_quarantine_of(SILVER, table), store.read_quarantine_of(BRONZE, table)
    if rejects is None or later is None or key not in rejects.columns:
        return None
    versions = later.where(F.col(REASON).startswith("DUPLICATE")).drop(*TAG_COLUMNS).join(rejects.select(key).distinct(), key, "left_semi")
    parent = store.read_table(BRONZE, rules.ref_table) if rules.ref_table else None
    good = passing(versions, retail.silver_checks(table, as_of, {} if parent is None else {rules.ref_table: parent}))
    found = written(first_rows(good, [key]), f"recovered-{table}")
    silver = store.table(SILVER, table)
    new = found.join(silver.select(key), key, "left_anti")
    if not new.isEmpty():
        store.write_table(SILVER, table, silver.unionByName(new, allowMissingColumns=True))
    places = found.select(F.col(key).alias("_id"), F.col("landed_file").alias("new_file"), F.col("landed_row").alias("new_row"))
    return rejects.join(places, F.col(key) == F.col("_id"), "left").select(
        F.lit(table).alias("source_table"), F.col(key).cast("bigint").alias("record_id"), REASON, F.col("_id").isNotNull().alias("recovered"), "new_file", "new_row"
    )
