"""Command line: run the layers over a landed folder and print the row counts.

    python -m kiln run --landed /data/landed --lake /shared/lake [--as-of 2025-07-01T00:00:00]
    python -m kiln scan --landing /data/landing --lake /shared/lake

``run`` reads consolidated landed tables (``landing_<table>.parquet``);
``scan`` reads a raw landing folder (``<table>/load=<stamp>/...``).
"""

from __future__ import annotations

import argparse
import datetime as _dt

from kiln import retail
from kiln.jobs.common import landed_tables
from kiln.operators import marts
from kiln.plans import layers
from kiln.session import build_session, utc_now
from kiln.sinks.store import LayerStore
from kiln.sources.landing import scan_landing_area


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="kiln", description="Bronze, silver and gold over landed retail tables")
    parser.add_argument("command", choices=["run", "scan"])
    parser.add_argument("--landed", help="folder of consolidated landed tables (run)")
    parser.add_argument("--landing", help="raw landing folder (scan)")
    parser.add_argument("--lake", required=True, help="shared folder for the layer tables")
    parser.add_argument("--as-of", help="check time, UTC ISO-8601; default now")
    parser.add_argument("--master", default=None)
    parser.add_argument("--register", action="store_true", help="register the tables as bronze.*, silver.*, gold.*")
    parser.add_argument("--keep-last", action="store_true", help="bronze keeps the latest landed version of each id")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    as_of = _dt.datetime.fromisoformat(args.as_of) if args.as_of else utc_now()
    if args.command == "run":
        landed = landed_tables(spark, args.landed)
    else:
        landed = scan_landing_area(spark, args.landing)
    store = LayerStore(spark, args.lake)
    report = layers.run_all(spark, landed, store, as_of, keep_last=args.keep_last)
    if args.register:
        for layer in (layers.BRONZE, layers.SILVER):
            store.register(layer, retail.TABLES)
            store.register_quarantine(layer, retail.TABLES)
        store.register(layers.GOLD, list(marts.MART_ORDER))
    report.orderBy("layer", "table_name").show(100, truncate=False)


if __name__ == "__main__":
    main()
