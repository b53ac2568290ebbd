"""kiln: layered data quality and retail analytics on Spark.

* :mod:`kiln.operators` - checks (``annotate``/``split``), key joins, marts,
  approximate aggregates, landing profiles, current-state merges.
* :mod:`kiln.sources` - landing folder scans and listings, full and
  incremental loads with high-water marks.
* :mod:`kiln.sinks` - layer tables and quarantines on shared storage.
* :mod:`kiln.plans` - bronze, silver and gold runs; lazy layer views.
* :mod:`kiln.streaming` - the layers as Structured Streaming queries.
* :mod:`kiln.jobs` - one function per report or run, taking ``(spark, folder)``.
* :mod:`kiln.retail` - the shop's tables, types and rules.
"""
