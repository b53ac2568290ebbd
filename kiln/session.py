"""Spark session settings and the shared folders the library writes to.

All timestamps in the retail tables are UTC wall time (TIMESTAMP_NTZ), so the
session zone is pinned to UTC: casts between NTZ and zoned timestamps then
never shift a value.

Written tables and checkpoints go to shared storage. The cluster names that
folder in ``spark.checkpoint.dir``; the library reads it from the session and
never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on. AQE coalesces the many small shuffle partitions
# of small tables, splits skewed join partitions (a hot customer or product),
# and turns sort-merge joins into broadcast joins when a side proves small at
# runtime; the static broadcast threshold is the size check for plan time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # split a hot key's join also where grouping by the same key follows it without a shuffle
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.mergeSchema": "false",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    # independent tables of a layer run as concurrent jobs; FAIR lets them share executors
    "spark.scheduler.mode": "FAIR",
    # remove a report part's checkpoint files once nothing refers to them
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

LAKE_DIR_CONF = "kiln.lake.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "kiln", **conf: str) -> SparkSession:
    """Create (or fetch) a session with the library's recommended settings.

    Extra ``conf`` entries override the defaults, e.g.
    ``build_session("local[8]", **{"spark.sql.shuffle.partitions": "8"})``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime-modifiable recommended settings on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        if key in ("spark.ui.enabled", "spark.scheduler.mode", "spark.cleaner.referenceTracking.cleanCheckpoints"):
            continue
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When that is unset, a folder inside the session's warehouse
    (``spark.sql.warehouse.dir``, the catalog's shared table storage) is
    used instead. Also registers the folder as the SparkContext's checkpoint
    directory so that ``DataFrame.checkpoint()`` writes there.
    """
    path = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/kiln-checkpoints"
    path = path.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def lake_dir(spark: SparkSession) -> str:
    """Root of the layer tables: ``kiln.lake.dir``, else a folder in the shared dir."""
    path = spark.conf.get(LAKE_DIR_CONF, None)
    if path:
        return path.rstrip("/")
    return shared_dir(spark) + "/kiln-lake"


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the lake root for one run of a job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    return f"{lake_dir(spark)}/{purpose}-{stamp}-{uuid.uuid4().hex[:8]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps reuse the
    rows, and no lost executor can take them along."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utc_now() -> _dt.datetime:
    """Current UTC time as a naive datetime (UTC wall time), microsecond precision."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
