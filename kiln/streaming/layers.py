"""Bronze, silver and a daily revenue total as Structured Streaming queries.

Files dropped into a folder are read as a stream. Every micro-batch is
processed by ``foreachBatch`` with the same checks the batch layers use, and
its output goes to folders named after the micro-batch id (``batch=<id>``),
replaced if Spark replays that micro-batch after a failure. Together with the
stream's checkpoint (which records which files each micro-batch read) this
makes a restart neither lose nor duplicate rows.

* Bronze keeps the first landed row of each id. State across micro-batches
  is what earlier micro-batches wrote (read with partition pruning on
  ``batch < id``, so a replayed micro-batch never sees its own half-written
  output): kept rows, and positions of rows a late, earlier-landed file
  displaced.
* Silver applies the row rules and the orphan rule against a static parent.
* The daily revenue total is a streaming aggregation whose running sums live
  in the checkpointed state store; each micro-batch replaces the result table.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kiln import retail
from kiln.functions.values import calendar_day, mean_of
from kiln.functions.values import py_list_text
from kiln.operators.checks import REASON, Check, Duplicates, NullIds, annotate, split, tag_rejects
from kiln.sinks.store import LayerStore
from kiln.session import utc_now

BATCH_COL = "batch"


@dataclass(frozen=True)
class KeptEarlier(Check):
    """Reject rows whose id an earlier micro-batch kept at an earlier landing position."""

    key: str
    kept: DataFrame | None = field(default=None, compare=False, hash=False)
    name: str = "duplicates"

    def applies(self, df: DataFrame) -> bool:
        return self.kept is not None

    def reason(self, df: DataFrame) -> str:
        return f"DUPLICATE on {py_list_text([self.key])}"

    def flag(self, df: DataFrame, alive: Column, out: str) -> DataFrame:
        pos = F.struct("landed_file", "landed_row")
        keys = self.kept.select(F.col(self.key).alias(f"{out}_k"), pos.alias(f"{out}_pos"))
        joined = df.join(keys, F.col(self.key) == F.col(f"{out}_k"), "left")
        earlier = F.coalesce(F.col(f"{out}_pos") < pos, F.lit(False))
        return joined.select(*[F.col(c) for c in df.columns], (alive & earlier).alias(out))


def _read_partitioned(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc) or "UNABLE_TO_INFER" in str(exc):
            return None
        raise


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={batch_id}")


def streamed_table(spark: SparkSession, store: LayerStore, layer: str, table: str) -> DataFrame | None:
    """A table written by a stream, without its micro-batch column.

    Rows a later micro-batch displaced (an earlier-landed row of the same id
    arrived late) are left out.
    """
    df = _read_partitioned(spark, store.path(layer, table))
    if df is None:
        return None
    cols = df.columns
    displaced = _read_partitioned(spark, _displaced_path(store, layer, table))
    if displaced is not None:
        positions = displaced.select("landed_file", "landed_row")
        df = df.join(positions, ["landed_file", "landed_row"], "left_anti").select(*cols)
    return df.drop(BATCH_COL)


def _displaced_path(store: LayerStore, layer: str, table: str) -> str:
    return f"{store.root}/{layer}/_displaced/{table}"


def _file_stream(spark: SparkSession, source_dir: str, table: str, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(retail.landed_schema(table))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def _start(stream: DataFrame, process, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_bronze_stream(
    spark: SparkSession,
    source_dir: str,
    table: str,
    store: LayerStore,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream landed files of ``table`` into bronze; rejects go to the bronze quarantine as they arrive.

    The first landed row of every id is kept whatever order files arrive
    in; see :func:`process_bronze_batch`.
    """

    def process(batch_df: DataFrame, batch_id: int) -> None:
        process_bronze_batch(spark, store, table, batch_df, batch_id)

    return _start(_file_stream(spark, source_dir, table, files_per_trigger), process, checkpoint, available_now)


def process_bronze_batch(spark: SparkSession, store: LayerStore, table: str, batch_df: DataFrame, batch_id: int) -> None:
    """Bronze for one micro-batch: reject missing ids, later rows of an id, and ids kept earlier.

    State is what micro-batches before ``batch_id`` wrote: their kept rows
    minus the rows they displaced. A row whose id is already kept at an
    earlier landing position is a duplicate. A row that lands *before* the
    kept one (a late file) is kept instead, and the kept row is displaced: it
    goes to the quarantine as a duplicate and its position is recorded, so
    the bronze table keeps the first landed row of every id whatever order
    files arrive in. Only this micro-batch's own folders are written (and
    replaced if it is replayed), so a replay gives the same output.
    """
    id_col = retail.ID_COLUMNS[table]
    bronze_path = store.path("bronze", table)
    displaced_path = _displaced_path(store, "bronze", table)
    kept_before = None
    claims = _read_partitioned(spark, bronze_path)
    if claims is not None:
        claims = claims.where(F.col(BATCH_COL) < batch_id).drop(BATCH_COL)
        gone = _read_partitioned(spark, displaced_path)
        if gone is not None:
            gone = gone.where(F.col(BATCH_COL) < batch_id).select("landed_file", "landed_row")
            claims = claims.join(gone, ["landed_file", "landed_row"], "left_anti").select(*batch_df.columns)
        # only ids arriving now matter: the semi join narrows the kept rows as they are scanned
        arriving = batch_df.select(id_col).where(F.col(id_col).isNotNull()).distinct()
        kept_before = claims.join(arriving, id_col, "left_semi")
    checks = [NullIds(id_col), Duplicates((id_col,)), KeptEarlier(id_col, kept_before)]
    annotated = annotate(batch_df, checks).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    displaced = None
    try:
        good, bad = split(annotated)
        _write_batch(good, bronze_path, batch_id)
        rejects = bad
        if kept_before is not None:
            displaced = kept_before.join(good.select(id_col), id_col, "left_semi").persist(StorageLevel.MEMORY_AND_DISK_DESER)
            _write_batch(displaced.select("landed_file", "landed_row"), displaced_path, batch_id)
            reason = KeptEarlier(id_col).reason(batch_df)
            rejects = rejects.unionByName(displaced.withColumn(REASON, F.lit(reason)))
        store.append_quarantine("bronze", table, tag_rejects(rejects, table, "BRONZE", utc_now()), f"stream-{batch_id:010d}")
    finally:
        annotated.unpersist()
        if displaced is not None:
            displaced.unpersist()


def start_silver_stream(
    spark: SparkSession,
    source_dir: str,
    table: str,
    parents: dict[str, DataFrame],
    as_of: _dt.datetime,
    store: LayerStore,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream bronze rows of ``table`` through its silver rules against static parents."""
    silver_path = store.path("silver", table)
    checks = None

    def process(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal checks
        checks = checks or retail.silver_checks(table, as_of, parents)
        annotated = annotate(batch_df, checks).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            good, bad = split(annotated)
            _write_batch(good, silver_path, batch_id)
            rejects = tag_rejects(bad, table, "SILVER", utc_now())
            store.append_quarantine("silver", table, rejects, f"stream-{batch_id:010d}")
        finally:
            annotated.unpersist()

    return _start(_file_stream(spark, source_dir, table, files_per_trigger), process, checkpoint, available_now)


def daily_revenue_totals(orders: DataFrame) -> DataFrame:
    """Running per-day order count, revenue and non-null amount count (streaming or not)."""
    return orders.groupBy(calendar_day("order_date").alias("order_day")).agg(
        F.count("order_id").alias("total_orders"),
        F.sum("total_amount").alias("total_revenue"),
        F.count("total_amount").alias("amounts"),
    )


def start_daily_revenue_stream(
    spark: SparkSession,
    source_dir: str,
    result_path: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep per-day order counts and revenue of streamed silver orders in ``result_path``.

    The running sums are checkpointed state, so an order is counted once
    even across restarts; state holds one row per calendar day.
    """
    totals = daily_revenue_totals(_file_stream(spark, source_dir, "orders", files_per_trigger))

    def publish(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.select(
            "order_day", "total_orders", "total_revenue",
            mean_of(F.col("total_revenue"), F.col("amounts")).alias("avg_order_value"),
        ).write.mode("overwrite").parquet(result_path)

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_finalized_daily_revenue_stream(
    spark: SparkSession,
    source_dir: str,
    result_path: str,
    checkpoint: str,
    allowed_lateness: str = "2 days",
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each day's order count and revenue once the day is final.

    The watermark trails the latest ``order_date`` seen by
    ``allowed_lateness``; a day is emitted once, when the watermark passes
    its end, and its state is then dropped, so state stays bounded however
    long the stream runs. Unlike :func:`start_daily_revenue_stream`, orders
    with a NULL date and orders arriving after their day was emitted are not
    counted. Each micro-batch writes its finished days to its own folder.
    """
    # watermarks need a zoned timestamp; with the session zone at UTC the wall time is unchanged
    orders = (
        _file_stream(spark, source_dir, "orders", files_per_trigger)
        .where(F.col("order_date").isNotNull())
        .withColumn("event_time", F.col("order_date").cast("timestamp"))
    )
    totals = (
        orders.withWatermark("event_time", allowed_lateness)
        .groupBy(F.window("event_time", "1 day").alias("day"))
        .agg(
            F.count("order_id").alias("total_orders"),
            F.sum("total_amount").alias("total_revenue"),
            F.count("total_amount").alias("amounts"),
        )
    )

    def publish(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.select(
            F.to_date(F.col("day.start")).alias("order_day"),
            "total_orders",
            "total_revenue",
            mean_of(F.col("total_revenue"), F.col("amounts")).alias("avg_order_value"),
        ).write.mode("overwrite").parquet(f"{result_path}/{BATCH_COL}={batch_id}")

    writer = totals.writeStream.outputMode("append").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
