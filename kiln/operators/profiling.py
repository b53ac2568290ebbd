"""Profiles of the landing area: file listing summary, freshness and repeated landings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SOURCE_EXCLUDED = ("landed_file", "landed_row", "landed_at")


def manifest(files: DataFrame) -> DataFrame:
    """Per table of a landing listing: data files, empty files, other files, bytes, time range.

    Data files are non-empty ``.parquet`` files; empty files (zero bytes)
    include run markers. Paths compare byte for byte, case-sensitive.
    """
    is_empty = F.col("size_bytes") == 0
    is_data = (F.col("size_bytes") > 0) & F.col("file_path").endswith(".parquet")
    return files.groupBy("table_name").agg(
        F.count_if(is_data).alias("data_files"),
        F.count_if(is_empty).alias("empty_files"),
        F.count_if(~is_data & ~is_empty).alias("other_files"),
        F.sum("size_bytes").cast("bigint").alias("total_bytes"),
        F.min("modified_at").alias("first_modified"),
        F.max("modified_at").alias("last_modified"),
    )


def landing_gaps(files: DataFrame, max_gap_hours: int = 24) -> DataFrame:
    """Consecutive landing batches of a table further apart than ``max_gap_hours``: missed loads.

    A batch is a ``load=<YYYYMMDDTHHMMSSZ>`` folder of the listing (data,
    empty and marker files alike: a run that found nothing still counts).
    Batches are reduced to one row per (table, batch) before the running
    comparison, which is partitioned by table and so holds one row per batch.
    """
    stamp = F.regexp_replace(F.regexp_extract(F.col("file_path"), r"load=(\d{8}T\d{6}\d*Z)", 1), r"(T\d{6})\d*Z", "$1Z")
    batches = (
        files.select(
            "table_name",
            # the pattern above yields '' for paths outside a load folder; only real stamps are parsed
            F.when(stamp != "", F.to_timestamp_ntz(stamp, F.lit("yyyyMMdd'T'HHmmss'Z'"))).alias("batch_at"),
        )
        .where(F.col("batch_at").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("table_name").orderBy("batch_at")
    with_prev = batches.select("table_name", "batch_at", F.lag("batch_at").over(w).alias("previous_batch_at"))
    hours = F.timestamp_diff("MICROSECOND", F.col("previous_batch_at"), F.col("batch_at")) / F.lit(3_600_000_000)
    return with_prev.where(hours > max_gap_hours).select(
        "table_name", "previous_batch_at", "batch_at", hours.cast("double").alias("gap_hours")
    )


def freshness(landed: DataFrame, table: str, late_after_hours: int = 48) -> DataFrame:
    """One row: rows, latest landed_at and updated_at, and rows landed more than the lag after their update."""
    # a difference, not ``updated_at + 48h``: nothing to overflow near the largest timestamps
    late = F.timestamp_diff("MICROSECOND", F.col("updated_at"), F.col("landed_at")) > late_after_hours * 3_600_000_000
    return landed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("landed_at").alias("last_landed_at"),
        F.max("updated_at").alias("last_updated_at"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
    ).select(F.lit(table).alias("table_name"), "*")


def repeated_landings(landed: DataFrame, table: str) -> DataFrame:
    """One row: rows, groups of two or more rows with equal source values, and extra copies.

    Equal rows have equal hashes, so rows whose 64-bit hash of the source
    values occurs once are certainly unique and are only counted. Only rows
    whose hash repeats (the copies, plus any hash collisions) are grouped on
    their full source values, which keeps long text columns of unique rows
    out of the shuffle. NULLs equal each other; text compares exactly.
    """
    source_cols = [c for c in landed.columns if c not in SOURCE_EXCLUDED]
    hashed = landed.select(*source_cols, F.xxhash64(*source_cols).alias("_h"))
    per_hash = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
    candidates = per_hash.where(F.col("_n") > 1).select("_h")
    groups = (
        hashed.join(candidates, "_h", "left_semi")
        .groupBy("_h", *source_cols)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # one aggregate over both parts: every hash group adds its rows, every exact group its repeats
    parts = per_hash.select(
        F.col("_n").alias("rows"), F.lit(0).alias("rg"), F.lit(0).cast("bigint").alias("ec")
    ).unionByName(
        groups.select(
            F.lit(0).cast("bigint").alias("rows"),
            (F.col("n") > 1).cast("int").alias("rg"),
            (F.col("n") - 1).alias("ec"),
        )
    )
    return parts.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("rg"), F.lit(0)).cast("bigint").alias("repeated_groups"),
        F.coalesce(F.sum("ec"), F.lit(0)).cast("bigint").alias("extra_copies"),
    ).select(F.lit(table).alias("table_name"), "*")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs and about how many distinct values (within 5%), all from one pass.

    Distinct values are estimated by one sketch a column, which is exact for few values. Text
    counts as stored, and an empty text is a value.
    """
    # sketches skip empty texts, so each value gets a letter in front
    text = {c: F.concat(F.lit("v"), F.col(f"`{c}`").cast("string")) for c in df.columns}
    measures = [F.struct(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("row_count"), (F.count(F.lit(1)) - F.count(text[c])).alias("null_rows"),
                         F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(text[c], F.lit(14))), F.lit(0)).alias("distinct_values")) for c in df.columns]
    return df.agg(F.array(*measures).alias("columns")).select(F.inline("columns"))


def reject_trend(rejects: DataFrame, landed: DataFrame, reasons: DataFrame) -> DataFrame:
    """Share of each day's landed rows that each rule rejected, however many runs rejected them.

    ``rejects`` is a quarantine of one or more runs, ``landed`` has source_table and landed_at of all
    landed rows, ``reasons`` the rules of each table (source_table, quarantine_reason).
    """
    day = F.to_date("landed_at").alias("landing_day")
    once = rejects.groupBy("source_table", "landed_file", "landed_row", "quarantine_reason").agg(F.min("landed_at").alias("landed_at"))
    rejected = once.groupBy(day, "source_table", "quarantine_reason").agg(F.count(F.lit(1)).alias("_rejected"))
    days = landed.groupBy(day, "source_table").agg(F.count(F.lit(1)).alias("landed_rows"))
    rows = days.join(reasons, "source_table").join(rejected, ["landing_day", "source_table", "quarantine_reason"], "left")
    return rows.select(
        "landing_day", "source_table", "quarantine_reason", "landed_rows", F.coalesce("_rejected", F.lit(0)).alias("rejected_rows"),
        (F.coalesce("_rejected", F.lit(0)) / F.col("landed_rows")).alias("reject_share"),
    )
