"""Reading the landing area.

The copy job lands each source table under ``<root>/<table>/load=<stamp>/<file>``.
Two ways in:

* :func:`scan_landing` reads a table's landing folder: every Parquet file at
  any depth, columns matched by name against a declared schema (a column a
  file lacks reads as NULL), zero-byte files and ``_``/``.`` marker files
  skipped, and each row tagged with where it landed (``landed_file``,
  ``landed_row``, ``landed_at``) from the scan's file metadata. The landing
  position is what bronze's "first row" means.
* :func:`read_landed` reads a table that already carries those landing
  columns (a consolidated copy of the landing area), casting to the declared
  types.

Both are plain Parquet scans: filters and column pruning reach the reader.
"""

from __future__ import annotations

import datetime as _dt
import json
import re
from collections.abc import Iterable
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln import retail


def conform(df: DataFrame, schema: T.StructType, more: Iterable[Column] = ()) -> DataFrame:
    """Select ``schema``'s columns by name with its types, then ``more``; absent columns become NULL."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ],
        *more,
    )


def read_landed(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A landed table with its landing columns, in the declared column order and types.

    Columns that nobody declared follow as they are.
    """
    landed, schema = spark.read.parquet(path), retail.landed_schema(table)
    more = [F.col(f"`{c}`") for c in landed.columns if c not in schema.names]
    return conform(landed, schema, more)


LISTING_SCHEMA = "file_path string, table_name string, size_bytes bigint, modified_at timestamp_ntz"


def _root_uri(root: str) -> str:
    return root if "://" in root else "file://" + root


def _file_rows(filesystem, base: str, infos):
    import pandas as pd
    from pyarrow import fs as pafs

    rows = []
    for info in infos:
        if info.type != pafs.FileType.File:
            continue
        rel = info.path[len(base) + 1 :]
        mtime = info.mtime.astimezone(_dt.timezone.utc).replace(tzinfo=None) if info.mtime else None
        rows.append((rel, rel.split("/", 1)[0], int(info.size or 0), mtime))
    return pd.DataFrame(rows, columns=["file_path", "table_name", "size_bytes", "modified_at"])


def list_landing_files(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """The landing folder listing as a table: ``file_path`` (relative to ``root``), ``table_name``,
    ``size_bytes``, ``modified_at`` (UTC wall time); marker and zero-byte files included.

    Spark's file index leaves out empty and ``_``-prefixed files, so folders
    are listed through Arrow's filesystem layer (local, HDFS and object store
    URIs); no file is opened. The driver lists only the table folders and
    their batch folders (one per load); Spark tasks then list the files
    inside the batch folders in parallel, so the file listing itself never
    gathers on the driver.
    """
    from pyarrow import fs as pafs

    uri = _root_uri(root.rstrip("/"))
    filesystem, base = pafs.FileSystem.from_uri(uri)
    base = base.rstrip("/")
    shallow = []
    batch_dirs = []
    for table_dir in filesystem.get_file_info(pafs.FileSelector(base)):
        if table_dir.type != pafs.FileType.Directory:
            shallow.append(table_dir)
            continue
        for entry in filesystem.get_file_info(pafs.FileSelector(table_dir.path)):
            (batch_dirs if entry.type == pafs.FileType.Directory else shallow).append(entry)
    top = spark.createDataFrame(_file_rows(filesystem, base, shallow), LISTING_SCHEMA) if shallow else None
    if not batch_dirs:
        return top if top is not None else spark.createDataFrame([], LISTING_SCHEMA)

    def list_folders(batches):
        from pyarrow import fs as task_fs

        task_filesystem, task_base = task_fs.FileSystem.from_uri(uri)
        task_base = task_base.rstrip("/")
        for pdf in batches:
            for folder in pdf["folder"]:
                infos = task_filesystem.get_file_info(task_fs.FileSelector(folder, recursive=True))
                yield _file_rows(task_filesystem, task_base, infos)

    folders = spark.createDataFrame([(d.path,) for d in batch_dirs], "folder string")
    n = partitions or max(1, min(len(batch_dirs), spark.sparkContext.defaultParallelism * 4))
    listed = folders.repartition(n).mapInPandas(list_folders, LISTING_SCHEMA)
    return listed if top is None else listed.unionByName(top)


def undeclared_columns(spark: SparkSession, folder: str, declared: Iterable[str]) -> list[T.StructField]:
    """Columns that files under ``folder`` hold beyond the ``declared`` ones, by name.

    Tasks read the files' footers; the driver gets one row per column and type. A
    column stored with several types is an error: no single scan can read it.
    """

    def footers(batches):
        import pandas as pd
        import pyarrow.parquet as pq
        from pyarrow import fs as pafs
        from pyspark.sql.pandas.types import from_arrow_type

        for pdf in batches:
            found = set()
            for path in pdf["path"]:
                filesystem, name = pafs.FileSystem.from_uri(re.sub("^file:/+", "file:///", quote(path, safe="/:@=")))
                for field in pq.read_schema(name, filesystem=filesystem):
                    if field.name not in known:
                        column = T.StructType([T.StructField(field.name, from_arrow_type(field.type, prefer_timestamp_ntz=True))])
                        found.add((field.name, column.json()))
            yield pd.DataFrame(sorted(found), columns=["name", "column"])

    known = set(declared)
    # only names and sizes are read of these files
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).where("length > 0").select("path")
    rows = files.mapInPandas(footers, "name string, column string").distinct().orderBy("name").collect()
    names = [r.name for r in rows]
    if len(set(names)) < len(names):
        raise ValueError(f"columns stored with several types under {folder}: {sorted({n for n in names if names.count(n) > 1})}")
    return [T.StructType.fromJson(json.loads(r.column))[0] for r in rows]


def scan_landing(
    spark: SparkSession,
    root: str,
    table: str,
    schema: T.StructType | None = None,
) -> DataFrame | None:
    """All landed rows of ``table`` under ``<root>/<table>/``, tagged with their landing position.

    Returns None when the table has no folder or no rows, so a caller can
    skip it without failing. ``landed_file`` is the file path relative to ``root``;
    ``landed_row`` the 0-based row position inside that file; ``landed_at`` the
    file's modification time in UTC wall time. Where rows carry such columns
    themselves, those values stay. Columns that nobody declared follow at the end.
    """
    schema = schema or retail.SOURCE_SCHEMAS[table]
    root = root.rstrip("/")
    try:
        declared = schema.names
        more = undeclared_columns(spark, f"{root}/{table}", declared)
        schema = T.StructType([*schema.fields, *more])
        # with a declared schema nothing is inferred: an empty file has no
        # split and is skipped, and _/. marker files are never listed
        raw = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{root}/{table}")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
    rel = F.regexp_extract(F.col("_metadata.file_path"), r".*/(" + re.escape(table) + r"/.*)$", 1)
    position = {
        "landed_file": rel,
        "landed_row": F.col("_metadata.row_index").cast(T.LongType()),
        "landed_at": F.col("_metadata.file_modification_time").cast(T.TimestampNTZType()),
    }
    types = {"landed_file": "string", "landed_row": "bigint", "landed_at": "timestamp_ntz"}
    carried = {f.name: F.col(f.name).cast(types[f.name]) for f in more if f.name in position}
    extra = [f.name for f in more if f.name not in position]
    out = raw.select(
        *[F.col(f"`{c}`") for c in declared],
        *[(F.coalesce(carried[c], here) if c in carried else here).alias(c) for c, here in position.items()],
        *[F.col(f"`{c}`") for c in extra],
    )
    return None if out.isEmpty() else out


def scan_landing_area(spark: SparkSession, root: str, tables=retail.TABLES) -> dict[str, DataFrame]:
    """Scan every table's landing folder; tables with no files are left out."""
    out = {}
    for t in tables:
        df = scan_landing(spark, root, t)
        if df is not None:
            out[t] = df
    return out


def landing_summary(landed: dict[str, DataFrame]) -> DataFrame:
    """Per table: distinct files read, rows read, least and greatest ``landed_at``."""
    parts = [
        df.agg(
            F.count_distinct("landed_file").alias("files_read"),
            F.count(F.lit(1)).alias("rows_read"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        ).select(F.lit(t).alias("table_name"), "*")
        for t, df in landed.items()
    ]
    return _union_all(parts)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_by_name(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All Parquet files under ``folder`` (any depth) as one table, columns matched by name.

    Files written at different times may carry different column sets; a
    column a file lacks reads as NULL, and columns no file has are NULL too.
    """
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)


def read_batches_by_name(spark: SparkSession, folders, schema: T.StructType) -> DataFrame:
    """Landing batches whose column types drifted, read as one table with the declared types.

    A single scan cannot read a column stored as ``bigint`` in one batch and
    ``double`` in another. Each batch folder is read with its own stored
    types, cast by column name to ``schema`` (columns a batch lacks become
    NULL), and the batches are unioned. Use it for the batches that drifted;
    a plain declared-schema scan is cheaper for the rest.
    """
    parts = [conform(spark.read.parquet(folder), schema) for folder in folders]
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
