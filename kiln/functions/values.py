"""Column expressions shared by the checks and the marts.

Everything here builds JVM-side Catalyst expressions, so the checks fuse into
one whole-stage-codegen projection; no Python runs per row.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Well-formed e-mail: the whole value is one or more letters or digits of any
# script, '_', '.' or '-'; '@'; one or more of the same; '.'; one or more
# letters, digits or '_'; optionally one final line feed. Nothing is trimmed.
EMAIL_PATTERN = r"\A[\p{L}\p{N}_.-]+@[\p{L}\p{N}_.-]+\.[\p{L}\p{N}_]+\n?\z"

# The same rule in RE2 syntax (DuckDB's regexp_full_match), used by the SQL
# that states what the e-mail checks return.
EMAIL_PATTERN_RE2 = r"[\p{L}\p{N}_.-]+@[\p{L}\p{N}_.-]+\.[\p{L}\p{N}_]+\n?"

_FLOATING = (T.FloatType, T.DoubleType)


def field_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def missing(df: DataFrame, name: str) -> Column:
    """True when the value is absent: SQL NULL, or NaN in a float/double column."""
    c = F.col(name)
    if isinstance(field_type(df, name), _FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nan_to_null(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into NULL (float/double only), so NaN keys never match."""
    c = F.col(name)
    if isinstance(field_type(df, name), _FLOATING):
        return F.when(F.isnan(c), F.lit(None).cast(field_type(df, name))).otherwise(c)
    return c


def py_list_text(names: Sequence[str]) -> str:
    """Python list form of column names, as it appears in reason texts: ['a', 'b']."""
    return "[" + ", ".join(repr(str(n)) for n in names) + "]"


def ntz_literal(value: _dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal for a UTC wall time (naive datetime or ISO text)."""
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.lit(value).cast(T.TimestampNTZType())


def as_utc_wall_time(df: DataFrame, name: str) -> Column:
    """A date-like column as TIMESTAMP_NTZ in UTC wall time.

    Strings are parsed as ISO-8601, a zone offset in them counts; with ANSI mode on, text that is not a
    timestamp raises and fails the run rather than being silently passed.
    Zoned timestamps are converted through the session zone, which
    :mod:`kiln.session` pins to UTC.
    """
    dtype = field_type(df, name)
    c = F.col(name)
    if isinstance(dtype, T.TimestampNTZType):
        return c
    if isinstance(dtype, T.StringType):
        return F.to_timestamp(c).cast(T.TimestampNTZType())
    return c.cast(T.TimestampNTZType())


def calendar_day(c: Column | str) -> Column:
    """Calendar day of a UTC wall-time timestamp."""
    return F.to_date(F.col(c) if isinstance(c, str) else c)


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a UTC wall-time timestamp."""
    return F.trunc(calendar_day(c), "month")


def batch_of(landed_file: Column | str = "landed_file") -> Column:
    """Landing batch of a landed file: the path text before its last '/'."""
    c = F.col(landed_file) if isinstance(landed_file, str) else landed_file
    return F.regexp_extract(c, r"^(.*)/[^/]*$", 1)


def mean_of(total: Column, n: Column) -> Column:
    """Mean as DOUBLE from an exact sum and a non-null count; NULL when n is 0."""
    return F.when(n > 0, total.cast(T.DoubleType()) / n.cast(T.DoubleType()))
