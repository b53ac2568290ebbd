"""Row-level quality checks and the runner that chains them.

A check marks rows as bad and names a reason. Checks run in a fixed order and
a row takes the reason of the first check it fails; later checks only see the
survivors of earlier ones. :func:`annotate` applies a list of checks to a
DataFrame and adds one ``quarantine_reason`` column (NULL for good rows), so
the good/bad split of every check is two filters over one DataFrame and
``good + bad == input`` always holds.

Scale notes
-----------
* Per-row checks are plain Catalyst predicates; they fuse into the scan's
  whole-stage-codegen projection.
* :class:`Duplicates` never sorts a whole key group inside one task (a window
  partitioned by the key would, and one hot key could hold a third of all
  rows). It finds the first position of each repeated key with a partial + final
  aggregation (map-side combine absorbs hot keys), then joins these few keys
  back. While they are small, Spark broadcasts them and no row moves; beyond
  that, AQE splits a hot key's rows.
* :class:`ReferentialIntegrity` left-joins the child to the *distinct* parent
  keys, so no child row is multiplied; AQE broadcasts the key set when it is
  small and splits skewed child partitions (a guest account) when it is not.
  With the few keys without a parent written beforehand (:meth:`ReferentialIntegrity.looked_up`),
  Spark broadcasts those, and the child's rows stay where they are.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions.values import (
    EMAIL_PATTERN,
    as_utc_wall_time,
    missing,
    nan_to_null,
    ntz_literal,
    py_list_text,
)

REASON = "quarantine_reason"
LANDING_ORDER = ("landed_file", "landed_row")

# Columns added to rejected rows, in this order.
TAG_COLUMNS = ("source_table", REASON, "quarantined_at", "pipeline_layer")


class Check:
    """Base class: a named rule that flags bad rows with one reason text."""

    name: str = "check"

    def applies(self, df: DataFrame) -> bool:
        return True

    def reason(self, df: DataFrame) -> str:
        raise NotImplementedError

    def flag(self, df: DataFrame, alive: Column, out: str) -> DataFrame:
        """Return ``df`` plus a non-null boolean column ``out`` (True = bad).

        ``alive`` is true for rows that passed every earlier check.
        """
        return df.withColumn(out, F.coalesce(self.predicate(df), F.lit(False)))

    def predicate(self, df: DataFrame) -> Column:
        raise NotImplementedError


def _require(df: DataFrame, names: Sequence[str], check: str) -> None:
    absent = [n for n in names if n not in df.columns]
    if absent:
        raise ValueError(f"{check}: column(s) {absent} not in {df.columns}")


@dataclass(frozen=True)
class NullIds(Check):
    """Reject rows whose id is missing (NULL, or NaN in a float column)."""

    id_column: str
    name: str = "null_ids"

    def reason(self, df: DataFrame) -> str:
        return f"NULL value in {self.id_column}"

    def predicate(self, df: DataFrame) -> Column:
        _require(df, [self.id_column], self.name)
        return missing(df, self.id_column)


@dataclass(frozen=True)
class Duplicates(Check):
    """Keep the first row per key in ``order``; reject every later row of the key.

    NULL keys equal each other. ``order`` must identify rows (the landing
    position ``(landed_file, landed_row)`` does); "first" is the least
    position, compared as bytes for text. Only rows alive at this check take
    part, so a row rejected earlier (e.g. for a NULL id) never counts as first.
    With ``keep_last`` the greatest position is kept instead (latest landed
    version wins).
    """

    key_columns: tuple[str, ...]
    order: tuple[str, ...] = LANDING_ORDER
    keep_last: bool = False
    name: str = "duplicates"

    def reason(self, df: DataFrame) -> str:
        return f"DUPLICATE on {py_list_text(self.key_columns)}"

    def flag(self, df: DataFrame, alive: Column, out: str) -> DataFrame:
        _require(df, [*self.key_columns, *self.order], self.name)
        keys = [nan_to_null(df, k) for k in self.key_columns]
        names = [f"{out}_k{i}" for i in range(len(keys))]
        position = F.struct(*[F.col(c) for c in self.order])
        repeated = (
            df.where(alive)
            .select(*[k.alias(n) for k, n in zip(keys, names)], position.alias(f"{out}_pos"))
            .groupBy(*names)
            .agg((F.max if self.keep_last else F.min)(f"{out}_pos").alias(f"{out}_kept"), F.count(F.lit(1)).alias(f"{out}_n"))
            .where(F.col(f"{out}_n") > 1)
        )
        same_key = functools.reduce(operator.and_, [k.eqNullSafe(F.col(n)) for k, n in zip(keys, names)])
        other = F.col(f"{out}_kept").isNotNull() & (position != F.col(f"{out}_kept"))
        return df.join(repeated, same_key, "left").select(*[F.col(c) for c in df.columns], (alive & other).alias(out))


@dataclass(frozen=True)
class RequiredFields(Check):
    """Reject rows with any required field missing; '' and blanks are not missing."""

    fields: tuple[str, ...]
    name: str = "required_fields"

    def reason(self, df: DataFrame) -> str:
        return f"NULL value in required fields {py_list_text(self.fields)}"

    def predicate(self, df: DataFrame) -> Column:
        _require(df, self.fields, self.name)
        return functools.reduce(operator.or_, [missing(df, f) for f in self.fields])


@dataclass(frozen=True)
class EmailFormat(Check):
    """Reject rows whose e-mail is missing or not well-formed; skipped if the column is absent."""

    column: str = "email"
    name: str = "email_format"

    def applies(self, df: DataFrame) -> bool:
        return self.column in df.columns

    def reason(self, df: DataFrame) -> str:
        return "Invalid email format"

    def predicate(self, df: DataFrame) -> Column:
        ok = F.col(self.column).cast(T.StringType()).rlike(EMAIL_PATTERN)
        return ~F.coalesce(ok, F.lit(False))


@dataclass(frozen=True)
class PositiveValues(Check):
    """Reject rows with any listed field <= 0. NULL and NaN pass; absent fields are ignored."""

    fields: tuple[str, ...]
    name: str = "positive_values"

    def present(self, df: DataFrame) -> list[str]:
        return [f for f in self.fields if f in df.columns]

    def applies(self, df: DataFrame) -> bool:
        return bool(self.present(df))

    def reason(self, df: DataFrame) -> str:
        return f"Non-positive value in {py_list_text(self.present(df))}"

    def predicate(self, df: DataFrame) -> Column:
        return functools.reduce(
            operator.or_, [F.coalesce(F.col(f) <= 0, F.lit(False)) for f in self.present(df)]
        )


@dataclass(frozen=True)
class NoFutureDates(Check):
    """Reject rows with any listed date later than ``as_of`` (UTC wall time).

    NULL passes and exactly ``as_of`` passes. Text that is not a timestamp
    raises (ANSI mode) and fails the run, unless ``reject_unparseable`` is set:
    then such a row is rejected with this check's reason. Absent fields are
    ignored.
    """

    fields: tuple[str, ...]
    as_of: object = None
    reject_unparseable: bool = False
    name: str = "future_dates"

    def present(self, df: DataFrame) -> list[str]:
        return [f for f in self.fields if f in df.columns]

    def applies(self, df: DataFrame) -> bool:
        return bool(self.present(df))

    def reason(self, df: DataFrame) -> str:
        return f"Future date in {py_list_text(self.present(df))}"

    def predicate(self, df: DataFrame) -> Column:
        if self.as_of is None:
            raise ValueError("NoFutureDates needs an as_of time, fixed once per run")
        limit = ntz_literal(self.as_of)
        preds = []
        for f in self.present(df):
            if self.reject_unparseable and isinstance(df.schema[f].dataType, T.StringType):
                parsed = F.try_to_timestamp(F.col(f)).cast(T.TimestampNTZType())
                preds.append(F.col(f).isNotNull() & F.coalesce(parsed > limit, F.lit(True)))
            else:
                preds.append(F.coalesce(as_utc_wall_time(df, f) > limit, F.lit(False)))
        return functools.reduce(operator.or_, preds)


@dataclass(frozen=True)
class ReferentialIntegrity(Check):
    """Reject rows whose foreign key is NULL or not among the parent's non-null keys.

    Skipped when no parent is supplied; an empty parent rejects every row.
    """

    fk_column: str
    parent: DataFrame | None = field(default=None, compare=False, hash=False)
    parent_column: str = ""
    name: str = "referential_integrity"
    unmatched: DataFrame | None = field(default=None, compare=False, hash=False)

    def applies(self, df: DataFrame) -> bool:
        return self.parent is not None

    def reason(self, df: DataFrame) -> str:
        return f"{self.fk_column} not found in {self.parent_column or self.fk_column}"

    def looked_up(self, df: DataFrame, save: Callable[[DataFrame], DataFrame]) -> ReferentialIntegrity:
        """The same check with the keys of ``df`` that have no parent found now; ``save`` writes them and reads them back."""
        _require(df, [self.fk_column], self.name)
        keys = parent_keys(df, self.fk_column, alias="fk")
        known = parent_keys(self.parent, self.parent_column or self.fk_column, alias="pk")
        return replace(self, unmatched=save(keys.join(known, F.col("fk") == F.col("pk"), "left_anti")))

    def flag(self, df: DataFrame, alive: Column, out: str) -> DataFrame:
        _require(df, [self.fk_column], self.name)
        if self.unmatched is not None:
            key = nan_to_null(df, self.fk_column)
            joined = df.join(self.unmatched.select(F.col("fk").alias(f"{out}_fk")), key == F.col(f"{out}_fk"), "left")
            return joined.select(*[F.col(c) for c in df.columns], (key.isNull() | F.col(f"{out}_fk").isNotNull()).alias(out))
        pc = self.parent_column or self.fk_column
        keys = parent_keys(self.parent, pc, alias=f"{out}_pk").withColumn(f"{out}_hit", F.lit(True))
        joined = df.join(keys, nan_to_null(df, self.fk_column) == F.col(f"{out}_pk"), "left")
        return joined.select(
            *[F.col(c) for c in df.columns], F.col(f"{out}_hit").isNull().alias(out)
        )


def parent_keys(parent: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Distinct non-null (and non-NaN) key values of a parent table, as one column."""
    name = alias or column
    return (
        parent.select(nan_to_null(parent, column).alias(name))
        .where(F.col(name).isNotNull())
        .distinct()
    )


def annotate(df: DataFrame, checks: Sequence[Check], reason_col: str = REASON) -> DataFrame:
    """Apply ``checks`` in order; add ``reason_col`` with the first failing check's reason.

    Checks that do not apply (their column or parent is absent) are skipped.
    """
    if reason_col in df.columns:
        raise ValueError(f"input already has a column named {reason_col!r}")
    active = [c for c in checks if c.applies(df)]
    base_cols = list(df.columns)
    flags: list[str] = []
    reasons: list[str] = []
    out = df
    for i, check in enumerate(active):
        reasons.append(check.reason(df))
        alive = functools.reduce(operator.and_, [~F.col(f) for f in flags], F.lit(True))
        flag = f"__bad{i}"
        out = check.flag(out, alive, flag)
        flags.append(flag)
    reason = F.lit(None).cast(T.StringType())
    if flags:
        chain = F.when(F.col(flags[0]), F.lit(reasons[0]))
        for f, r in zip(flags[1:], reasons[1:]):
            chain = chain.when(F.col(f), F.lit(r))
        reason = chain
    return out.select(*[F.col(c) for c in base_cols], reason.alias(reason_col))


def reasons_of(df: DataFrame, checks: Sequence[Check]) -> list[tuple[str, str]]:
    """``(check name, reason text)`` of each check that applies to ``df``, in order."""
    return [(c.name, c.reason(df)) for c in checks if c.applies(df)]


def split(annotated: DataFrame, reason_col: str = REASON) -> tuple[DataFrame, DataFrame]:
    """``(good, bad)`` of an annotated DataFrame; good rows lose the reason column."""
    good = annotated.where(F.col(reason_col).isNull()).drop(reason_col)
    bad = annotated.where(F.col(reason_col).isNotNull())
    return good, bad


def tag_rejects(
    bad: DataFrame, source_table: str, layer: str, quarantined_at, reason_col: str = REASON
) -> DataFrame:
    """Add the quarantine tags to rejected rows, after the row's own columns."""
    for name in TAG_COLUMNS:
        if name != reason_col and name in bad.columns:
            raise ValueError(f"rejected rows already have a column named {name!r}")
    cols = [c for c in bad.columns if c != reason_col]
    return bad.select(
        *cols,
        F.lit(source_table).alias("source_table"),
        F.col(reason_col).alias(REASON),
        ntz_literal(quarantined_at).alias("quarantined_at"),
        F.lit(layer).alias("pipeline_layer"),
    )


def first_rows(
    df: DataFrame, key_columns: Sequence[str], order: Sequence[str] = LANDING_ORDER, keep_last: bool = False
) -> DataFrame:
    """One row per non-missing key: the row with the least ``order`` position.

    The kept side of ``annotate(df, [NullIds(k), Duplicates((k,))])`` in one
    aggregation: ``min_by`` over the whole row is combined map-side, so hot
    keys shrink before the shuffle and no group is ever sorted in one task.
    """
    cols = list(df.columns)
    not_missing = functools.reduce(operator.and_, [~missing(df, k) for k in key_columns])
    return (
        df.where(not_missing)
        .groupBy(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(key_columns)])
        .agg((F.max_by if keep_last else F.min_by)(F.struct(*cols), F.struct(*order)).alias("__row"))
        .select(*[F.col(f"__row.{c}").alias(c) for c in cols])
    )


def latest_rows(
    df: DataFrame,
    key_columns: Sequence[str],
    version: Sequence[str] = ("updated_at", "landed_file", "landed_row"),
) -> DataFrame:
    """One row per non-missing key: the row with the greatest ``version``.

    Struct comparison puts NULL first, so a NULL ``updated_at`` counts as
    oldest and ties on it fall to the later landing position.
    """
    cols = list(df.columns)
    not_missing = functools.reduce(operator.and_, [~missing(df, k) for k in key_columns])
    return (
        df.where(not_missing)
        .groupBy(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(key_columns)])
        .agg(F.max_by(F.struct(*cols), F.struct(*version)).alias("__row"))
        .select(*[F.col(f"__row.{c}").alias(c) for c in cols])
    )


def passing(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Rows that pass every check, without computing reasons.

    Per-row checks become one filter; the referential check becomes a left
    semi join to the parent's distinct keys (no row multiplied, NULL keys
    never kept). Order-dependent checks fall back to :func:`annotate`.
    """
    active = [c for c in checks if c.applies(df)]
    if any(not (isinstance(c, ReferentialIntegrity) or type(c).flag is Check.flag) for c in active):
        good, _ = split(annotate(df, checks))
        return good
    out = df
    preds = [~F.coalesce(c.predicate(df), F.lit(False)) for c in active if not isinstance(c, ReferentialIntegrity)]
    if preds:
        out = out.where(functools.reduce(operator.and_, preds))
    for c in active:
        if isinstance(c, ReferentialIntegrity):
            keys = parent_keys(c.parent, c.parent_column or c.fk_column, alias="__pk")
            out = out.join(keys, nan_to_null(df, c.fk_column) == F.col("__pk"), "left_semi")
    return out
