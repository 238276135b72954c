"""Upserts and replacements as DataFrame functions.

Each function returns the new contents of the target; writing it (as one job)
is the caller's choice, see ``cohortflow.sinks.tables``. Removing the rows an
increment supersedes is an anti-join against the increment's *keys* only, so
the shuffle carries key columns, and adaptive execution broadcasts the key
set when it is small at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from cohortflow.functions.columns import normalize_name, parse_day
from cohortflow.operators.dedupe import latest_per_key, latest_rows_per_key


def _key_condition(keys: Sequence[str], renamed: Sequence[str], null_safe: bool):
    cond = None
    for k, r in zip(keys, renamed):
        c = F.col(k).eqNullSafe(F.col(r)) if null_safe else (F.col(k) == F.col(r))
        cond = c if cond is None else cond & c
    return cond


def _by_key(target: DataFrame, increment: DataFrame, keys: Sequence[str], null_safe: bool, how: str) -> DataFrame:
    keys = list(keys)
    renamed = [f"__inc_{i}" for i in range(len(keys))]
    inc_keys = increment.select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)]).distinct()
    return target.join(inc_keys, _key_condition(keys, renamed, null_safe), how)


def drop_matching_keys(target: DataFrame, increment: DataFrame, keys: Sequence[str],
                       null_safe: bool = True) -> DataFrame:
    """Target rows whose key occurs in no increment row."""
    return _by_key(target, increment, keys, null_safe, "left_anti")


def keep_matching_keys(target: DataFrame, increment: DataFrame, keys: Sequence[str],
                       null_safe: bool = True) -> DataFrame:
    """Target rows whose key occurs in the increment."""
    return _by_key(target, increment, keys, null_safe, "left_semi")


def upsert(target: DataFrame, increment: DataFrame, keys: Sequence[str],
           order_by: str | None = None, keep_ties: bool = False,
           null_safe: bool = True) -> DataFrame:
    """Upsert ``increment`` into ``target`` on ``keys``.

    A matched target row is replaced whole (NULLs included), new keys are
    inserted and nothing is deleted. With ``order_by`` the increment is first
    reduced to the latest row per key (all rows tied on the latest value when
    ``keep_ties``). Without ``order_by`` no row is later than another, so an
    increment that repeats a key fails when the result is computed, unless
    ``keep_ties`` asks for all of its rows. ``null_safe=False`` compares keys with plain equality, so a
    key with a NULL part never matches and its row is inserted again.
    """
    if order_by is not None:
        increment = (latest_rows_per_key(increment, keys, order_by, null_safe) if keep_ties
                     else latest_per_key(increment, keys, order_by))
    elif not keep_ties:
        increment = _refuse_repeats(increment, keys, null_safe)
    increment = increment.select(*target.columns)
    return drop_matching_keys(target, increment, keys, null_safe).unionByName(increment)


def _refuse_repeats(increment: DataFrame, keys: Sequence[str], null_safe: bool) -> DataFrame:
    """``increment``, which fails when it is read if two of its rows match the same target row."""
    repeated = F.count(F.lit(1)).over(Window.partitionBy(*keys)) > 1
    if not null_safe:
        for k in keys:
            repeated = repeated & F.col(k).isNotNull()
    message = F.lit(f"the increment repeats a key of {', '.join(keys)}")
    return (increment.withColumn("__repeated", repeated)
            .where(F.when(F.col("__repeated"), F.raise_error(message).cast("boolean")).otherwise(F.lit(True))).drop("__repeated"))


def upsert_if_newer(target: DataFrame, increment: DataFrame, keys: Sequence[str],
                    order_by: str, null_safe: bool = True, skip_stored: bool = True) -> DataFrame:
    """Keep, per key, the rows with the greatest ``order_by`` of target and increment together.

    Whatever the arrival order, a stored row is replaced only by a newer one.
    Rows of the increment identical to stored rows are not added twice, so
    replaying an increment changes nothing. A caller that never merges an
    increment twice passes ``skip_stored=False``: repeated rows then all stay.
    """
    fresh = increment.select(*target.columns)
    combined = target.unionByName(_new_rows(fresh, target) if skip_stored else fresh)
    return latest_rows_per_key(combined, keys, order_by, null_safe)


def _new_rows(increment: DataFrame, target: DataFrame) -> DataFrame:
    """Increment rows that are not already stored (null-safe comparison of every column)."""
    cols = target.columns
    renamed = [f"__s_{i}" for i in range(len(cols))]
    stored = target.select(*[F.col(c).alias(r) for c, r in zip(cols, renamed)])
    return increment.join(stored, _key_condition(cols, renamed, True), "left_anti")


def reject_null(df: DataFrame, column: str) -> None:
    """Raise when any row of ``df`` has a NULL ``column``."""
    if df.where(F.col(column).isNull()).limit(1).count():
        raise ValueError(f"increment has rows with NULL {column}")


def replace_dates(target: DataFrame, increment: DataFrame, date_col: str = "date") -> DataFrame:
    """Replace every target date the increment carries; other dates stay.

    Increments with NULL dates are rejected. The increment's date set is
    bounded by the calendar, so Spark can broadcast it.
    """
    reject_null(increment, date_col)
    increment = increment.select(*target.columns)
    dates = increment.select(F.col(date_col).alias("__d")).distinct()
    kept = target.join(dates, F.col(date_col) == F.col("__d"), "left_anti")
    return kept.unionByName(increment)


def replace_by_key(target: DataFrame, increment: DataFrame, keys: Sequence[str],
                   null_safe: bool = True) -> DataFrame:
    """Drop target rows whose key occurs in the increment, then add every increment row.

    Keys may repeat on both sides; repeated increment rows are all kept.
    """
    increment = increment.select(*target.columns)
    return drop_matching_keys(target, increment, keys, null_safe).unionByName(increment)


def align_to(increment: DataFrame, schema: StructType, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Select the target's columns by name and cast them to the target's types.

    Extra increment columns drop; a target column missing from the increment
    raises. Text dates are parsed with ``date_format`` (NULL when they do not
    parse); other values use ``try_cast`` so a bad value becomes NULL.
    """
    have = set(increment.columns)
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise ValueError(f"increment lacks target columns: {missing}")
    cols = []
    for f in schema.fields:
        src = increment.schema[f.name].dataType
        if isinstance(f.dataType, DateType) and src.typeName() == "string":
            c = parse_day(F.col(f.name), date_format)
        elif src == f.dataType:
            c = F.col(f.name)
        else:
            c = F.col(f.name).try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return increment.select(*cols)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalize_name`; raise when two names collide."""
    new = [normalize_name(c) for c in df.columns]
    if len(set(new)) != len(new):
        dup = sorted({n for n in new if new.count(n) > 1})
        raise ValueError(f"column names collide after normalisation: {dup}")
    return df.toDF(*new)
