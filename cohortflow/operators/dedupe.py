"""Reduce change feeds and redeliveries to their current rows.

Everything here is an aggregation (with map-side partial aggregation) or a
semi-join, never a window over the key: a hot key that holds a large share of
the rows is then combined before the shuffle instead of buffered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.session import materialize

#: Replaced keys up to this number are sent to every task instead of shuffling the rows to them.
FEW_KEYS = 100_000


def one_per_id(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per ``key`` where copies of a key are identical rows.

    Because copies are whole-row duplicates, a hash ``distinct`` over the
    (already projected) columns gives one row per key. It plans as a hash
    aggregate with map-side combining; ``dropDuplicates([key])`` would need
    ``first()`` over every other column, which Spark runs as a sort-based
    aggregate. ``key`` names the identity the caller relies on.
    """
    if key not in df.columns:
        raise ValueError(f"{key} is not a column")
    return df.distinct()


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """The row with the greatest ``order_by`` per key (one row per key).

    Implemented as ``max(struct(order_by, *others))`` per key, which Spark
    aggregates partially on the map side. Rows equal in key and ``order_by``
    must be copies (otherwise the greatest remaining column values win).
    Rows with a NULL ``order_by`` lose to any non-NULL one.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c != order_by]
    packed = F.max(F.struct(F.col(order_by).alias("__o"), *[F.col(c) for c in others])).alias("__m")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, F.col("__m.__o").alias(order_by),
                      *[F.col(f"__m.{c}").alias(c) for c in others]).select(*df.columns)


def latest_rows_per_key(df: DataFrame, keys: Sequence[str], order_by: str,
                        null_safe: bool = True) -> DataFrame:
    """Every row whose ``order_by`` equals the greatest of its key (ties all kept).

    NULL key parts match each other when ``null_safe``. The greatest value per
    key is a partial aggregation; the rows are then selected with a semi-join,
    which adaptive execution can split when one key is hot.
    """
    keys = list(keys)
    renamed = [f"__k{i}" for i in range(len(keys))]
    marks = (df.groupBy(*keys).agg(F.max(order_by).alias("__latest"))
               .toDF(*renamed, "__latest"))
    cond = None
    for k, r in zip(keys, renamed):
        c = F.col(k).eqNullSafe(F.col(r)) if null_safe else (F.col(k) == F.col(r))
        cond = c if cond is None else cond & c
    cond = cond & (F.col(order_by) == F.col("__latest"))
    return df.join(marks, cond, "left_semi")


def drop_replaced_rows(df: DataFrame, keys: Sequence[str], order_by: str, null_safe: bool = True) -> DataFrame:
    """The rows of :func:`latest_rows_per_key`, for feeds of which few keys have several ``order_by`` values.

    Those keys are found first, which takes a job. Where they are few, all other columns of ``df`` stay where
    they are instead of being shuffled by key.
    """
    renamed = [f"__k{i}" for i in range(len(keys))]
    replaced = materialize(df.groupBy(*keys).agg(F.max(order_by).alias("__latest"), F.min(order_by).alias("__first"))
                           .where("__first < __latest").drop("__first").toDF(*renamed, "__latest"))
    if replaced.count() > FEW_KEYS:
        return latest_rows_per_key(df, keys, order_by, null_safe)
    older = F.col(order_by) < F.col("__latest")
    rows = df.where(F.col(order_by).isNotNull())
    for k, r in zip(keys, renamed):
        older = older & F.col(k).eqNullSafe(F.col(r))
        if not null_safe:
            rows = rows.where(F.col(k).isNotNull())
    return rows.join(F.broadcast(replaced), older, "left_anti")
