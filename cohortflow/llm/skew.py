"""Joins with groups of which one may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with more than one in so many rows is joined where its rows are.
PARTS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """``rows`` joined with the one row that ``groups`` has for their ``key``; others are left out.

    ``size`` is the column of ``groups`` that counts its rows among the ``total`` of ``rows``. No more
    than ``PARTS`` groups can hold over one in ``PARTS`` rows. Those few are broadcast, so their rows
    stay in the tasks that read them; only rows of smaller groups are shuffled by their key.
    """
    large = F.col(size) > total / PARTS
    hot = F.broadcast(groups.where(large).withColumn("is_hot", F.lit(True)))
    rest = rows.join(hot.select(key, "is_hot"), key, "left_anti")
    return rows.join(hot.drop("is_hot"), key).unionByName(rest.join(groups.where(~large), key))
