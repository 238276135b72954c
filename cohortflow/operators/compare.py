"""Find where two copies of a table differ without comparing every row.

Each day of either side is first summed up in a few numbers that do not depend on the order of its
rows. Only the days whose numbers differ are then compared row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.merge import keep_matching_keys


def day_checksums(df: DataFrame, date_col: str = "date") -> DataFrame:
    """``date_col, rows, checksum``: equal for equal rows in whatever order, NULLs told apart by column."""
    columns = [F.col(c) for c in sorted(df.columns)]
    row = F.xxhash64(*columns, *[c.isNull() for c in columns]).cast("decimal(20)")
    return df.groupBy(date_col).agg(F.count(F.lit(1)).alias("rows"), F.sum(row).alias("checksum"))


def differing_days(source: DataFrame, target: DataFrame, date_col: str = "date") -> DataFrame:
    """The days on which the row counts or checksums of both sides differ, or that one side lacks."""
    sides = [day_checksums(df, date_col).select(date_col, F.struct("rows", "checksum").alias("sum")) for df in (source, target)]
    both = sides[0].unionByName(sides[1]).groupBy(date_col).agg(
        F.count(F.lit(1)).alias("sides"), F.min("sum").alias("least"), F.max("sum").alias("most"))
    return both.where((F.col("sides") < 2) | (F.col("least") != F.col("most"))).select(date_col)


def compare_by_day(source: DataFrame, target: DataFrame, measure: str, date_col: str = "date") -> DataFrame:
    """One row per day on which a row of either side has no equal row on the other.

    Rows are equal if all columns of ``source`` are, NULLs included. ``source_rows`` and ``target_rows``
    count all rows of the day, ``only_in_source`` and ``only_in_target`` those without an equal; a row
    that one side merely repeats has one. ``<measure>_gap`` is the source's sum less the target's.
    """
    target = target.select(*source.columns)
    days = differing_days(source, target, date_col)
    counted = [keep_matching_keys(df, days, [date_col]).select("*", F.lit(a).alias("in_source"), F.lit(b).alias("in_target"))
               for df, a, b in ((source, 1, 0), (target, 0, 1))]
    # Equal rows of both sides meet in one group, combined before the shuffle.
    rows = counted[0].unionByName(counted[1]).groupBy(*source.columns).agg(
        F.sum("in_source").alias("in_source"), F.sum("in_target").alias("in_target"))
    alone = [F.sum(F.when(F.col(other) == 0, F.col(own)).otherwise(0)).alias(name) for own, other, name in (
        ("in_source", "in_target", "only_in_source"), ("in_target", "in_source", "only_in_target"))]
    gap = F.sum(F.coalesce(F.col(measure), F.lit(0)) * (F.col("in_source") - F.col("in_target")))
    return (rows.groupBy(date_col).agg(F.sum("in_source").alias("source_rows"), F.sum("in_target").alias("target_rows"),
                                       *alone, gap.alias(f"{measure}_gap"))
            .where("only_in_source + only_in_target > 0"))
