"""Deletion requests: every row of the requested devices leaves the stored tables and their archives."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cohortflow.session import run_dir
from cohortflow.sinks.tables import path_exists, remove_own, replace_partitions

#: Folder value of a missing partition value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"

#: Words of 64 bits in a filter of ids: some tens of megabytes at most, however many ids there are.
FILTER_WORDS = 1 << 20


@dataclass(frozen=True)
class DeviceTable:
    """A Parquet table whose rows name devices, partitioned by the date column ``day``.

    ``linked_id`` is another id of the device that may stand beside its advertising id. ``archive`` is the
    folder of the table's archived extracts, one JSON object a line, partitioned by ``load_date``.
    """

    name: str
    path: str
    day: str
    linked_id: str
    archive: str | None = None
    advertising_id: str = "advertising_id"

    @property
    def ids(self) -> tuple[str, str]:
        return self.advertising_id, self.linked_id


def _with_possible(rows: DataFrame, column: str, ids: DataFrame, name: str) -> DataFrame:
    """``rows`` with ``name``: true where ``column`` is among ``ids``, one column ``id``, and false for nearly all others.

    Every id sets one bit by its hash. The bits are sent to all tasks, so the rows stay where they are.
    """
    def place(value: str) -> tuple[Column, Column]:
        hashed = F.xxhash64(value)
        return F.pmod(hashed, F.lit(FILTER_WORDS)), F.shiftrightunsigned(hashed, 58).cast("int")

    word, bit = place("id")
    bits = (ids.select(word.alias("__word"), bit.alias("__bit")).groupBy("__word")
            .agg(F.bit_or(F.expr("shiftleft(1L, __bit)")).alias("__bits")))
    word, bit = place(column)
    is_set = F.col(column).isNotNull() & (F.getbit("__bits", bit) == 1)
    return (rows.join(F.broadcast(bits), word == F.col("__word"), "left")
            .withColumn(name, F.coalesce(is_set, F.lit(False))).drop("__word", "__bits"))


def ids_to_erase(rows: DataFrame, requested: DataFrame, table: DeviceTable) -> DataFrame:
    """``table_name, id_column, id``: the requested advertising ids, and the ids beside them in ``rows``."""
    asked = requested.toDF(table.advertising_id).dropna().distinct()
    possible = _with_possible(rows.select(*table.ids), table.advertising_id, asked.toDF("id"), "possible").where("possible")
    beside = possible.join(asked, table.advertising_id, "left_semi").select(table.linked_id)
    both = [(table.advertising_id, asked), (table.linked_id, beside.dropna().distinct())]
    return reduce(DataFrame.unionByName, [
        ids.select(F.lit(table.name).alias("table_name"), F.lit(column).alias("id_column"), F.col(column).alias("id"))
        for column, ids in both])


def _marked(rows: DataFrame, ids: DataFrame, table: DeviceTable, day: str) -> DataFrame:
    """``rows`` with ``is_erased``, true where one of the device's ids is among ``ids``.

    Only rows that may have such an id are shuffled to the ids, and then back to their ``day``.
    """
    found = [ids.where((F.col("table_name") == table.name) & (F.col("id_column") == column)).select("id")
             for column in table.ids]
    columns = rows.columns
    for number, column in enumerate(table.ids):
        rows = _with_possible(rows, column, found[number], f"possible_{number}")
    possible = F.col("possible_0") | F.col("possible_1")
    others = rows.where(~possible).select(*columns, F.lit(False).alias("is_erased"))
    checked = rows.where(possible)
    for number, column in enumerate(table.ids):
        checked = checked.join(found[number].toDF(f"erased_id_{number}"), F.col(column) == F.col(f"erased_id_{number}"), "left")
    hit = F.col("erased_id_0").isNotNull() | F.col("erased_id_1").isNotNull()
    return others.unionByName(checked.select(*columns, hit.alias("is_erased")).hint("rebalance", day))


def _rewrite(marked: DataFrame, columns: Sequence[str], path: str, day: str, form: str) -> list[Row]:
    """Overwrite the days of ``path`` that lose rows by the rows that stay; returns a row for each such day.

    What stays is written completely to a folder of its own first, since a table can't be read while it is
    overwritten. If the run stops in between, that folder remains. Rows are not regrouped by day, as each file
    that is read has rows of one day.
    """
    spark = marked.sparkSession
    lost = (marked.groupBy(day).agg(F.count(F.lit(1)).alias("rows_before"), F.count_if("is_erased").alias("rows_erased"))
            .where("rows_erased > 0").collect())
    if not lost:
        return lost
    days = [r[day] for r in lost]
    touched = F.col(day).isin([d for d in days if d is not None])
    if None in days:
        touched = touched | F.col(day).isNull()
    kept = marked.where(touched & ~F.col("is_erased")).select(*columns, day)
    staging = run_dir(spark, "erasure")
    gzip = {"compression": "gzip"} if form == "text" else {}
    kept.write.format(form).options(**gzip).partitionBy(day).save(staging)
    staged = spark.read.schema(kept.schema).format(form).load(staging)
    (staged.write.format(form).options(**gzip).mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(day).save(path))
    # A dynamic overwrite leaves partitions alone that it has no rows for.
    nothing = spark.createDataFrame([], kept.drop(day).schema)
    for r in lost:
        if r["rows_erased"] == r["rows_before"]:
            nothing.write.format(form).mode("overwrite").save(f"{path}/{day}={NO_VALUE if r[day] is None else r[day]}")
    remove_own(spark, staging)
    return lost


def _with_day(rows: DataFrame, day: str) -> DataFrame:
    """Partition values are read as text where all are missing."""
    return rows.withColumn(day, F.col(day).cast("date"))


def erase_devices(spark: SparkSession, requested: DataFrame, tables: Sequence[DeviceTable], ids_path: str) -> DataFrame:
    """Erase the devices of ``requested``, one column of advertising ids, from ``tables`` and their archives.

    A row goes if it has a requested advertising id, or a linked id that stands beside one in any row of the
    same table. Links go no further. NULL ids match nothing; ids compare exactly; repeated rows all go. Days
    that lose nothing are not written. Returns ``table_name, date, rows_before, rows_erased`` for each day of a
    table that lost rows; rows without a date form one group.

    The ids are first stored in ``ids_path``, as the rows that link them are among those erased. A run that
    was stopped can be repeated with the same folder and erases what is left. Delete the folder afterwards.
    """
    def stored(table: DeviceTable) -> DataFrame:
        return _with_day(spark.read.option("basePath", table.path).parquet(table.path), table.day)

    if not path_exists(spark, f"{ids_path}/_SUCCESS"):
        found = reduce(DataFrame.unionByName, [ids_to_erase(stored(t), requested, t) for t in tables])
        found.write.mode("overwrite").parquet(ids_path)
    ids = spark.read.parquet(ids_path)

    report = []
    for table in tables:
        if table.archive:
            lines = _with_day(spark.read.text(table.archive), "load_date")
            fields = F.from_json("value", ", ".join(f"`{c}` string" for c in table.ids))
            _rewrite(_marked(lines.select("value", "load_date", fields.alias("f")).select("value", "load_date", "f.*"),
                             ids, table, "load_date"), ["value"], table.archive, "load_date", "text")
        rows = stored(table)
        columns = [c for c in rows.columns if c != table.day]
        report += [(table.name, r[table.day], r["rows_before"], r["rows_erased"])
                   for r in _rewrite(_marked(rows, ids, table, table.day), columns, table.path, table.day, "parquet")]
    return spark.createDataFrame(report, "table_name string, date date, rows_before bigint, rows_erased bigint")
