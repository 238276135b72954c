"""Parquet targets: replace, append, replace partitions, and snapshot tables.

Plain Parquet has no MERGE or DELETE, and a path cannot be overwritten by a
plan that reads it. Targets that are rewritten from themselves (upserts,
date replacement) are therefore kept as a :class:`SnapshotTable`: each commit
writes a new numbered snapshot folder in one job and readers take the newest
complete one. Tables whose rewrites never read the target (whole replacement,
partition replacement, appends) are plain Parquet folders.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself (staging, superseded snapshots)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def mark(spark: SparkSession, path: str) -> None:
    """Leave an empty file at ``path``."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the table at ``path`` with ``df`` in one write job.

    ``df`` must not read ``path`` (see :class:`SnapshotTable` for that case).
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def rebalanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by output partition before a partitioned write.

    The ``rebalance`` hint lets adaptive execution size the resulting files:
    small partitions are coalesced and a hot partition (one day holding a
    large share of the rows) is split over several tasks, instead of every
    task writing one small file per partition value.
    """
    return df.hint("rebalance", *partition_by)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                       rebalance: bool = True) -> None:
    """Overwrite only the partitions present in ``df``; other partitions stay.

    ``rebalance=False`` skips the regrouping shuffle for input that is already
    clustered by partition (such as a staged partitioned copy).
    """
    out = rebalanced(df, partition_by) if rebalance else df
    (out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by).parquet(path))


_SNAPSHOT = re.compile(r"^snapshot=(\d+)$")


class SnapshotTable:
    """A Parquet table kept as numbered snapshots below ``root``.

    ``commit(df)`` writes ``root/snapshot=<n+1>`` in one job; a snapshot
    counts once Spark's ``_SUCCESS`` marker is in it, so a job that dies
    mid-write leaves the previous snapshot current. Commits with an explicit
    ``version`` (a streaming batch id) are idempotent: a replayed version
    that is already complete is skipped. Superseded snapshots written by this
    object are removed, keeping ``keep`` of them.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 2):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep = keep
        self._written: list[str] = []

    def versions(self) -> list[int]:
        out = []
        for name in list_children(self.spark, self.root):
            m = _SNAPSHOT.match(name)
            if m and path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                out.append(int(m.group(1)))
        return sorted(out)

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def path(self, version: int) -> str:
        return f"{self.root}/snapshot={version:09d}"

    def read(self, version: int | None = None) -> DataFrame:
        v = self.current_version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no snapshot in {self.root}")
        return self.spark.read.parquet(self.path(v))

    def create(self, df: DataFrame) -> None:
        self.commit(df)

    def finish_staged(self, like: DataFrame) -> None:
        """Nothing to finish: a snapshot is either complete or not read."""

    def max_of(self, column: str, newest_partition_only: bool = False):
        from pyspark.sql import functions as F
        return self.read().agg(F.max(column)).first()[0]

    def upsert(self, increment: DataFrame, keys: Sequence[str], merge=None, **merge_options) -> int:
        """Commit ``read()`` upserted (or combined by ``merge``) with ``increment`` as the next snapshot; return its rows."""
        from pyspark.sql import Observation
        from pyspark.sql import functions as F

        from cohortflow.operators.merge import upsert
        obs = Observation("snapshot_upsert")
        merged = (merge or upsert)(self.read(), increment, keys, **merge_options)
        self.commit(merged.observe(obs, F.count(F.lit(1)).alias("rows")))
        return int(obs.get["rows"])

    def commit(self, df: DataFrame, version: int | None = None) -> int:
        if version is None:
            cur = self.current_version()
            version = 0 if cur is None else cur + 1
        elif version in self.versions():
            return version
        target = self.path(version)
        df.write.mode("overwrite").parquet(target)
        self._written.append(target)
        for old in self._written[:-self.keep]:
            remove_own(self.spark, old)
        self._written = self._written[-self.keep:]
        return version


class ChangeTable:
    """A Parquet table that stores the rows of each upsert and merges them when it is read.

    An upsert costs as much as its increment, whatever the table holds, so many small ones are cheap.
    ``read`` gives the row with the greatest ``order_by`` per key. An upsert counts once Spark's
    ``_SUCCESS`` marker is in its folder ``change=<n>``; one that was cut short is written anew by the next.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], order_by: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.order_by = order_by
        self._last: int | None = None

    def last_change(self) -> int:
        """The number of the newest complete upsert, -1 if there is none."""
        if self._last is None:
            names = [n for n in list_children(self.spark, self.root) if n.startswith("change=")]
            numbers = sorted((int(n.removeprefix("change=")) for n in names), reverse=True)
            self._last = next((n for n in numbers if path_exists(self.spark, f"{self.root}/change={n}/_SUCCESS")), -1)
        return self._last

    def exists(self) -> bool:
        return self.last_change() >= 0

    def _changes(self) -> DataFrame:
        from pyspark.sql import functions as F
        return self.spark.read.parquet(self.root).where(F.col("change") <= self.last_change()).drop("change")

    def read(self) -> DataFrame:
        from cohortflow.operators.dedupe import latest_per_key
        return latest_per_key(self._changes(), self.keys, self.order_by)

    def finish_staged(self, like: DataFrame) -> None:
        """Nothing to finish: an upsert is either complete or not read."""

    def max_of(self, column: str, newest_partition_only: bool = False):
        from pyspark.sql import functions as F
        return self._changes().agg(F.max(column)).first()[0]

    def create(self, df: DataFrame) -> None:
        self.upsert(df, self.keys, self.order_by)

    def upsert(self, increment: DataFrame, keys: Sequence[str], order_by: str, keep_ties: bool = False,
               null_safe: bool = True) -> int:
        """Store ``increment`` as the newest change; returns its rows, repeated keys included."""
        from pyspark.sql import Observation
        from pyspark.sql import functions as F
        if [*keys] != self.keys or order_by != self.order_by or keep_ties or not null_safe:
            raise ValueError(f"{self.root} keeps one row per {self.keys}, the latest by {self.order_by}")
        number = self.last_change() + 1
        obs = Observation("change")
        (increment.observe(obs, F.count(F.lit(1)).alias("rows"))
         .write.mode("overwrite").parquet(f"{self.root}/change={number}"))
        self._last = number
        return int(obs.get["rows"])


class PartitionedTable:
    """A Parquet table partitioned by one column whose value is fixed by the row's key.

    An upsert reads only the partitions the increment touches, merges them,
    stages the result and overwrites just those partitions (dynamic partition
    overwrite), so its cost follows the increment, not the table. This is
    correct only when a key can never move between partitions: the partition
    column is part of the key, or a function of it (for example the load day
    of an event id whose copies are identical).

    ``partition_expr`` derives the partition column when the rows do not
    carry it; the derived column is dropped again by :meth:`read`.
    """

    def __init__(self, spark: SparkSession, root: str, partition_col: str,
                 partition_expr=None, columns: Sequence[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_col = partition_col
        self.partition_expr = partition_expr
        self.columns = list(columns) if columns else None
        self._staged: set[str] = set()

    def exists(self) -> bool:
        """True once a first write has finished; partitions of one that was cut short do not count."""
        return path_exists(self.spark, f"{self.root}/_SUCCESS")

    def _with_partition(self, df: DataFrame) -> DataFrame:
        if self.partition_expr is None:
            return df
        return df.withColumn(self.partition_col, self.partition_expr)

    def _read_raw(self) -> DataFrame:
        return self.spark.read.option("basePath", self.root).parquet(self.root)

    def read(self) -> DataFrame:
        """The table's rows, in the column order it was given (derived column dropped)."""
        df = self._read_raw()
        if self.partition_expr is not None:
            df = df.drop(self.partition_col)
        return df.select(*self.columns) if self.columns else df

    def create(self, df: DataFrame) -> None:
        """Write the first rows. A run stopped half-way leaves no table, and the next one writes it anew."""
        replace_partitions(self._with_partition(df), self.root, [self.partition_col])
        mark(self.spark, f"{self.root}/_SUCCESS")

    def _stored(self, df: DataFrame) -> DataFrame:
        """``df`` with the partition column, as it is written."""
        columns = df.columns if self.partition_col in df.columns else df.columns + [self.partition_col]
        return self._with_partition(df).select(*columns)

    def finish_staged(self, like: DataFrame) -> None:
        """Finish every staged copy that an earlier run left complete but not moved over.

        Call it before reading the table's mark: partitions move one by one, so after a stop the
        newest may be in place while older ones are not. ``like`` has the table's columns.
        """
        names = set(list_children(self.spark, f"{self.root}/_staging"))
        for name in sorted(n for n in names if f"{n}.done" not in names and not n.endswith(".done")):
            if path_exists(self.spark, f"{self.root}/_staging/{name}/_SUCCESS"):
                self._copy_staged(name, self._stored(like).schema)

    def partition_values(self) -> list[str]:
        """Partition values present, as written in the folder names (NULL excluded)."""
        prefix = f"{self.partition_col}="
        return [n[len(prefix):] for n in list_children(self.spark, self.root)
                if n.startswith(prefix) and n != f"{prefix}__HIVE_DEFAULT_PARTITION__"]

    def max_of(self, column: str, newest_partition_only: bool = False):
        """The largest ``column`` value; with ``newest_partition_only`` only the newest
        partition is scanned (valid when the partition is the day of ``column``)."""
        from pyspark.sql import functions as F
        df = self._read_raw()
        values = self.partition_values()
        if newest_partition_only and values:
            df = df.where(F.col(self.partition_col) == F.lit(max(values)).cast(
                df.schema[self.partition_col].dataType))
        return df.agg(F.max(column)).first()[0]

    def upsert(self, increment: DataFrame, keys: Sequence[str], stage_key: str | None = None,
               merge=None, **merge_options) -> int:
        """Upsert ``increment`` on ``keys``, rewriting only the touched partitions.

        The merged partitions are first written completely to
        ``<root>/_staging/<stage_key>``, then copied over the live ones. The next
        upsert finishes a complete staged copy that a stopped run left behind, so
        a crash in the middle of the partition overwrite loses nothing. With a
        ``stage_key`` (a streaming batch id) an empty file ``<stage_key>.done``
        tells later replays that nothing is left to do, so each key is merged
        exactly once. Returns the number of rows written to the touched
        partitions (0 for a replay).
        ``merge(current, increment, keys, **merge_options)`` combines the touched
        partitions with the increment; it defaults to a plain upsert.
        """
        from pyspark.sql import functions as F

        from cohortflow.operators.merge import upsert

        self.finish_staged(increment)
        if stage_key is not None and path_exists(self.spark, f"{self.root}/_staging/{stage_key}.done"):
            return 0
        inc = self._stored(increment)
        schema = inc.schema
        name = stage_key or f"upsert-{uuid.uuid4().hex[:12]}"
        staging = f"{self.root}/_staging/{name}"
        self._staged.add(name)
        # The touched partition values are bounded by the calendar, not the data.
        touched = [r[0] for r in inc.select(self.partition_col).distinct().collect()]
        current = (self.spark.read.schema(schema).option("basePath", self.root).parquet(self.root)
                   if self.exists() else inc.where(F.lit(False)))
        values = [v for v in touched if v is not None]
        hit = F.col(self.partition_col).isin(values) if values else F.lit(False)
        if None in touched:
            hit = hit | F.col(self.partition_col).isNull()
        current = current.where(hit).select(*inc.columns)
        merged = (merge or upsert)(current, inc, keys, **merge_options)
        from pyspark.sql import Observation
        obs = Observation("partition_upsert")
        (rebalanced(merged.observe(obs, F.count(F.lit(1)).alias("rows")), [self.partition_col])
         .write.mode("overwrite").partitionBy(self.partition_col).parquet(staging))
        self._copy_staged(name, schema, keep_mark=stage_key is not None)
        return int(obs.get["rows"])

    def _copy_staged(self, name: str, schema, keep_mark: bool = True) -> None:
        """Overwrite the live partitions by the staged ones; a copy staged by an earlier run stays on disk."""
        staging = f"{self.root}/_staging/{name}"
        staged = self.spark.read.schema(schema).option("basePath", staging).parquet(staging)
        replace_partitions(staged.select(*schema.names), self.root, [self.partition_col], rebalance=False)
        mark(self.spark, f"{self.root}/_SUCCESS")
        if keep_mark:
            mark(self.spark, f"{staging}.done")
        if name in self._staged:
            remove_own(self.spark, staging)
            self._staged.remove(name)
