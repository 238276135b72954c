"""Source databases and catalogs: scan a query's result, list a schema's tables.

A source database is read with Spark's JDBC source. For a large table, give a
numeric or date ``partition_column`` with its bounds so that
``num_partitions`` tasks read disjoint ranges in parallel; a plain query is
read by a single task. Filters written on the returned DataFrame are pushed
into the database's ``WHERE`` clause.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, query: str, properties: dict | None = None) -> DataFrame:
    """The result of ``query`` on the database at ``url`` (one task)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_table_partitioned(spark: SparkSession, url: str, table: str, partition_column: str,
                           lower_bound, upper_bound, num_partitions: int,
                           properties: dict | None = None) -> DataFrame:
    """A whole table read by ``num_partitions`` tasks over ranges of ``partition_column``."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", partition_column)
              .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
              .option("numPartitions", str(num_partitions)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def catalog_tables(spark: SparkSession, database: str | None = None,
                   include_temporary: bool = False) -> dict[str, DataFrame]:
    """Every table of a catalog database (the current one by default), by name."""
    tables = spark.catalog.listTables(database) if database else spark.catalog.listTables()
    out = {}
    for t in tables:
        if t.isTemporary and not include_temporary:
            continue
        qualified = t.name if t.isTemporary or not t.namespace else f"{'.'.join(t.namespace)}.{t.name}"
        out[t.name] = spark.table(qualified)
    return out
