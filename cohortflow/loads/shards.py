"""Per-device ad revenue shards loaded into one table partitioned by report date and app."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortflow.functions.columns import clean_app_name, shard_name
from cohortflow.loads.restatement import read_partitioned
from cohortflow.operators.dedupe import latest_rows_per_key
from cohortflow.sinks.tables import replace_partitions
from cohortflow.session import use_utc
from cohortflow.sources.payloads import with_shard_fields
from cohortflow.sources.tables import Tables

SHARD_PARTITIONS = ("dataset_date", "app")


def load_revenue_shards(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Write shard rows partitioned by ``dataset_date`` and ``appkey``; return the table.

    Folders are named by ``app``, the key after an underscore: an empty name would be read as NULL.
    A reload of a (date, app) replaces every row it held before, including
    parts that are no longer delivered; other partitions stay.
    """
    out = with_shard_fields(rows)
    schema: StructType = out.schema
    bad = out.where(F.col("dataset_date").isNull() | F.col("appkey").isNull())
    if bad.limit(1).count():
        raise ValueError("shard names without a date or app key cannot be placed")
    replace_partitions(out.withColumn("app", F.concat(F.lit("_"), "appkey")), root, list(SHARD_PARTITIONS))
    return read_partitioned(spark, root, schema)


def read_csv_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read gzip CSV shards (one header row each) with a fixed schema, keeping each row's shard.

    The shard name is the file name without its extensions; a file whose
    header disagrees with the schema fails the read instead of binding
    columns by position.
    """
    df = (spark.read.schema(schema).option("header", "true").option("enforceSchema", "false")
          .option("mode", "FAILFAST").csv(path))
    name = F.regexp_replace(F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"),
                                                   F.lit("%2B"))), r"(\.csv)?(\.gz)?$", "")
    return df.withColumn("shard_name", name)


def revenue_shard_gaps(url_lists: DataFrame, rows: DataFrame) -> DataFrame:
    """Shards that are listed but not loaded, or loaded but no longer listed.

    The latest answers of each app and report date list one shard for every URL. Returns ``shard_name``,
    ``state`` (``not_loaded`` or ``not_listed``), and the ``rows`` and ``revenue`` loaded from it.
    """
    latest = latest_rows_per_key(url_lists, ["app_key", "report_date"], "fetched_at")
    listed = (latest.select("report_date", "app_name", F.posexplode("urls").alias("part", "url"))
              .select(shard_name("report_date", clean_app_name("app_name"), "part").alias("listed_name")).distinct())
    loaded = rows.groupBy("shard_name").agg(F.count(F.lit(1)).alias("rows"), F.sum("revenue").alias("revenue"))
    missing = F.col("shard_name").isNull()
    return (loaded.join(listed, F.col("shard_name") == F.col("listed_name"), "full")
            .where(missing | F.col("listed_name").isNull())
            .select(F.coalesce("shard_name", "listed_name").alias("shard_name"),
                    F.when(missing, "not_loaded").otherwise("not_listed").alias("state"),
                    F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("revenue", F.lit(0.0)).alias("revenue")))


def run_revenue_shard_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, tables_dir)
    return revenue_shard_gaps(t.revenue_url_lists, t.user_ad_revenue)
