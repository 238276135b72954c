"""Which players will pay: the probability of a purchase in the next 30 days."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.columns import counted_purchase, is_open
from cohortflow.plans.engagement import USER, with_device
from cohortflow.session import materialize, run_dir, use_utc
from cohortflow.sources.tables import Tables

HORIZON_DAYS = 30
FEATURES = ("active_days", "recent_days", "paid_days", "recent_paid_days", "idle_days", "age_days", "levels", "never_paid",
            "spent")


def player_days(device_events: DataFrame) -> DataFrame:
    """What each user did on each day, as known from that day's loads on.

    Redelivered rows change nothing, as a day holds flags and largest values only. Grouping by day also
    splits the rows of the one user per app that stands for all devices without an advertising id.
    """
    paid = counted_purchase()
    return (with_device(device_events.where("created_at IS NOT NULL AND loaded_at IS NOT NULL"))
            .groupBy(*USER, F.to_date("created_at").alias("day"), F.to_date("loaded_at").alias("loaded_day"))
            .agg(F.max(is_open().cast("int")).alias("opened"), F.max(F.coalesce(paid, F.lit(False)).cast("int")).alias("paid"),
                 F.max((F.col("event") == "level_complete").cast("int")).alias("level"),
                 F.max(F.when(paid, F.col("revenue"))).alias("spent"), F.min("acquired_at").alias("acquired_at")))


def features_at(days: DataFrame, at: Column) -> DataFrame:
    """A row of ``FEATURES`` for each user with a row that happened and was loaded before the day ``at``."""
    ago = F.datediff(at, "day")
    daily = (days.where((F.col("day") < at) & (F.col("loaded_day") < at)).groupBy(*USER, "day")
             .agg(*[F.max(c).alias(c) for c in ("opened", "paid", "level", "spent")], F.min("acquired_at").alias("acquired_at")))
    return daily.groupBy(*USER).agg(
        F.log1p(F.sum("opened")).alias("active_days"),
        F.log1p(F.sum(F.when(ago <= 14, F.col("opened")).otherwise(0))).alias("recent_days"),
        F.log1p(F.sum("paid")).alias("paid_days"),
        F.log1p(F.sum(F.when(ago <= HORIZON_DAYS, F.col("paid")).otherwise(0))).alias("recent_paid_days"),
        F.log1p(F.min(ago)).alias("idle_days"),
        F.log1p(F.greatest(F.lit(0), F.coalesce(F.datediff(at, F.min("acquired_at")), F.lit(0)))).alias("age_days"),
        F.log1p(F.sum("level")).alias("levels"), (F.max("paid") == 0).cast("double").alias("never_paid"),
        F.log1p(F.greatest(F.lit(0), F.coalesce(F.sum("spent"), F.lit(0)))).alias("spent"))


def predict_payers(device_events: DataFrame, at: dt.date) -> DataFrame:
    """``app_id, device, payer_probability`` for each user known before the day ``at``.

    The model learns from the 30 days before ``at`` who bought, given what was known when they began.
    Only rows that happened and were loaded before ``at`` have any influence. If nobody or everybody
    bought in that time, all users get the same smoothed share of buyers.
    """
    end, start = F.lit(at), F.lit(at - dt.timedelta(days=HORIZON_DAYS))
    midnight = F.lit(dt.datetime(at.year, at.month, at.day, tzinfo=dt.timezone.utc))
    days = materialize(player_days(device_events.where((F.col("created_at") < midnight) & (F.col("loaded_at") < midnight))))
    bought = days.where((F.col("day") >= start) & (F.col("paid") == 1)).select(*USER).distinct().withColumn("label", F.lit(1.0))
    known = (features_at(days, start).join(bought, list(USER), "left")
             .withColumn("label", F.coalesce("label", F.lit(0.0))))
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    examples = materialize(vector.transform(known).select("features", "label"))
    users, buyers = examples.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    current = vector.transform(features_at(days, end))
    if 0 < buyers < users:
        # A fitted model holds its training session, which can't be sent to tasks once the session has
        # observed a write; the stored model is free of it.
        stored = run_dir(device_events.sparkSession, "payer_model")
        LogisticRegression(regParam=1e-4).fit(examples).save(stored)
        current = LogisticRegressionModel.load(stored).transform(current)
        probability = F.get(vector_to_array("probability"), 1)
    else:
        probability = F.lit((buyers + 1) / (users + 2))
    return current.select("app_id", F.col("user_device").alias("device"), probability.alias("payer_probability"))


def run_predict_payers(spark: SparkSession, tables_dir: str, at: dt.date = dt.date(2024, 5, 1)) -> DataFrame:
    use_utc(spark)
    return predict_payers(Tables(spark, tables_dir).device_events, at)
