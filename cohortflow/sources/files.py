"""Landed delimited and JSON files, read against a known schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cohortflow.sinks.archive import TIMESTAMP_FORMAT


def read_with_schema(spark: SparkSession, path: str, schema: StructType, fmt: str = "csv",
                     header: bool = True) -> DataFrame:
    """Parse landed files with a target's own schema, failing on any row that does not fit.

    CSV files carry one header row that must name the schema's columns (a
    reordered or renamed header fails instead of binding columns by
    position); an empty field is NULL.
    """
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    if fmt == "csv":
        reader = (reader.option("header", str(header).lower())
                  .option("enforceSchema", "false")
                  .option("ignoreLeadingWhiteSpace", "false")
                  .option("ignoreTrailingWhiteSpace", "false")
                  .option("timestampFormat", TIMESTAMP_FORMAT))
        return reader.csv(path)
    if fmt == "json":
        return reader.option("timestampFormat", TIMESTAMP_FORMAT).json(path)
    return reader.format(fmt).load(path)


def read_ndjson(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Newline-delimited JSON; with no schema, Spark infers one (timestamps stay text)."""
    reader = spark.read.option("timestampFormat", TIMESTAMP_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_json_answers(spark: SparkSession, path: str, record: StructType) -> DataFrame:
    """The records of vendor answers that landed as raw text, one JSON array of objects a line.

    Every object is read as a ``record``; fields it lacks are NULL. Partition columns of the landing
    folder, such as the fetch day, follow the record's fields. An answer that is not such an array, or
    a value that does not fit its field, fails the job.
    """
    answers = spark.read.option("lineSep", "\n").text(path)
    parsed = F.from_json("value", ArrayType(record), {"mode": "FAILFAST"})
    # An empty answer parses to NULL without an error, and text after the array is not looked at.
    whole = F.col("value").rlike(r"(?s)^\s*\[.*\]\s*$") & F.json_array_length("value").isNotNull()
    checked = F.when(whole, parsed).otherwise(F.raise_error(F.lit("an answer is not a JSON array of records")))
    places = [c for c in answers.columns if c != "value"]
    return answers.select(F.explode(checked).alias("record"), *places).select("record.*", *places)


def append_files(spark: SparkSession, path: str, target_path: str, fmt: str = "csv") -> int:
    """Append landed files to an existing Parquet table, parsed with the table's schema.

    Returns the number of rows appended. A malformed row fails the job
    before anything is written to the target.
    """
    from pyspark.sql import Observation

    from cohortflow.sinks.tables import append_table
    schema = spark.read.parquet(target_path).schema
    parsed = read_with_schema(spark, path, schema, fmt)
    obs = Observation("append_files")
    append_table(parsed.observe(obs, F.count(F.lit(1)).alias("rows")), target_path)
    return int(obs.get["rows"])
