"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, tables)`` and returns a DataFrame, which is stored as Parquet and
read again as the next stage's ``docs``. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.llm.bpe import encode_checked
from cohortflow.llm.jaccard_join import drop_near_duplicates
from cohortflow.llm.secret_scan import redact_secrets
from cohortflow.llm.source_mixing import mix_sources
from cohortflow.llm.storage import stored
from cohortflow.llm.toxicity import drop_toxic
from cohortflow.llm.vocabulary import tokenizer_path
from cohortflow.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Rejects documents like those that ``labels`` marks as toxic."""
    return drop_toxic(docs, read_table(spark, tables, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replaces secrets in the texts by a mark."""
    return redact_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Orders the documents so that small sources are spread through the large ones."""
    return mix_sources(docs).orderBy("mix_position").select(*docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, whether they decode to its text, and its ``position`` in the mix.

    ``docs`` must be read from files. Their order by the numbers in their names, and that of the rows
    within each, is the order in which they were written; ``position`` counts it from 0 without gaps.
    """
    file, row = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    number = F.regexp_extract("file", r"^part-(\d+)", 1).try_cast("int")  # has more digits from 100,000 files on
    before = Window.orderBy(number, "file").rowsBetween(Window.unboundedPreceding, -1)
    files = (docs.select(file.alias("file"), row.alias("row")).groupBy("file").agg((F.max("row") + 1).alias("n"))
             .select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    placed = (docs.select("doc_id", "source", "text", file.alias("file"), row.alias("row"))
              .join(F.broadcast(files), "file")
              .select("doc_id", "source", "text", (F.col("first") + F.col("row")).alias("position")))
    encoded = encode_checked(placed, tokenizer_path("byte_bpe_50k.json"))
    return encoded.select("doc_id", "source", "ids", F.size("ids").alias("n_tokens"), "exact", "position")


STAGES = [
    ("toxicity", without_toxic),
    ("n-gram Jaccard join", without_copies),
    ("secret scans", without_secrets),
    ("mixing sources to target weights", mixed),
    ("BPE encoding and decoding", tokenized),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-").lower())
    return STAGES[-1][1](spark, docs, tables)
