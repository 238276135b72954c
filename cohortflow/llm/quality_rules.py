"""Quality rules for documents, with boilerplate found by line frequency across each host.

A line that very many different documents of one host repeat is navigation, a notice or a
template rather than content. Lines are normalised and hashed, the distinct documents holding
each are counted per host, lines above the limit are removed, and a document that loses most of its
text that way is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.text import bind, windows, words
from cohortflow.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
REPEAT_WIDTH = 8
#: Bits that tell which texts may hold common lines, and how many of them are in one row: 8 MB in all.
FILTER_BITS, ROW_BITS = 1 << 26, 1 << 15
HAS_WORD = r"[^\x20\x09-\x0D]"


def _repeated_words(hashes: Column) -> Column:
    """Words covered by windows that occur at least twice in the text, given the windows' hashes."""
    def covered() -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = bind(ordered, lambda o: F.filter(
            o, lambda x, i: ((i > 0) & (F.get(o, i - 1)["h"] == x["h"]))
            | F.coalesce(F.get(o, i + 1)["h"] == x["h"], F.lit(False))))
        starts = F.array_sort(F.transform(repeated, lambda x: x["i"]))
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, s: F.struct((a["n"] + s + REPEAT_WIDTH - F.greatest(s, a["end"])).alias("n"),
                                  (s + REPEAT_WIDTH).alias("end")),
            lambda a: a["n"])

    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered())


def _without(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(HAS_WORD))
    return bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def _marked(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """``texts`` with ``listed``, which is false only where ``keys`` certainly lacks their ``key``."""
    slot = F.pmod(F.col("key"), F.lit(FILTER_BITS))
    row, bit = F.floor(slot / ROW_BITS).cast("int"), (slot % ROW_BITS).cast("int")
    bits = keys.select(row.alias("bits_row"), bit.cast("bigint").alias("bit")).groupBy("bits_row").agg(
        F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.substring(F.col("bits"), F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    listed = F.coalesce(F.getbit(byte, bit % 8) == 1, F.lit(False))
    return texts.join(F.broadcast(bits), row == F.col("bits_row"), "left").select(*texts.columns, listed.alias("listed"))


def score_quality(docs: DataFrame, *, host: str = "source", line_share: float = 0.05, least_documents: int = 5,
                  kept_share: float = 1 / 3, min_words: int = 20,
                  max_repeat_share: int = 30) -> DataFrame:
    """One row per row of ``docs`` with its counts and verdicts.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, boilerplate_share, text``. A document fails the base rules with fewer than ``min_words`` words
    or more than ``max_repeat_share`` percent of them inside repeated eight-word windows. It is
    kept if it passes and at least ``kept_share`` of its characters lie outside common lines: those
    that at least ``least_documents`` different documents of its host contain, and more than
    ``line_share`` of them all (compared in lower case, trimmed). ``text`` is without common lines;
    the counts are of the whole text.

    Exact copies count as one document, so copying a page does not turn it into boilerplate. A
    NULL text counts as empty and fails; a NULL host is a host of its own; repeated rows each get
    their row; other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select(
        "doc_id", text.alias("text"), F.coalesce(F.col(host), F.lit("")).alias("host"),
        F.xxhash64(text).alias("key"), F.hash(text).alias("key2"))

    lines = (keyed.select("host", "key", "key2", F.explode(F.split("text", "\n")).alias("line"))
             .select("host", "key", "key2", F.lower(F.trim("line")).alias("line"))
             .select("host", "key", "key2", F.xxhash64("line").alias("line"), F.length("line").alias("n"))
             .where("n > 0")
             .groupBy("host", "key", "key2", "line").agg(F.sum("n").alias("n")))
    hosts = keyed.groupBy("host").agg(F.count_distinct("key", "key2").alias("of_host"))
    common = (lines.groupBy("host", "line").agg(F.count("*").alias("documents"))
              .where(F.col("documents") >= least_documents).join(hosts, "host")
              .where(F.col("documents") > line_share * F.col("of_host")).drop("of_host"))
    # Copies share a key, so both sums hold each line once per copy and their ratio is a document's.
    shares = (lines.join(common, ["host", "line"], "left")
              .groupBy("host", "key", "key2")
              .agg((F.sum(F.when(F.col("documents").isNotNull(), F.col("n")).otherwise(0))
                    / F.sum("n")).alias("boilerplate_share"),
                   F.collect_list(F.when(F.col("documents").isNotNull(), F.col("line"))).alias("common"))
              .where("boilerplate_share > 0"))

    n_words = F.col("n_words")
    counted = _marked(keyed, shares).select("*", words(F.col("text")).alias("words")).select(
        "*", windows(F.col("words"), REPEAT_WIDTH).alias("windows")).select(
        "doc_id", "host", "key", "key2", "text", "listed",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(_without(F.col("text"), SYMBOLS))).cast("long").alias("n_symbols"),
        _repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"),
    ).withColumn("base_failed", (n_words < min_words)
                 | (100 * F.col("n_repeat_words") > max_repeat_share * n_words))
    share = F.coalesce("boilerplate_share", F.lit(0.0))
    own_lines = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("common", F.xxhash64(F.lower(F.trim(x)))))
    # Only texts that may hold common lines are shuffled to meet them.
    others = counted.where("NOT listed").withColumns(
        {"boilerplate_share": F.lit(None).cast("double"), "common": F.lit(None).cast("array<bigint>")})
    return (counted.where("listed").join(shares, ["host", "key", "key2"], "left").unionByName(others)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", (~F.col("base_failed") & (1 - share >= kept_share)).alias("kept"),
                    share.alias("boilerplate_share"),
                    F.when(F.col("common").isNull(), F.col("text")).otherwise(F.array_join(own_lines, "\n")).alias("text")))


def run_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdicts of every document."""
    return score_quality(read_table(spark, tables, "documents"))
