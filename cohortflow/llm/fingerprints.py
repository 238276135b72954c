"""Document fingerprints: all shingle hashes below a fixed threshold.

Because the threshold never depends on the document, the fingerprint of a union of texts is the
union of their fingerprints, and the share of a small document inside a much larger one can be
estimated from the fingerprints alone.
"""

from __future__ import annotations

import bisect

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.llm.text import bind, windows, words
from cohortflow.sources.tables import read_table

WIDTH = 5
#: One shingle hash in so many is kept. A passage of ten words inside a long text is missed when none of
#: its six hashes is kept: with a chance of 1 in 64 here, and of 45 in 100 if it were one hash in eight.
SCALE = 2
#: Bits of a hash that are kept. Two texts of 20,000 words share a shingle by accident once in about 40 pairs.
BITS = 32
LEAST_ID = -(2 ** 63)


def sketch(text: Column, width: int = WIDTH, scale: int = SCALE) -> Column:
    """The sorted shingle hashes in the lowest ``1 / scale`` of the 64-bit range, cut to ``BITS`` bits.

    A text none of whose hashes is that low keeps its smallest one, so only a text without words
    (or NULL) has an empty sketch.
    """
    threshold = F.lit(LEAST_ID + 2 ** 64 // scale)
    hashes = bind(words(text), lambda w: windows(w, width, short=True))
    cut = lambda kept: F.array_sort(F.array_distinct(F.transform(kept, _low_bits)))
    return bind(hashes, lambda h: bind(
        F.filter(h, lambda x: x < threshold),
        lambda low: cut(F.when((F.size(low) == 0) & (F.size(h) > 0), F.array(F.array_min(h))).otherwise(low))))


def _low_bits(h: Column) -> Column:
    """The lowest ``BITS`` of a hash as a signed integer; a threshold on the whole hash leaves them random."""
    return F.shiftright(F.shiftleft(h, 64 - BITS), 64 - BITS).cast("int")


def as_string(hashes: Column) -> Column:
    """A sketch as text: the four bytes of each hash in base 64."""
    digits = F.transform(hashes, lambda h: F.right(F.lpad(F.hex(h), 8, "0"), F.lit(8)))
    return F.base64(F.unhex(F.array_join(digits, "")))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other has; 1 for two empty texts."""
    smaller = F.least(F.size(a), F.size(b))
    return F.when(F.size(a) + F.size(b) == 0, F.lit(1.0)).when(smaller == 0, F.lit(0.0)).otherwise(
        F.size(F.array_intersect(a, b)) / smaller)


def _range_of(key: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at most ``key``, found in two short searches."""
    step = max(1, int(len(bounds) ** 0.5))
    heads = bounds[::step]
    groups = F.array(*[F.array(*[F.lit(b) for b in bounds[i + 1:i + step]]).cast("array<bigint>")
                       for i in range(0, len(bounds), step)])
    before = F.size(F.filter(F.array(*[F.lit(b) for b in heads]), lambda b: b <= key))
    return bind(before, lambda n: F.when(n == 0, F.lit(0)).otherwise(
        (n - 1) * step + 1 + F.size(F.filter(F.get(groups, n - 1), lambda b: b <= key))))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Each row with ``columns`` of the next one in descending ``doc_id`` as ``next_*``.

    The row after the last is the first. Rows are dealt out by ranges of ``doc_id``; the first row
    of each range is also sent to the range before it, so no task sees more than its share. Rows
    with a NULL id come last; rows with equal ids are ordered by ``columns``.
    """
    ranges = min(4096, 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    key = F.coalesce(F.col("doc_id"), F.lit(LEAST_ID))
    found = docs.select(F.percentile_approx(key, [i / ranges for i in range(1, ranges)], 20 * ranges)).first()[0]
    if not found:
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    bounds = sorted(set(found))
    first = {r[0]: r[1] for r in docs.select(_range_of(key, bounds).alias("r"), key.alias("k"))
             .groupBy("r").agg(F.max("k")).collect()}
    filled = sorted(first)
    # In descending order, the range before r is the next filled one above it; the lowest precedes the highest.
    before = [filled[bisect.bisect_right(filled, r) % len(filled)] for r in range(len(bounds) + 1)]
    firsts = F.array(*[F.lit(first.get(r)).cast("bigint") for r in range(len(bounds) + 1)])
    befores = F.array(*[F.lit(b) for b in before])
    dealt = (docs.withColumn("_range", _range_of(key, bounds))
             .withColumn("_sent", F.when(F.get(firsts, F.col("_range")) == key, F.array(
                 F.struct(F.col("_range").alias("range"), F.lit(0).alias("guest")),
                 F.struct(F.get(befores, F.col("_range")).alias("range"), F.lit(1).alias("guest"))))
                 .otherwise(F.array(F.struct(F.col("_range").alias("range"), F.lit(0).alias("guest")))))
             .select(*docs.columns, F.inline("_sent")))
    order = Window.partitionBy("range").orderBy("guest", key.desc(), *columns)
    return (dealt.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .where("guest = 0").drop("range", "guest"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version, and their likeness.

    The edited text has its last half replaced by as many characters from the start of the next
    document (or all of it, if shorter). Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``, one row per row of ``docs``. A NULL text counts
    as empty; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    paired = with_next(docs.select("doc_id", text.alias("text"), sketch(text).alias("sketch")), ["text", "sketch"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left(F.col("text"), F.length("text") - half), F.left(F.col("next_text"), half))
    return (paired.select("doc_id", F.length("text").cast("long").alias("n_chars"), "sketch", "next_sketch",
                          edited.alias("edited"))
            .select("*", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                    sketch(F.col("edited")).alias("edited_sketch"))
            .select("doc_id", "n_chars", "edited_sha256", as_string(F.col("sketch")).alias("fingerprint"),
                    as_string(F.col("edited_sketch")).alias("edited_fingerprint"),
                    containment(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
                    containment(F.col("sketch"), F.col("next_sketch")).alias("near_next")))


def run_document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of its edited version."""
    return compare_with_edits(read_table(spark, tables, "documents"))
