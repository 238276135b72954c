"""Token counts of the sections of documents, from one encoding of each whole document.

Encoding sections one by one counts other tokens than a model sees, as tokens may reach across
their borders. Here the whole text is encoded once, every token keeps its span in the text, and the
spans are joined to the sections. A token that crosses a border belongs to the section in which it
begins, so the counts of a document's sections add up to its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.vocabulary import tokenizer_path, vocabulary
from cohortflow.sources.tables import read_table


def tokens_by_section(sections: Column, tokenizer: str) -> Column:
    """How many tokens of the joined ``sections`` (``array<string>``) begin in each of them."""
    @F.arrow_udf("array<int>")
    def count(lists: pa.Array) -> pa.Array:
        return pa.array([_count(x or [], tokenizer) for x in _rows(lists)], pa.list_(pa.int32()))

    return count(sections)


def _rows(lists: pa.Array) -> Iterator[list[str] | None]:
    for i in range(len(lists)):  # one at a time: a batch of long texts is large as Python strings
        yield lists[i].as_py()


def _count(sections: list[str | None], tokenizer: str) -> np.ndarray:
    own = vocabulary(tokenizer)
    sections = [s or "" for s in sections]
    ids = own.encode(["".join(sections)])[0]
    spans = own.lengths[ids]
    ends = np.cumsum([len(s.encode()) for s in sections])
    begun = np.searchsorted(np.cumsum(spans) - spans, ends)
    return np.diff(begun, prepend=0).astype(np.int32)


def count_section_tokens(docs: DataFrame, sections: Column, tokenizer: str) -> DataFrame:
    """``doc_id, section, n_chars, n_tokens``: one row for each section of each document.

    ``sections`` gives a document's fields or sections in order; joined without separators they are
    the text to encode. Sections are numbered from 0. A NULL or empty section has no tokens; a
    document with NULL for its sections has no rows. Other columns of ``docs`` are ignored.
    """
    split = docs.select("doc_id", sections.alias("sections"))
    return (split.select("doc_id", F.posexplode(F.arrays_zip(
                F.transform("sections", lambda s: F.coalesce(F.length(s), F.lit(0))).alias("chars"),
                tokens_by_section(F.col("sections"), tokenizer).alias("tokens"))).alias("section", "s"))
            .select("doc_id", "section", F.col("s.chars").cast("long").alias("n_chars"),
                    F.col("s.tokens").cast("long").alias("n_tokens")))


def paragraphs(text: Column) -> Column:
    """A text's lines, each with its line break, so that joined they are the text again."""
    return F.split(F.coalesce(text, F.lit("")), r"(?<=\n)")


def run_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Characters and tokens of every paragraph of every document."""
    docs = read_table(spark, tables, "documents")
    return count_section_tokens(docs, paragraphs(F.col("text")), tokenizer_path("byte_bpe_50k.json"))
