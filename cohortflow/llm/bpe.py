"""Encoding text columns to token ids and decoding them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortflow.llm.vocabulary import in_portions, tokenizer_path, vocabulary
from cohortflow.sources.tables import read_table

#: Ids decoded before their texts are handed on.
PORTION = 1 << 19


#: A new last column: its name, its type, and what makes it for a few rows at a time.
Step = tuple[str, str, Callable[[pa.RecordBatch], Iterator[pa.Array]]]


def _with_columns(docs: DataFrame, *steps: Step) -> DataFrame:
    """``docs`` with the columns of ``steps``, all made in one pass over a few rows at a time."""
    docs = docs.drop(*[name for name, _, _ in steps])

    def add(batch: pa.RecordBatch, left: tuple[Step, ...]) -> Iterator[pa.RecordBatch]:
        if not left:
            yield batch
            return
        (name, _, make), row = left[0], 0
        for made in make(batch):
            part = batch.slice(row, len(made))
            yield from add(pa.RecordBatch.from_arrays([*part.columns, made], [*part.schema.names, name]), left[1:])
            row += len(made)

    def add_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from add(batch, steps)

    new = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind, _ in steps)).fields
    return docs.mapInArrow(add_all, StructType([*docs.schema.fields, *new]))


def _ids(tokenizer: str, text: str, ids: str) -> Step:
    def found(batch: pa.RecordBatch) -> Iterator[pa.Array]:
        for portion in in_portions(batch[text]):
            own = vocabulary(tokenizer).encode(portion)
            ends = np.cumsum([0] + [len(x) for x in own])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(own).view(np.int32)))

    return ids, "array<int>", found


def _texts(tokenizer: str, ids: str, text: str) -> Step:
    def texts(batch: pa.RecordBatch) -> Iterator[pa.Array]:
        own, portion, held = vocabulary(tokenizer), [], 0
        values, ends = batch[ids].values.to_numpy(zero_copy_only=False), batch[ids].offsets.to_numpy()
        for a, b in zip(ends, ends[1:]):
            portion.append(own.decode(values[a:b]))
            held += b - a
            if held >= PORTION:
                yield pa.array(portion, pa.string())
                portion, held = [], 0
        if portion:
            yield pa.array(portion, pa.string())

    return text, "string", texts


def _exact(tokenizer: str, text: str, ids: str, exact: str) -> Step:
    def compared(batch: pa.RecordBatch) -> Iterator[pa.Array]:
        row = 0
        for decoded in _texts(tokenizer, ids, text)[2](batch):
            stated = batch[text].slice(row, len(decoded)).fill_null("")
            yield pc.equal(stated, decoded.cast(stated.type))
            row += len(decoded)

    return exact, "boolean", compared


def encode(docs: DataFrame, tokenizer: str, *, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` as the last column, ``ids`` (``array<int>``).

    A NULL text counts as empty and has no ids. A column that is already named ``ids`` is replaced.
    """
    return _with_columns(docs, _ids(tokenizer, text, ids))


def decode(docs: DataFrame, tokenizer: str, *, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of ``ids`` as the last column; NULL and empty lists give an empty text."""
    return _with_columns(docs, _texts(tokenizer, ids, text))


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with the ``ids`` of ``text`` and the text ``decoded`` from them, in one pass."""
    return _with_columns(docs, _ids(tokenizer, "text", "ids"), _texts(tokenizer, "ids", "decoded"))


def encode_checked(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with the ``ids`` of ``text`` and whether they decode to it (``exact``), in one pass."""
    return _with_columns(docs, _ids(tokenizer, "text", "ids"), _exact(tokenizer, "text", "ids", "exact"))


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every row, to audit a tokenizer.

    The first digest is of the decimal ids joined by commas, the second of the text decoded from
    them. NULL texts count as empty; other columns are ignored.
    """
    return encode_and_decode(docs.select("doc_id", "text"), tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def run_bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text decoded from them."""
    return round_trip(read_table(spark, tables, "documents"), tokenizer_path("byte_bpe_50k.json"))
