"""Token ids of a corpus in compressed shards that can be read from any position.

Each shard holds a run of documents in order of their ids and is compressed by a grammar of its own
(Re-Pair): the most frequent pairs of neighbouring symbols become new symbols, again and again.
A shard stores its rules, how many tokens each new symbol stands for, and the remaining symbols, so
any stretch of tokens is found by adding up lengths and decoded without the rest.

A shard is one row of a Parquet table: ``part, shard`` (its place in the order), ``docs`` (document
ids), ``tokens`` and ``symbols`` (how many of either each document has), ``rules`` (pairs of
little-endian 32-bit symbols), ``spans`` (32-bit lengths) and ``data`` (32-bit symbols, or 16-bit
where ``wide`` is false). Symbols below ``base`` are token ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.llm.vocabulary import in_portions, tokenizer_path, vocabulary
from cohortflow.session import run_dir
from cohortflow.sources.tables import read_table

SHARDS = ("part int, shard int, base int, docs array<bigint>, tokens array<int>, symbols array<int>, "
          "rules binary, spans binary, data binary, wide boolean")
#: A shard is closed once it holds so many tokens.
SHARD_TOKENS = 2_000_000
#: Characters encoded together: more share more words.
PORTION = 1 << 22
ROUNDS = 4
#: New symbols in a round; a pair must occur so often to get one.
NEW_SYMBOLS, LEAST_COUNT = 4000, 8


@dataclass
class Grammar:
    """Symbols with the rules that expand them; ``base`` is the first symbol that has a rule."""

    base: int
    rules: np.ndarray
    spans: np.ndarray
    symbols: np.ndarray

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The token ids that ``symbols`` stand for."""
        while len(symbols) and symbols.max() >= self.base:
            ruled = symbols >= self.base
            width = 1 + ruled
            out = np.repeat(symbols, width)
            at = (np.cumsum(width) - width)[ruled]
            pairs = self.rules[symbols[ruled] - self.base]
            out[at], out[at + 1] = pairs[:, 0], pairs[:, 1]
            symbols = out
        return symbols

    def lengths(self, symbols: np.ndarray) -> np.ndarray:
        """How many tokens each symbol stands for."""
        return np.where(symbols < self.base, 1, self.spans[np.maximum(symbols, self.base) - self.base]
                        if len(self.spans) else 1)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Tokens ``start`` to ``stop``, decoding only the symbols that hold them."""
        ends = np.cumsum(self.lengths(self.symbols))
        first, last = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
        before = ends[first - 1] if first else 0
        return self.expand(self.symbols[first:last])[start - before:stop - before]


def compress(ids: np.ndarray, last: np.ndarray, base: int) -> tuple[Grammar, np.ndarray]:
    """A grammar for ``ids``, and ``last`` (true at each document's last token) for its symbols.

    Every round counts all neighbouring pairs and replaces the most frequent ones at once, from left
    to right where they overlap. No pair reaches from one document into the next.
    """
    symbols, rules, spans = ids.astype(np.uint32), np.empty((0, 2), np.uint32), np.empty(0, np.uint32)
    grammar = Grammar(base, rules, spans, symbols)
    for _ in range(ROUNDS):
        if len(symbols) < 2:
            break
        pairs = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        found, counts = np.unique(pairs[~last[:-1]], return_counts=True)
        frequent = np.flatnonzero(counts >= LEAST_COUNT)
        if not len(frequent):
            break
        frequent = np.sort(frequent[np.argsort(-counts[frequent], kind="stable")[:NEW_SYMBOLS]])
        chosen = found[frequent]
        # Look pairs up by a small hash first; few that are not chosen remain for the search.
        slot = lambda p: (p * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)
        listed = np.zeros(1 << 20, dtype=bool)
        listed[slot(chosen)] = True
        maybe = np.flatnonzero(listed[slot(pairs)] & ~last[:-1])
        place = np.minimum(np.searchsorted(chosen, pairs[maybe]), len(chosen) - 1)
        hit = chosen[place] == pairs[maybe]
        at, place = maybe[hit], place[hit]
        # In a run of overlapping pairs, every second one starting with the first is replaced.
        begins = np.ones(len(at), dtype=bool)
        begins[1:] = at[1:] != at[:-1] + 1
        run = np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))
        free = (np.arange(len(at)) - run) % 2 == 0
        at, place = at[free], place[free]
        new = np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
        wide = grammar.lengths(new[:, 0]) + grammar.lengths(new[:, 1])
        symbols, last = symbols.copy(), last.copy()
        symbols[at] = base + len(grammar.rules) + place
        last[at] |= last[at + 1]
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        symbols, last = symbols[keep], last[keep]
        grammar = Grammar(base, np.concatenate([grammar.rules, new]),
                          np.concatenate([grammar.spans, wide.astype(np.uint32)]), symbols)
    return grammar, last


def _shard(part: int, shard: int, base: int, docs: list, found: list[np.ndarray]) -> pa.RecordBatch:
    ids, sizes = np.concatenate(found), np.array([len(x) for x in found])
    last = np.zeros(len(ids), dtype=bool)
    last[np.cumsum(sizes) - 1] = True
    grammar, last = compress(ids, last, base)
    wide = base + len(grammar.rules) > 1 << 16
    row = {"part": part, "shard": shard, "base": base, "docs": docs, "tokens": sizes,
           "symbols": np.diff(np.flatnonzero(last) + 1, prepend=0), "rules": grammar.rules.astype("<u4").tobytes(),
           "spans": grammar.spans.astype("<u4").tobytes(),
           "data": grammar.symbols.astype("<u4" if wide else "<u2").tobytes(), "wide": wide}
    kinds = [pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()),
             pa.binary(), pa.binary(), pa.binary(), pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, *, end_id: int) -> None:
    """Write the token ids of every text, each followed by ``end_id``, to shards at ``path``.

    Documents are in ascending order of ``doc_id``, NULL ids first. A NULL text counts as empty and
    is ``end_id`` alone. Repeated rows are each written; other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, docs, found, held = TaskContext.get().partitionId(), 0, [], [], 0
        own, end = vocabulary(tokenizer), np.array([end_id], dtype=np.uint32)
        for batch in batches:
            ids = iter(batch["doc_id"].to_pylist())
            for portion in in_portions(batch["text"], PORTION):
                for x in own.encode(portion):
                    docs.append(next(ids))
                    found.append(np.concatenate([x, end]))
                    held += len(x) + 1
                    if held >= SHARD_TOKENS:
                        yield _shard(part, shard, max(own.size, end_id + 1), docs, found)
                        shard, docs, found, held = shard + 1, [], [], 0
        if docs:
            yield _shard(part, shard, max(own.size, end_id + 1), docs, found)

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, SHARDS).write.parquet(path))


def open_shard(row: dict) -> Grammar:
    """The grammar of one row of a shard table."""
    return Grammar(row["base"], np.frombuffer(row["rules"], "<u4").reshape(-1, 2), np.frombuffer(row["spans"], "<u4"),
                   np.frombuffer(row["data"], "<u4" if row["wide"] else "<u2").astype(np.uint32))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the shards at ``path``.

    ``start`` counts the tokens of all documents before it; ``ids_crc32`` is the checksum of its ids
    as little-endian 32-bit integers.
    """
    import zlib

    shards = spark.read.schema(SHARDS).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch[name][i].as_py() for name in batch.schema.names}
                grammar, sizes = open_shard(row), np.array(row["tokens"], dtype=np.int64)
                ids = grammar.expand(grammar.symbols).astype("<u4")
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - sizes, ends)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["part"]] * len(sizes), pa.int32()), pa.array([row["shard"]] * len(sizes), pa.int32()),
                    pa.array(row["docs"], pa.int64()), pa.array(ends - sizes), pa.array(sizes), pa.array(sums, pa.int64()),
                ], ["part", "shard", "doc_id", "within", "n_tokens", "ids_crc32"])

    def before(*order: str) -> Column:
        window = Window.partitionBy(*order[:-1]).orderBy(order[-1]).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(window), F.lit(0))

    sizes = shards.select("part", "shard", F.aggregate("tokens", F.lit(0).cast("bigint"), lambda a, n: a + n).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", before("part").alias("part_start"))
    starts = sizes.select("part", "shard", before("part", "shard").alias("shard_start")).join(parts, "part")
    read = shards.mapInArrow(decode, "part int, shard int, doc_id bigint, within bigint, n_tokens bigint, ids_crc32 bigint")
    return read.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("part_start") + F.col("shard_start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def run_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write every document's ids to shards in the shared folder; position and checksum as read back."""
    path = run_dir(spark, "token-files")
    write_token_files(read_table(spark, tables, "documents"), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path)
