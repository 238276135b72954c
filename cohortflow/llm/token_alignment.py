"""How the tokens of two vocabularies overlap, in every text and over a whole corpus.

Both token sequences of a text cover the same bytes, so each is a rising list of the places where its
tokens end. Merging the two lists shows all overlaps: between two neighbouring ends lies one stretch of
bytes, which belongs to one token of either side. Where both sides end, a group of tokens is complete.

The merge is cut by diagonals: after any number of merged ends, a binary search tells how many of them
come from either list. Pieces of equal work follow, each merged without the others however long a text
is. Where a cut parts two equal ends, the next piece completes the group that the last one left open.

How many documents link a pair of ids is counted over the corpus. Documents are held in blocks that list
each of their pairs once, so a pair that stands in every document is shuffled once for every block.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.storage import stored
from cohortflow.llm.vocabulary import Vocabulary, in_portions, tokenizer_path
from cohortflow.sources.tables import read_table

#: Ends in one piece of a merge, and tokens after which a block of documents is closed.
PIECE, BLOCK = 1 << 17, 1 << 20
DOCUMENT = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
#: ``pairs`` ascend and ``holders`` counts the block's documents with each. ``used`` has every document's
#: pairs as places in ``pairs``, each less the one before, and ``times`` how often it links them.
BLOCKS = ("block bigint, pairs array<bigint>, holders array<int>, documents array<struct<" + DOCUMENT.replace(" ", ":")
          .replace(",:", ",") + ",n_pairs:int>>, used array<int>, times array<int>")


def merge_pieces(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """``i, j`` for every ``size`` merged elements of the rising ``a`` and ``b``: how many of each they hold.

    Of equal elements, that of ``a`` comes first. The first row is ``0, 0`` and the last has both lengths.
    """
    taken = np.append(np.arange(0, len(a) + len(b), size), len(a) + len(b))
    low, high = np.maximum(taken - len(b), 0), np.minimum(taken, len(a))
    while (low < high).any():
        i = (low + high) // 2
        open_ = low < high
        more = np.zeros(len(taken), dtype=bool)
        more[open_] = a[i[open_]] <= b[taken[open_] - i[open_] - 1]
        low, high = np.where(more, i + 1, low), np.where(open_ & ~more, i, high)
    return np.stack([low, taken - low], axis=1)


def align(a: np.ndarray, b: np.ndarray, size: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All overlaps ``i, j`` of tokens that end at ``a`` and ``b``, in order, and whether both end there."""
    found = [(np.empty(0, np.int64),) * 2 + (np.empty(0, bool),)]
    cuts = merge_pieces(a, b, size)
    for (i, j), (i_end, j_end) in zip(cuts, cuts[1:]):
        if i and j < j_end and a[i - 1] == b[j]:
            found[-1][2][-1] = True  # the cut parted two equal ends
            j += 1
        own, other = a[i:i_end], b[j:j_end]
        ends = np.concatenate([own, other])
        ends.sort(kind="stable")
        new = np.ones(len(ends), dtype=bool)
        new[1:] = ends[1:] != ends[:-1]
        last = np.flatnonzero(new)
        if len(last):
            found.append((i + np.searchsorted(own, ends[last]), j + np.searchsorted(other, ends[last]),
                          np.diff(last, append=len(ends)) == 2))
    return tuple(np.concatenate(x) for x in zip(*found))


@dataclass
class Pair:
    """The two vocabularies, with the bytes of every token."""

    a: Vocabulary
    b: object
    pieces: list[bytes]

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of a space and each text on either side; none where they do not give back its bytes."""
        none = np.empty(0, np.int32)
        for text, a, b in zip(texts, self.a.encode([" " + t for t in texts]), self.b.encode(texts, num_threads=1)):
            whole = (" " + text).encode()
            same = text and whole == b"".join(map(self.pieces.__getitem__, b)) == b"".join(map(self.a.pieces.__getitem__, a.tolist()))
            yield (a.view(np.int32), np.array(b, dtype=np.int32)) if same else (none, none)


@functools.lru_cache(maxsize=1)
def vocabularies(a: str, b: str) -> Pair:
    """Both vocabularies, loaded once by each Python worker; ``a`` takes special tokens for plain text."""
    from sentencepiece import SentencePieceProcessor
    own = Vocabulary(a)
    own.special = {}
    other = SentencePieceProcessor(model_file=b)
    pieces = [bytes([int(p[3:5], 16)]) if other.is_byte(i) else p.replace("▁", " ").encode()
              for i, p in enumerate(map(other.id_to_piece, range(other.get_piece_size())))]
    return Pair(own, other, pieces)


@functools.lru_cache(maxsize=1)
def _numbers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids as digits followed by a comma, then by a bar, then by a semicolon; and how long each is."""
    texts = [f"{i}{mark}".encode() for mark in ",|;" for i in range(size)]
    width = max(map(len, texts))
    return (np.frombuffer(b"".join(t.ljust(width) for t in texts), np.uint8).reshape(-1, width),
            np.array(list(map(len, texts)), dtype=np.int64))


def _written_groups(ids: tuple[np.ndarray, np.ndarray], ends: tuple[np.ndarray, np.ndarray],
                    size: int) -> tuple[bytes, np.ndarray]:
    """All groups as text, and where in it the text of each group ends.

    ``ends`` are the places in either list of ``ids`` after which groups are complete.
    """
    (a, b), (a_ends, b_ends) = ids, ends
    order = np.empty(len(a) + len(b), dtype=np.int64)
    # The tokens of a group stand behind those of both sides in all groups before it.
    of_a, of_b = np.searchsorted(a_ends, np.arange(len(a))), np.searchsorted(b_ends, np.arange(len(b)))
    place_a = np.arange(len(a)) + np.append(0, b_ends + 1)[of_a]
    place_b = np.arange(len(b)) + (a_ends + 1)[of_b]
    order[place_a], order[place_b] = a, b
    order[place_a[a_ends]] += size
    order[place_b[b_ends]] += 2 * size
    digits, lengths = _numbers(size)
    lengths = lengths[order]
    text = digits[order][np.arange(digits.shape[1]) < lengths[:, None]].tobytes()
    return text, np.cumsum(lengths)[place_b[b_ends]]


def _block(number: int, doc_ids: list, tokens: list[tuple[np.ndarray, np.ndarray]], pair: Pair) -> dict:
    """The row of ``BLOCKS`` for some documents."""
    sizes = np.array([[len(a), len(b)] for a, b in tokens]).reshape(-1, 2)
    a, b = (np.concatenate(x) for x in zip(*tokens))
    widths = np.array(list(map(len, pair.pieces)), dtype=np.int64)
    # Every text takes up the same bytes on both sides, so the ends of all texts rise together.
    i, j, common = align(np.cumsum(pair.a.lengths[a]), np.cumsum(widths[b]))
    doc = np.repeat(np.arange(len(tokens)), sizes[:, 0])[i]
    n_links, n_groups = np.bincount(doc, minlength=len(tokens)), np.bincount(doc[common], minlength=len(tokens))
    text, ends = _written_groups((a, b), (i[common], j[common]), max(pair.a.size, len(widths)))
    ends = np.append(0, ends)[np.append(0, np.cumsum(n_groups))]
    digests = [hashlib.sha256(text[s:e - 1]).hexdigest() if e > s else "" for s, e in zip(ends, ends[1:])]

    pairs, place = np.unique(a[i].astype(np.int64) << 32 | b[j], return_inverse=True)
    used, times = np.unique(doc * max(len(pairs), 1) + place, return_counts=True)
    holder, used = np.divmod(used, max(len(pairs), 1))
    n_pairs = np.bincount(holder, minlength=len(tokens))
    return {"block": number, "pairs": pairs, "holders": np.bincount(used, minlength=len(pairs)),
            "documents": [dict(zip([f.split()[0] for f in DOCUMENT.split(", ")] + ["n_pairs"], row)) for row in zip(
                doc_ids, sizes[:, 0].tolist(), sizes[:, 1].tolist(), n_groups.tolist(), n_links.tolist(), digests, n_pairs.tolist())],
            "used": np.diff(used, prepend=0), "times": times}


def _blocks(docs: DataFrame, a: str, b: str) -> DataFrame:
    struct = pa.struct([(f.split()[0], pa.string() if f.endswith("string") else pa.int64()) for f in DOCUMENT.split(", ")]
                       + [("n_pairs", pa.int32())])
    kinds = {"block": pa.int64(), "pairs": pa.list_(pa.int64()), "holders": pa.list_(pa.int32()),
             "documents": pa.list_(struct), "used": pa.list_(pa.int32()), "times": pa.list_(pa.int32())}

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, number = vocabularies(a, b), TaskContext.get().partitionId() << 32
        doc_ids, tokens, held = [], [], 0

        def row() -> pa.RecordBatch:
            block = _block(number, doc_ids, tokens, pair)
            arrays = [pa.array([block[name]], kind) for name, kind in kinds.items()]
            return pa.RecordBatch.from_arrays(arrays, list(kinds))

        for batch in batches:
            ids = iter(batch["doc_id"].to_pylist())
            for portion in in_portions(batch["text"]):
                for found in pair.encode(portion):
                    doc_ids.append(next(ids))
                    tokens.append(found)
                    held += len(found[0]) + len(found[1])
                    if held >= BLOCK:
                        yield row()
                        number, doc_ids, tokens, held = number + 1, [], [], 0
        if doc_ids:
            yield row()

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(made, BLOCKS)


def _scored(blocks: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of one block with the counts of their pairs."""
    documents = blocks["documents"].combine_chunks().values
    counts = counts.sort_by("pair")
    used, times = (blocks[c].combine_chunks().values.to_numpy().astype(np.int64) for c in ("used", "times"))
    used = np.cumsum(used)
    ends = np.cumsum(documents.field("n_pairs").to_numpy())

    def summed(values: np.ndarray) -> pa.Array:
        sums = np.append(0, np.cumsum(values.astype(np.int64)[used] * times if len(used) else used))
        return pa.array(np.diff(sums[ends], prepend=0))

    names = [field.split()[0] for field in DOCUMENT.split(", ")]
    return pa.table([*[documents.field(n) for n in names], summed(counts["top"].to_numpy()), summed(counts["docs"].to_numpy())],
                    names=[*names, "n_best", "count_sum"])


def align_tokens(docs: DataFrame, a: str, b: str) -> DataFrame:
    """The overlaps of two tokenizations of each text, and how usual they are in the corpus.

    ``a`` is the file of a byte-level vocabulary, ``b`` a SentencePiece model that puts a space in front
    of a text; side A encodes the text with that space. Returns one row for each row of ``docs``:
    ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups`` (the least runs of tokens that cover the same
    bytes), ``n_links`` (pairs of overlapping tokens), ``groups_sha256`` (digest of the groups, written
    like ``a1,a2|b1;a3|b2,b3``), ``n_best`` (links of which no other link of the same A id is held by more
    documents) and ``count_sum`` (over all links, the documents that hold a link of the same two ids).

    Special tokens within texts are plain text. NULL and empty texts, and those that either side does not
    give back byte for byte, have no tokens: their numbers are 0 and their digest is empty. Repeated rows
    count as documents of their own. Other columns are ignored.
    """
    blocks = stored(_blocks(docs, a, b), "token-blocks")
    pairs = blocks.select("block", F.explode(F.arrays_zip("pairs", "holders")).alias("p")).select(
        "block", F.col("p.pairs").alias("pair"), F.col("p.holders").alias("holders"))
    counts = pairs.groupBy("pair").agg(F.sum("holders").alias("docs")).withColumn("a", F.shiftright("pair", 32))
    best = F.broadcast(counts.groupBy("a").agg(F.max("docs").alias("most")))  # no more rows than vocabulary A has ids
    counts = counts.join(best, "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("top"))
    known = pairs.select("block", "pair").join(counts, "pair").withColumn("top", F.col("top").cast("int"))
    own = blocks.select(F.col("block").alias("own"), "documents", "used", "times")
    return (own.groupBy("own").cogroup(known.groupBy("block"))
            .applyInArrow(_scored, DOCUMENT + ", n_best bigint, count_sum bigint"))


def run_token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """Overlaps of byte-level and SentencePiece tokens in every document."""
    return align_tokens(read_table(spark, tables, "documents"), tokenizer_path("byte_bpe_50k.json"),
                        tokenizer_path("piece_bpe_32k.model"))
