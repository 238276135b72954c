"""Which conversations begin alike: the tree of all shared beginnings, and what sharing them saves.

A node of the tree is a distinct sequence of first turns; its members are the conversations that begin
with it. Conversations are dealt into shards of neighbouring ids. A shard has a bitset of conversations
for every turn at every position, and walks its part of the tree depth first: a node's members that
take a given next turn are the intersection of the node's bitset with that turn's. The bits that are
set count the members, and those whose last turn this was form the node's list of ends.

The shards' nodes are then matched by a 128-bit hash of their turns. A node that several shards hold is
counted once, by the shard of its smallest member, so what is summed over subtrees within the shards
adds up over them. No task holds more than one shard, and only hashes of the texts are passed on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.shingling import mix
from cohortflow.llm.storage import stored

#: A shard is closed at the end of the conversation with which it reaches so many turns.
SHARD_TURNS = 1 << 16
KEY = ["depth", "a", "b"]
NODES = ("shard bigint, node int, parent int, depth int, a bigint, b bigint, n bigint, first bigint, "
         "childless boolean, chars bigint, ends string, first_end bigint")
SUMS = ("depth int, a bigint, b bigint, n bigint, first bigint, parent_first bigint, n_children bigint, "
        "n_leaves bigint, saved bigint")


def _keys(hashes: np.ndarray, position: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A hash of each turn together with all turns before it in its conversation."""
    sums = np.cumsum(mix(hashes.view(np.uint64) + mix(position.astype(np.uint64) + np.uint64(1))), dtype=np.uint64)
    before = np.concatenate([np.zeros(1, np.uint64), sums])[starts]
    return (sums - np.repeat(before, lengths)).view(np.int64)


def _members(bits: int, width: int) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bits.to_bytes(width, "little"), np.uint8), bitorder="little"))


def shard_nodes(ids: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray, chars: np.ndarray) -> dict:
    """The tree of some conversations: columns of ``NODES`` but for ``shard``, nodes numbered from 0.

    ``ids`` ascend; ``lengths`` counts each conversation's turns, whose two hashes and characters
    follow each other in ``a``, ``b`` and ``chars``.
    """
    starts = np.cumsum(lengths) - lengths
    position, owner = np.arange(len(a)) - np.repeat(starts, lengths), np.repeat(np.arange(len(ids)), lengths)
    order = np.lexsort((b, a, position))
    new = np.ones(len(order), dtype=bool)
    new[1:] = ((position[order][1:] != position[order][:-1]) | (a[order][1:] != a[order][:-1])
               | (b[order][1:] != b[order][:-1]))
    turn = np.empty(len(order), dtype=np.int64)
    turn[order] = np.cumsum(new) - 1
    first = np.flatnonzero(new)
    sizes = np.diff(first, append=len(order))
    width, index = len(ids) // 8 + 1, {}
    for t in np.flatnonzero(sizes > 1).tolist():  # a turn of one conversation needs no bitset
        flags = np.zeros(8 * width, dtype=bool)
        flags[owner[order[first[t]:first[t] + sizes[t]]]] = True
        index[t] = int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")

    shared, alone = [], []
    todo = [((1 << len(ids)) - 1, 0, -1, -1)]
    while todo:
        bits, depth, parent, row = todo.pop()
        node, members = len(shared), _members(bits, width)
        ends = ids[members[lengths[members] == depth]]
        shared.append((parent, depth, row, bits.bit_count(), ids[members[0]], len(ends) == len(members),
                       ",".join(map(str, ends.tolist())) or None, ends[0] if len(ends) else None))
        on = members[lengths[members] > depth]
        turns, at = np.unique(turn[starts[on] + depth], return_index=True)
        for t, one in zip(turns.tolist(), on[at].tolist()):
            child = bits & index[t] if t in index else 0
            if child.bit_count() > 1:
                todo.append((child, depth + 1, node, int(starts[one]) + depth))
            else:
                alone.append((one, depth, node))

    # From where a conversation goes on alone, each of its turns is a node.
    parent, depth, row, n, least, childless, ends, first_end = (list(c) for c in zip(*shared))
    one, left, node = np.array(alone, dtype=np.int64).reshape(-1, 3).T
    count = lengths[one] - left
    last = np.cumsum(count)
    step = np.arange(last[-1] if len(last) else 0) - np.repeat(last - count, count)
    number = len(shared) + np.arange(len(step))
    row = np.concatenate([row, np.repeat(starts[one] + left, count) + step])
    final = np.zeros(len(step), dtype=bool)
    final[last - 1] = True
    ids_alone = np.repeat(ids[one], count)
    keys = [np.append(_keys(x, position, starts, lengths), 0)[row] for x in (a, b)]  # the root has row -1
    return {
        "node": np.arange(len(row)), "parent": np.concatenate([parent, np.where(step == 0, np.repeat(node, count), number - 1)]),
        "depth": np.concatenate([depth, np.repeat(left, count) + step + 1]), "a": keys[0], "b": keys[1],
        "n": np.concatenate([n, np.ones(len(step), np.int64)]), "first": np.concatenate([least, ids_alone]),
        "childless": np.concatenate([childless, final]).astype(bool), "chars": np.append(chars, 0)[row],
        "ends": pa.chunked_array([pa.array(ends, pa.string()), pa.array(ids_alone, mask=~final).cast(pa.string())]).combine_chunks(),
        "first_end": pa.chunked_array([pa.array(first_end, pa.int64()), pa.array(ids_alone, mask=~final)]).combine_chunks(),
    }


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``NODES`` of turns in order of their conversations; rows without hashes only name one."""
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), *[pa.int64()] * 4, pa.bool_(), pa.int64(), pa.string(), pa.int64()]
    names = [field.split()[0] for field in NODES.split(", ")]
    number = TaskContext.get().partitionId() << 32
    held: list[pa.Table] = []

    def nodes(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        nonlocal number
        ids, conversation = np.unique(rows["conv_id"].to_numpy(), return_inverse=True)
        turns = rows["a"].is_valid().to_numpy()
        lengths = np.bincount(conversation[turns], minlength=len(ids))
        a, b, chars = (rows[c].filter(pa.array(turns)).to_numpy().astype(np.int64) for c in ("a", "b", "chars"))
        made = shard_nodes(ids, lengths, a, b, chars)
        made["shard"] = np.full(len(made["node"]), number)
        number += 1
        table = pa.table([pa.array(made[c]).cast(k) for c, k in zip(names, kinds)], names=names)
        yield from table.to_batches(max_chunksize=1 << 16)

    size, enough = 0, SHARD_TURNS
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        size += len(batch)
        if size < enough:
            continue
        rows = pa.concat_tables(held)
        ids = rows["conv_id"].to_numpy()
        begins = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))  # where conversations begin
        done = 0
        while True:
            cut = begins[np.searchsorted(begins, done + SHARD_TURNS):]
            if not len(cut):
                break
            yield from nodes(rows.slice(done, cut[0] - done))
            done = int(cut[0])
        held, size = [rows.slice(done)], len(rows) - done
        enough = max(SHARD_TURNS, 2 * size)  # the end of a long conversation is not looked for at every batch
    if size:
        yield from nodes(pa.concat_tables(held))


def subtree_sums(shard: pa.Table) -> pa.Table:
    """``SUMS`` over the subtrees of one shard, counting only nodes whose smallest member it holds."""
    shard = shard.sort_by("node")
    parent, depth, first, least, n, chars = (shard[c].to_numpy() for c in ("parent", "depth", "first", "least", "n", "chars"))
    own = (first == least).astype(np.int64)
    saved, leaves, children = (n - own) * chars, own * shard["leaf"].to_numpy(), np.zeros(len(own), np.int64)
    inner = np.flatnonzero(parent >= 0)
    np.add.at(children, parent[inner], own[inner])
    deepest = np.argsort(-depth, kind="stable")
    for level in np.split(deepest, np.flatnonzero(np.diff(depth[deepest])) + 1)[:-1]:
        np.add.at(saved, parent[level], saved[level])
        np.add.at(leaves, parent[level], leaves[level])
    above = pa.array(least[parent], mask=parent < 0)
    return pa.table([shard["depth"], shard["a"], shard["b"], shard["n"], shard["least"], above, pa.array(children),
                     pa.array(leaves), pa.array(saved)], names=[field.split()[0] for field in SUMS.split(", ")])


def _end_digests(nodes: DataFrame) -> DataFrame:
    """``ends_sha256`` by node. Lists arrive shard by shard, so a long one is never held as a whole."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest, found = None, None, []
        for batch in batches:
            for *own, ends in zip(*(batch[c].to_pylist() for c in [*KEY, "ends"])):
                if own != key:
                    if digest:
                        found.append((*key, digest.hexdigest()))
                    key, digest = own, hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(ends.encode())
            yield rows(found)
            found = []
        if digest:
            yield rows([(*key, digest.hexdigest())])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [()] * 4
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*KEY, "ends_sha256"])

    return (nodes.where("ends IS NOT NULL").select(*KEY, "first_end", "ends").repartition(*KEY)
            .sortWithinPartitions(*KEY, "first_end").select(*KEY, "ends")
            .mapInArrow(digests, "depth int, a bigint, b bigint, ends_sha256 string"))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id, turn, role, text``, in any order; other columns are ignored. A conversation's
    turns are ordered by ``turn``, NULL first; those with the same number are in an order that depends on
    their role and text alone. NULL roles and texts count as empty, repeated rows as further turns. Rows
    without ``conv_id`` belong to no conversation. ``conversations`` may name further ids, so that those
    without turns take part as well.

    Returns ``conv_id`` (the smallest member), ``depth`` (turns of the beginning; 0 is the root),
    ``parent_conv_id`` (NULL for the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes
    without children in the subtree, itself included), ``saved_tokens`` (what storing each node of the
    subtree once saves: for every further member the characters of the node's last text) and
    ``ends_sha256`` (digest of the ids, ascending and joined by commas, of the members that end here).
    Without conversations there are no rows.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.select("conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("a"),
                          F.xxhash64(F.lit(2), text, role).alias("b"), F.length(text).alias("chars"))
    if conversations is not None:
        hashed = hashed.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    hashed = stored(hashed.where("conv_id IS NOT NULL").withColumn("conv_id", F.col("conv_id").cast("bigint")), "turn-hashes")
    nodes = stored(hashed.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "a", "b")
                   .select("conv_id", "a", "b", "chars").mapInArrow(_shards, NODES), "shard-nodes")

    same = Window.partitionBy(*KEY)  # at most one row for each shard
    matched = nodes.select(
        "shard", "node", "parent", *KEY, "n", "first", "chars", F.min("first").over(same).alias("least"),
        F.min("childless").over(same).alias("leaf"))
    summed = (matched.groupBy("shard").applyInArrow(subtree_sums, SUMS).groupBy(*KEY)
              .agg(F.min("first").alias("conv_id"), F.max("parent_first").alias("parent_conv_id"), F.sum("n").alias("n_convs"),
                   *[F.sum(c).alias(c) for c in ("n_children", "n_leaves")], F.sum("saved").alias("saved_tokens")))
    return summed.join(_end_digests(nodes), KEY, "left").select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
