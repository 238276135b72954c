"""Exact near-duplicate groups by a metric-space join on the Jaccard distance of word shingles.

Jaccard distance obeys the triangle inequality, so a pair within distance ``e`` of each other lies
within ``e`` of each other's distance to any third set, a pivot. The join uses that three times:

1. Single shingles are the first pivots. Of these, a document is nearest to those it contains.
   With shingles put in one global order, rare ones first, two linked documents share one of the
   first ``n - ceil(t * n) + 1`` shingles of each, so a document is sent to those regions only.
2. The empty set is a pivot for the sizes: linked sets differ little in size, so a region is cut
   wherever its members' sizes leave a wider gap than linked documents can have.
3. What is left of a region goes to its pivot document's region. There, short parity maps of the sets
   rule out pairs first: maps differ in no more bits than the sets do in shingles, so they obey the
   same limit. Only sets that may have a partner are sent whole and compared.
   Its members become pivots in turn; known distances to earlier pivots rule out pairs, and so do
   links already found. Regions too large for one task are cut into blocks that meet in pairs.

Equal shingle sets are one member throughout, and a region returns links that span its groups, not
all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.llm.components import connected_components
from cohortflow.llm.shingling import Shingler, mix
from cohortflow.llm.skew import join_groups
from cohortflow.llm.storage import stored
from cohortflow.sources.tables import read_table

#: Shingles are counted in so many buckets to find very common ones.
BUCKETS = 1 << 18
#: Size in bits of the filter that picks the documents whose sets are needed.
FILTER_BITS = 1 << 23
#: Bits of the smallest parity maps; a larger set has at least two for each shingle.
LEAST_BITS = 512
#: Shingle hashes that one block of a region may hold.
BLOCK = 2_000_000
#: Distances to so many earlier pivots are remembered in a region.
REMEMBERED = 4
NO_ID = -(2 ** 63)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)


def _common_buckets(docs: DataFrame, width: int) -> np.ndarray:
    """Buckets that hold far more shingles than others do: each has a very common shingle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, shingler = np.zeros(BUCKETS, dtype=np.int64), Shingler(width)
        for batch in batches:
            for hashes, _ in shingler.sets(batch["text"]):
                counts += np.bincount(_bucket(hashes), minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    counts = docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = counts.toPandas()  # at most BUCKETS rows
    common = np.zeros(BUCKETS, dtype=bool)
    common[found.loc[found["n"] > 2 * found["n"].sum() / BUCKETS + 10, "bucket"]] = True
    return common


def parity_maps(hashes: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """For each set, which groups of hashes it has an odd number of.

    The number of groups is a power of two, so halves of a map laid over each other are the map
    for half as many groups.
    """
    places, ends, maps = (hashes >> np.uint64(20)).astype(np.int64), np.cumsum(sizes), []
    for end, n in zip(ends.tolist(), sizes.tolist()):
        groups = max(LEAST_BITS, 1 << (2 * n - 1).bit_length()) if n else LEAST_BITS
        counts = np.bincount(places[end - n:end] & (groups - 1), minlength=groups)
        maps.append(np.packbits((counts & 1).astype(np.uint8)).tobytes())
    return maps


def _signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: size and hash of its shingle set, and the shingles whose regions it enters."""
    common = docs.sparkSession.sparkContext.broadcast(_common_buckets(docs, width))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        for batch in batches:
            row = 0
            for hashes, ends in shingler.sets(batch["text"]):
                late = common.value[_bucket(hashes)]
                sizes = np.diff(ends, prepend=0)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
                sets = mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64))
                chosen = []
                for end, n in zip(ends, sizes):
                    own, last = hashes[end - n:end], late[end - n:end]
                    need = n - -(-percent * n // 100) + 1 if n else 0
                    first = own[np.flatnonzero(~last)[:need]] if last.any() else own[:need]
                    chosen.append(first if len(first) == need else np.concatenate(
                        [first, own[last][:need - len(first)]]))
                lengths = np.cumsum([0] + [len(c) for c in chosen])
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(row, len(sizes)), pa.array(sets.view(np.int64)), pa.array(sizes),
                    pa.array(parity_maps(hashes, sizes), pa.binary()),
                    pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(np.concatenate(chosen).view(np.int64))),
                ], ["doc_id", "node", "n", "parity", "enters"])
                row += len(sizes)

    return docs.select("doc_id", "text").mapInArrow(
        sign,
        "doc_id bigint, node bigint, n bigint, parity binary, enters array<bigint>")


def _memberships(signatures: DataFrame, percent: int) -> DataFrame:
    """``pivot, node, id, n``: the pivot documents' regions that each shingle set belongs to."""
    entries = (signatures.where("n > 0").groupBy("node")
               .agg(F.min(F.coalesce("doc_id", F.lit(NO_ID))).alias("id"), F.first("n").alias("n"), F.first("enters").alias("enters"))
               .select("node", "id", "n", F.explode("enters").alias("shingle")))
    by_size = Window.partitionBy("shingle").orderBy("n", "node")
    gap = lambda smaller, larger: F.coalesce(100 * smaller < percent * larger, F.lit(True))
    near = (entries.withColumn("before", gap(F.lag("n").over(by_size), F.col("n")))
            .withColumn("after", gap(F.col("n"), F.lead("n").over(by_size)))
            .where("not (before and after)")
            .withColumn("run", F.sum(F.col("before").cast("int")).over(by_size)))
    return near.select(F.min("node").over(Window.partitionBy("shingle", "run")).alias("pivot"), "node", "id", "n").distinct()


def _shingle_sets(docs: DataFrame, needed: DataFrame, width: int) -> DataFrame:
    """``id, node, shingles`` of the documents in ``needed`` and perhaps a few others."""
    bit = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    bits = (needed.select(bit.alias("bit")).groupBy(F.shiftright("bit", 5).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 31 as int))")).alias("bits")).toPandas())
    words = np.zeros(FILTER_BITS // 32, dtype=np.uint32)
    words[bits["word"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64).astype(np.uint32)
    wanted = docs.sparkSession.sparkContext.broadcast(words)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        for batch in batches:
            at = batch["bit"].to_numpy()
            batch = batch.filter(pa.array((wanted.value[at >> 5] >> (at & 31).astype(np.uint32) & 1).astype(bool)))
            row = 0
            for hashes, ends in shingler.sets(batch["text"]):
                sizes = np.diff(ends, prepend=0)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
                sets = mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64))
                yield pa.RecordBatch.from_arrays([
                    batch["id"].slice(row, len(sizes)), pa.array(sets.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(hashes.view(np.int64))),
                ], ["id", "node", "shingles"])
                row += len(sizes)

    return (docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "text").select("id", bit.alias("bit"), "text")
            .mapInArrow(read, "id bigint, node bigint, shingles array<bigint>"))


def join_region(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between ``sets`` that connect exactly those that chains of similar sets connect."""
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    group, links, known = np.arange(len(sets)), [], []
    marked = np.zeros(flat.max() + 1, dtype=bool)
    reach = 1 - percent / 100 + 1e-9
    for p in range(len(sets) - 1):
        small, large = np.minimum(sizes, sizes[p]), np.maximum(sizes, sizes[p])
        open_ = (group != group[p]) & (100 * small >= percent * large)
        open_[:p + 1] = False
        for distances in known:
            open_ &= np.abs(distances - distances[p]) <= reach
        if not open_.any():
            continue
        own = flat[starts[p]:starts[p] + sizes[p]]
        marked[own] = True
        remember = len(known) < REMEMBERED
        if remember or open_.sum() > len(sets) // 4:
            shared = np.add.reduceat(marked[flat], starts, dtype=np.int64)
        else:
            shared = np.zeros(len(sets), dtype=np.int64)
            for x in np.flatnonzero(open_):
                shared[x] = np.count_nonzero(marked[flat[starts[x]:starts[x] + sizes[x]]])
        marked[own] = False
        union = sizes + sizes[p] - shared
        if remember:
            known.append(1 - shared / union)
        for x in np.flatnonzero(open_ & (100 * shared >= percent * union)):
            if group[x] != group[p]:
                links.append((p, int(x)))
                group[group == group[x]] = group[p]
    return links


def _regions(members: DataFrame, value: str, use: Callable[[list, list], tuple[list, list]], names: str) -> DataFrame:
    """Rows of two columns that ``use`` makes of each region's nodes and their ``value``."""
    first, second = names.split()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(region: int, nodes: list, values: list) -> pa.RecordBatch:
            made = use(nodes, values) if len(nodes) > 1 else ([], [])
            left = [region] * len(made[1]) if made[0] is None else made[0]
            return pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(made[1], pa.int64())], [first, second])

        region, nodes, values = None, [], []
        for batch in batches:
            for row, (r, node) in enumerate(zip(batch["region"].to_pylist(), batch["node"].to_pylist())):
                if r != region:
                    if len(nodes) > 1:
                        yield result(region, nodes, values)
                    region, nodes, values = r, [], []
                if node not in nodes[-1:]:  # copies of a text come one after the other
                    nodes.append(node)
                    found = batch[value][row]
                    values.append(found.values.to_numpy().copy() if value == "shingles" else found.as_py())
        yield result(region, nodes, values)

    return (members.select("region", "node", value).repartition("region").sortWithinPartitions("region", "node")
            .mapInArrow(read, f"{first} bigint, {second} bigint"))


def _with_partners(members: DataFrame, percent: int) -> DataFrame:
    """``region, node`` of the members whose parity maps allow a link within their region."""
    def allowed(nodes: list[int], maps: list[bytes]) -> tuple[None, list[int]]:
        sizes = np.array([int.from_bytes(m[:8], "big") for m in maps])
        lengths = np.array([len(m) - 8 for m in maps])
        partner = np.zeros(len(maps), dtype=bool)
        # Linked sets differ less than twofold in size, so their maps have equal or adjacent lengths.
        for length in np.unique(lengths):
            own, wider = np.flatnonzero(lengths == length), np.flatnonzero(lengths == 2 * length)
            read = lambda rows: np.frombuffer(b"".join(maps[i][8:] for i in rows), dtype=np.uint64)
            folded = read(wider).reshape(len(wider), 2, length // 8)
            bits = np.concatenate([read(own).reshape(len(own), length // 8), folded[:, 0] ^ folded[:, 1]])
            rows = np.concatenate([own, wider])
            for i, row in enumerate(own):
                others = rows[i + 1:]
                near = 100 * np.minimum(sizes[others], sizes[row]) >= percent * np.maximum(sizes[others], sizes[row])
                at = np.flatnonzero(near)
                differ = np.bitwise_count(bits[i + 1:][at] ^ bits[i]).sum(axis=1, dtype=np.int64)
                # |x ^ y| <= (1 - t) / (1 + t) * (|x| + |y|) for linked sets
                found = others[at[(100 + percent) * differ <= (100 - percent) * (sizes[others[at]] + sizes[row])]]
                partner[found] = True
                partner[row] |= len(found) > 0
        return None, [node for node, p in zip(nodes, partner) if p]

    return _regions(members, "parity", allowed, "region node")


def _links(members: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` within each region of ``region, node, shingles``."""
    def linked(nodes: list[int], sets: list[np.ndarray]) -> tuple[list[int], list[int]]:
        found = join_region(sets, percent)
        return [nodes[a] for a, _ in found], [nodes[b] for _, b in found]

    return _regions(members, "shingles", linked, "a b")


def near_duplicate_groups(docs: DataFrame, *, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id``, one row per row of ``docs``.

    Two documents are linked if their sets of distinct ``width``-word shingles (A-Z lower-cased)
    have a Jaccard similarity of at least ``percent`` / 100. ``component_id`` is the smallest
    ``doc_id`` reachable by links, the document's own included. A text of fewer words is one
    shingle. Empty and NULL texts have no shingles and are linked with nothing. Rows with a NULL id
    take part and get the smallest id of their group, if it has one. Other columns are ignored.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be above 50 and at most 100")
    docs = docs.select("doc_id", "text")
    signatures = stored(_signatures(docs, width, percent), "signatures")
    members = stored(_memberships(signatures, percent), "memberships")
    blocks = members.groupBy("pivot").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"))
    # A member of block i meets every block, its own included, in the task named by both.
    own, others = F.pmod("node", "blocks"), F.sequence(F.lit(0), F.col("blocks") - 1)
    placed = (members.join(blocks, "pivot")
              .select("node", "pivot", own.alias("i"), F.explode(others).alias("j"))
              .select("node", F.xxhash64("pivot", F.least("i", "j"), F.greatest("i", "j")).alias("region")))
    # The size goes in front of the parity map.
    maps = signatures.select("node", F.concat(F.unhex(F.lpad(F.hex("n"), 16, "0")), "parity").alias("parity")).dropDuplicates(["node"])
    close = stored(_with_partners(placed.join(maps, "node"), percent).join(
        members.select("node", "id").distinct(), "node"), "close-members")
    sets = _shingle_sets(docs, close, width)
    links = _links(close.join(sets, ["id", "node"]), percent)
    roots = connected_components(links)

    # Equal texts are one node and may be very many, and so may the nodes of one component. The rows of such
    # a group stay in the tasks that hold them instead of meeting in one.
    filled = signatures.where("n > 0")
    nodes = filled.groupBy("node").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies"))
    rooted = stored(nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "rooted")
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"), F.count("*").alias("nodes"))
    named = stored(join_groups(rooted, groups, "root", "nodes", rooted.count()).select("node", "copies", "component_id"), "named")
    return (join_groups(filled, named, "node", "copies", filled.count())
            .select("doc_id", F.col("n").alias("n_shingles"), "component_id")
            .unionByName(signatures.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))))


def drop_near_duplicates(docs: DataFrame, *, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Repeated rows of one document become one row. Rows with a NULL id stay.
    """
    groups = near_duplicate_groups(docs, width=width, percent=percent)
    later = groups.where("component_id < doc_id").select("doc_id").distinct()
    text = F.xxhash64(F.coalesce("text", F.lit("")))
    own = "text_" + "_".join(docs.columns)  # longer than any of the columns' names
    return (docs.join(later, "doc_id", "left_anti").withColumn(own, text)
            .dropDuplicates(["doc_id", own]).select(*docs.columns))


def run_ngram_jaccard_join(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 90 percent of their three-word shingles."""
    return near_duplicate_groups(read_table(spark, tables, "documents"), width=3, percent=90)
