import hashlib
import random

import pytest

from cohortflow.llm import conversation_tree as tree

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string"


def brute_force(conversations):
    """The tree of ``{id: [(role, text), ...]}`` by comparing all beginnings."""
    members = {}
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
    out = []
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        inner = {p[:-1] for p in members if p}
        ends = sorted(i for i in ids if len(conversations[i]) == len(path))
        out.append((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids),
                    sum(len(p) == len(path) + 1 for p in below), sum(p not in inner for p in below),
                    sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=str)


def made_up(seed, n, turns=6):
    """Invented conversations that share many beginnings; every third id is missing, some have no turns."""
    rng = random.Random(seed)
    return {3 * i - 40: [(rng.choice(["user", ""]), rng.choice(["é", "", "hello", "a,b"]) * rng.randint(1, 2))
                         for _ in range(rng.randint(0, turns))] for i in range(n)}


@pytest.mark.parametrize("shard_turns,partitions", [(1 << 16, 3), (5, 2), (60, 4)])
def test_equals_comparing_all_beginnings(spark, monkeypatch, shard_turns, partitions):
    build = tree._shards

    def small(batches):  # the limit has to reach the workers with the function
        tree.SHARD_TURNS = shard_turns
        return build(batches)

    monkeypatch.setattr(tree, "_shards", small)
    talks = made_up(1, 150)
    talks[1000] = [("user", "again")] * 700  # repeated turns, and far more of them than elsewhere
    talks[1001] = [("user", "again")] * 699
    rows = [(i, d, r or None, t or None, "") for i, turns in talks.items() for d, (r, t) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    rows += [(None, 1, "user", "no conversation", "")]
    ids = spark.createDataFrame([(i,) for i in talks] * 2 + [(None,)], "conv_id bigint")
    got = tree.conversation_tree(spark.createDataFrame(rows, SCHEMA).repartition(partitions), ids)
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(talks)


def test_null_and_tied_turn_numbers(spark):
    rows = [(1, None, "user", "first", ""), (1, 0, None, None, ""), (2, 3, "user", "first", ""), (2, 4, "", "", ""),
            (3, 5, "x", "p", ""), (3, 5, "x", "q", ""), (4, 5, "x", "q", ""), (4, 5, "x", "p", "")]
    got = sorted(tree.conversation_tree(spark.createDataFrame(rows, SCHEMA)).collect())
    assert [tuple(r)[:7] for r in got] == [(1, 0, None, 4, 2, 2, 7), (1, 1, 1, 2, 1, 1, 5), (1, 2, 1, 2, 0, 1, 0),
                                           (3, 1, 1, 2, 1, 1, 2), (3, 2, 3, 2, 0, 1, 1)]


def test_no_conversations(spark):
    assert tree.conversation_tree(spark.createDataFrame([], SCHEMA)).count() == 0
