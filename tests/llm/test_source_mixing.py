from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortflow.llm.source_mixing import mix_sources, schedule


def due(n, w, slots):
    """Blocks each source should have had after ``slots``, when spent sources leave their share to the others."""
    had, left = {s: 0.0 for s in n}, slots
    while left > 1e-9:
        lasting = [s for s in n if had[s] < n[s] - 1e-9]
        total = sum(w[s] for s in lasting)
        step = min([left] + [(n[s] - had[s]) * total / w[s] for s in lasting])
        for s in lasting:
            had[s] += step * w[s] / total
        left -= step
    return had


@pytest.mark.parametrize("weights", [None, {"a": 5.0, "b": 1.0, "c": 0.3}])
def test_every_prefix_is_within_one_block_of_its_due_share(spark, weights):
    sizes = {"a": 700, "b": 2000, "c": 95, "d": 31}
    df = spark.createDataFrame(list(sizes.items()), "mix_source string, documents bigint")
    plan = schedule(df, weights, blocks=150).orderBy("slot").collect()
    n = Counter(r["mix_source"] for r in plan)
    w = {s: (weights or {}).get(s, 0.3) if weights else sizes[s] ** 0.5 for s in sizes}
    had = Counter()
    assert [r["slot"] for r in plan] == list(range(len(plan)))
    for r in plan:
        assert r["block"] == had[r["mix_source"]]
        had[r["mix_source"]] += 1
        share = due(n, w, r["slot"] + 1)
        assert all(abs(had[s] - share[s]) < 1 + 1e-6 for s in sizes), r
        assert r["release"] <= r["slot"] < r["deadline"]


def test_every_row_gets_one_place(spark):
    df = (spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "big").when(
        F.col("id") % 50 == 1, None).otherwise(F.concat(F.lit("s"), F.col("id") % 7)).alias("source"), F.lit(1).alias("n")))
    df = df.union(df.limit(40))
    got = mix_sources(df, blocks=200).collect()
    assert sorted(r["mix_position"] for r in got) == list(range(5040))
    by_slot = {}
    for r in got:
        by_slot.setdefault(r["mix_slot"], set()).add((r["source"], r["mix_block"]))
    assert all(len(v) == 1 for v in by_slot.values())


def test_bad_weights_and_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id bigint, source string")
    assert mix_sources(empty).count() == 0
    with pytest.raises(ValueError):
        mix_sources(spark.createDataFrame([(1, "a")], "doc_id bigint, source string"), {"a": 0.0})
