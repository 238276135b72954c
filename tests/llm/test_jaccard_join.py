import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortflow.llm import jaccard_join
from cohortflow.llm.components import connected_components
from cohortflow.llm.jaccard_join import drop_near_duplicates, join_region, near_duplicate_groups
from llm.corpus import SCHEMA, odd_texts, prose, rows, words

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def edited(text, share, seed):
    rng = random.Random(seed)
    return " ".join(f"new{rng.random()}" if rng.random() < share else w for w in text.split(" "))


def expected(data, width, percent):
    def shingles(text):
        w = words((text or "").translate(LOWER))
        return {tuple(w[i:i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} - {()}

    sets, root = [shingles(t) for _, t, *_ in data], list(range(len(data)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[max(find(i), find(j))] = min(find(i), find(j))
    return {data[i][0]: (len(sets[i]), data[find(i)][0]) for i in range(len(data))}


@pytest.mark.parametrize("width, percent, block", [(3, 90, 2_000_000), (5, 80, 2000)])
def test_groups_equal_all_pairs(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    texts = odd_texts() + [prose(i, 30 + i) for i in range(40)]
    for base in range(6):
        original = prose(1000 + base, 150 * (base + 1))
        texts += [edited(original, share, base * 100 + k) for k, share in enumerate([0, 0, .005, .01, .02, .02, .03, .04, .1, .4])]
    texts += [t.upper() for t in texts[-5:]] + ["one", "Two words"]
    data = rows(texts)
    got = near_duplicate_groups(spark.createDataFrame(data, SCHEMA), width=width, percent=percent).collect()
    want = expected(data, width, percent)
    assert len(got) == len(data)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == want
    assert len({c for _, c in want.values()}) < len(data) - 20


def test_region_links_span_the_groups():
    rng = np.random.default_rng(3)
    base = np.arange(200)
    sets = [np.unique(np.where(rng.random(200) < rng.choice([0, .02, .05, .3]), rng.integers(1000, 9000, 200), base)) for _ in range(80)]
    groups = list(range(80))
    for i in range(80):
        for j in range(i):
            shared = len(np.intersect1d(sets[i], sets[j]))
            if 100 * shared >= 90 * (len(sets[i]) + len(sets[j]) - shared):
                groups = [groups[j] if g == groups[i] else g for g in groups]
    links = join_region(sets, 90)
    found = list(range(80))
    for a, b in links:
        assert groups[a] == groups[b]
        found = [found[a] if g == found[b] else g for g in found]
    assert len(links) == 80 - len(set(groups)) and len(set(found)) == len(set(groups))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 200), (300, 300)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_one_document_of_each_group_stays(spark):
    base = prose(1, 300)
    data = rows([base, edited(base, .01, 1), prose(2, 300), base, None, ""])
    df = spark.createDataFrame(data + data[:3], SCHEMA).withColumn("root", F.lit(1)).withColumn("n", F.lit(2))
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 4, 5]
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    no_id = spark.createDataFrame([(None, base, None, None, None), (7, base, None, None, None)], SCHEMA)
    assert {r["component_id"] for r in near_duplicate_groups(no_id).collect()} == {7}
