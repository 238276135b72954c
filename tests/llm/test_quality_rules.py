from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortflow.llm.quality_rules import SYMBOLS, score_quality
from llm.corpus import SCHEMA, odd_texts, prose, rows, words


def expected(text):
    w = words(text)
    seen = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
    inside = {i + k for i in range(len(w) - 7) if seen[tuple(w[i:i + 8])] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if words(x)]
    return (len(w), sum(map(len, w)), sum(c in SYMBOLS for c in text or ""), len(lines) - len(set(lines)),
            len(inside), len(w) < 20 or 100 * len(inside) > 30 * len(w))


def test_counts_equal_plain_python(spark):
    data = rows(odd_texts() + [prose(i, 200) + "\n" + prose(i, 40 * i) for i in range(12)])
    got = score_quality(spark.createDataFrame(data, SCHEMA)).collect()
    assert len(got) == len(data)
    for r in got:
        assert tuple(r[1:7]) == expected(data[r["doc_id"]][1]), r["doc_id"]


def test_lines_shared_by_a_host_reject_what_they_fill(spark):
    menu = "home about contact imprint terms of use privacy and all the other pages you may like to see today"
    texts = [f"{menu}\n{prose(i, 12)}" for i in range(30)] + [f"{menu}\n{prose(100 + i, 200)}" for i in range(5)]
    copies = [prose(999, 60)] * 40
    data = [(i, t, "en", "a", 0) for i, t in enumerate(texts + copies)] + [(500, f"{menu}\nmore here now", "en", "b", 0)]
    got = {r["doc_id"]: r for r in score_quality(spark.createDataFrame(data, SCHEMA), kept_share=0.5).collect()}
    assert not any(got[i]["kept"] for i in range(30))
    assert all(got[i]["kept"] for i in range(30, 35)), "mostly own words"
    assert all(got[35 + i]["kept"] for i in range(40)), "exact copies are one document"
    assert got[500]["kept"], "another host counts for itself"


def test_common_lines_are_removed_and_the_limit_follows_the_host(spark):
    own = [prose(i, 60) for i in range(30)]
    near = [f"{prose(999, 200)}\nending {i}" for i in range(25)]
    data = [(i, f" Home About\n{t}\nhome about", "en", "small", 0) for i, t in enumerate(own)] + [
        (100 + i, t, "en", "large", 0) for i, t in enumerate(near + [prose(2000 + i, 30) for i in range(600)])]
    got = {r["doc_id"]: r for r in score_quality(spark.createDataFrame(data, SCHEMA)).collect()}
    assert [got[i]["text"] for i in range(30)] == own
    assert all(got[100 + i]["kept"] and got[100 + i]["text"] == t for i, t in enumerate(near)), "few of a large host"


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert score_quality(empty).count() == 0
    more = spark.createDataFrame(rows([prose(1, 50)] * 2), SCHEMA).withColumns(
        {c: F.lit("x") for c in ("key", "host", "line", "words", "n_words", "kept")})
    assert [r["n_words"] for r in score_quality(more).collect()] == [50, 50]


@pytest.mark.parametrize("copies", [3])
def test_repeated_rows_keep_their_rows(spark, copies):
    df = spark.createDataFrame(rows([prose(5, 80)]) * copies, SCHEMA)
    assert score_quality(df).count() == copies
