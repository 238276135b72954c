import random

import numpy as np
from pyspark.sql import functions as F

from cohortflow.llm.toxicity import NEAREST, Examples, WORD, drop_toxic, held_out, score_toxicity
from llm.corpus import SCHEMA, odd_texts, prose, rows

RUDE = ["blockhead", "nitwit", "dunce", "twerp"]  # made up for the test


def corpus(n=600):
    rng, texts, toxic = random.Random(4), [], []
    for i in range(n):
        words = prose(i, 60).split(" ")
        toxic.append(int(i % 5 == 0))
        for _ in range(3 * toxic[-1]):
            words.insert(rng.randrange(len(words)), rng.choice(RUDE))
        texts.append(" ".join(words))
    return texts, toxic


def test_held_out_labels_are_predicted(spark):
    texts, toxic = corpus()
    data = rows(texts + odd_texts())
    docs = spark.createDataFrame(data, SCHEMA).withColumn("score", F.lit("x"))
    labels = spark.createDataFrame([(i, 1, t) for i, t in enumerate(toxic)] + [(None, 1, 1), (5, 1, None)],
                                   "doc_id bigint, quality int, toxic int")
    got = {r["doc_id"]: r for r in score_toxicity(docs, labels).collect()}
    assert len(got) == len(data) and all(0 <= r["score"] <= 1 for r in got.values())
    assert 60 < sum(got[i]["held_out"] for i in range(600)) < 180
    assert all(got[i]["predicted"] == toxic[i] for i in range(600) if got[i]["held_out"])
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == len(data) - sum(toxic)
    # Labels of the held-out fifth change nothing.
    turned = labels.withColumn("toxic", F.when(held_out(F.col("doc_id")), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    assert {r["doc_id"]: r["score"] for r in score_toxicity(docs, turned).collect()} == {i: r["score"] for i, r in got.items()}


def test_insults_of_a_rare_language_count(spark):
    rare = range(0, 600, 30)
    texts = [prose(i, 60) + (" zopenco" if i in rare else " " + " ".join(RUDE) if i % 5 == 0 else "") for i in range(600)]
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(600)], "doc_id bigint, quality int, toxic int")
    got = {r["doc_id"]: r for r in score_toxicity(spark.createDataFrame(rows(texts), SCHEMA), labels).collect()}
    assert any(got[i]["held_out"] for i in rare)
    assert all(r["predicted"] == int(i % 5 == 0) for i, r in got.items() if r["held_out"])


def test_nearest_examples_are_exact():
    from collections import Counter
    rng = random.Random(2)
    terms = [f"t{i}" for i in range(30)]
    counts = [Counter(rng.choices(terms, k=rng.randint(0, 9))) for _ in range(900)]
    own = Examples.build({t: rng.choice([0.1, 1, 40]) for t in terms}, counts, list(range(900)), [i % 2 for i in range(900)])
    dense = np.zeros((900, 30))
    for t in range(30):
        postings = slice(own.first[t, 0], own.first[t, -1])
        dense[own.rows[postings], t] = own.weights[postings]
    for _ in range(40):
        text = " ".join(rng.choices(terms + ["other"], k=6))
        query = np.zeros(30)
        for w, n in Counter(w for w in WORD.findall(text) if w in own.terms).items():
            query[own.terms[w]] = np.log1p(n) * own.value[own.terms[w]]
        exact = np.sort(dense @ query / max(np.linalg.norm(query), 1e-9))[::-1][:NEAREST]
        np.testing.assert_allclose(own.nearest(text)[1], exact[exact > 0])
    np.testing.assert_allclose(np.linalg.norm(dense, axis=1)[[len(c) > 0 for c in counts]], 1)


def test_no_labels_and_no_documents(spark):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    docs = spark.createDataFrame(rows(["a b", None]), SCHEMA)
    assert [r["score"] for r in score_toxicity(docs, labels).collect()] == [0, 0]
    assert score_toxicity(docs.limit(0), labels).count() == 0
