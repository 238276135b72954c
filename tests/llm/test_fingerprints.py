import hashlib

from pyspark.sql import functions as F

from cohortflow.llm.fingerprints import compare_with_edits, containment, sketch
from llm.corpus import SCHEMA, odd_texts, prose, rows, words


def test_edited_texts_follow_descending_ids(spark):
    texts = odd_texts() + [prose(i, 150) for i in range(60)]
    data = [(i * i, *r[1:]) for i, r in enumerate(rows(texts))]
    got = {r["doc_id"]: r for r in compare_with_edits(spark.createDataFrame(data, SCHEMA).repartition(7)).collect()}
    order = sorted(((r[0], r[1] or "") for r in data), reverse=True)
    assert len(got) == len(data)
    for (doc_id, text), (_, following) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert got[doc_id]["n_chars"] == len(text)
        assert got[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()


def test_likeness(spark):
    data = rows([prose(1, 900), prose(1, 900), prose(2, 900), None, ""])
    got = {r["doc_id"]: r for r in compare_with_edits(spark.createDataFrame(data, SCHEMA)).collect()}
    assert got[0]["fingerprint"] == got[1]["fingerprint"] != got[2]["fingerprint"]
    assert got[1]["near_next"] == 1 and got[2]["near_next"] < 0.1
    assert 0.3 < got[2]["near_edited"] < 0.75
    assert got[4]["near_next"] == 1 and got[3]["near_next"] == 0, "empty texts are alike, an empty and a full one are not"


def test_sketches_merge_and_estimate_containment(spark):
    small, large = prose(3, 1500), "\n".join([prose(4, 9000), prose(3, 1500), prose(6, 9000)])
    row = spark.range(1).select(sketch(F.lit(small)).alias("a"), sketch(F.lit(large)).alias("b"),
                                sketch(F.lit(prose(5, 1500))).alias("c"))
    near, far, size, total = row.select(containment(F.col("a"), F.col("b")), containment(F.col("c"), F.col("b")),
                                        F.size("a"), F.size("b")).first()
    assert near > 0.95 and far < 0.05 and 5 * size < total


def test_short_passages_are_found_in_long_texts(spark):
    long = prose(1, 6000)
    every = long.split(" ")
    kept = spark.range(1).select(sketch(F.lit(long))).first()[0]
    passages = spark.createDataFrame([(" ".join(every[i:i + 10]),) for i in range(0, 5000, 25)], "text string")
    near = containment(sketch(F.col("text")), F.lit(kept))
    assert passages.where(near == 1).count() > 0.95 * 200


def test_one_row_is_its_own_next_and_empty_tables_work(spark):
    assert compare_with_edits(spark.createDataFrame([], SCHEMA)).count() == 0
    only = compare_with_edits(spark.createDataFrame([(None, "a b c d e f", None, None, None)], SCHEMA)).collect()
    assert len(only) == 1 and only[0]["near_next"] == 1
    same = compare_with_edits(spark.createDataFrame(rows([prose(1, 30)]) * 5, SCHEMA)
                              .withColumn("guest", F.lit(1)).withColumn("range", F.lit(2))).collect()
    assert len(same) == 5 and {r["near_next"] for r in same} == {1.0}


def test_fingerprints_are_smaller_than_texts_and_close_to_exact_containment(spark):
    parts = [prose(i, 400) for i in range(12)]
    texts = ["\n".join(parts[i:i + n]) for i in range(9) for n in (1, 3)]
    got = compare_with_edits(spark.createDataFrame(rows(texts), SCHEMA)).orderBy("doc_id").collect()
    shingles = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(words, texts)]
    assert sum(len(r["fingerprint"]) for r in got) < 0.6 * sum(map(len, texts))
    for i, r in enumerate(got):
        a, b = shingles[i], shingles[i - 1]
        assert abs(r["near_next"] - len(a & b) / min(len(a), len(b))) < 0.1
