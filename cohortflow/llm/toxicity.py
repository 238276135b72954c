"""Toxicity by the nearest labelled examples, with those examples as evidence.

Labelled texts become TF-IDF vectors over the terms that toxic texts hold more often than others, each
weighted by how strongly it is linked with the label. A document is scored by the votes of its nearest
examples by cosine. The examples are held in an inverted index cut into blocks. For each term a block
keeps its largest weight, so whole blocks that cannot hold one of the nearest are passed over and the
search stays exact.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.sources.tables import read_table

WORD = re.compile(r"\w+")
#: Labelled rows that the examples are drawn from, evenly by a hash of their ids.
EXAMPLES = 10_000
NEAREST = 25
BLOCK = 64
#: Blocks that are searched before the others are compared with what was found.
PROMISING = 16
ROUNDING = 1e-9
#: Terms count that are over so many times as frequent among toxic examples as among clean ones.
LEAST_RATIO = 2
#: The overall share of toxic examples votes with the weight of one perfect match.
PRIOR_WEIGHT = 1.0


@dataclass
class Examples:
    """Labelled examples in a block-max inverted index.

    ``rows`` and ``weights`` hold the postings of one term after the other. Those of term ``t`` in block ``b``
    begin at ``first[t, b]`` and end at ``first[t, b + 1]``; ``largest[t, b]`` is their largest weight.
    """

    terms: dict[str, int]
    value: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    first: np.ndarray
    largest: np.ndarray
    prior: float

    @classmethod
    def build(cls, links: dict[str, float], counts: list[Counter], ids: list[int], toxic: list[int]) -> Examples:
        """``links`` says for each term how much its weight counts; ``counts`` has the terms of each example."""
        place = {t: i for i, t in enumerate(links)}
        row = np.repeat(np.arange(len(counts)), np.array([len(c) for c in counts], dtype=np.int64))
        term = np.array([place[t] for c in counts for t in c], dtype=np.int64)
        value = np.log((1 + len(counts)) / (1 + np.bincount(term, minlength=len(links)))) + 1
        value *= np.array(list(links.values()), dtype=float)
        weight = np.log1p(np.array([n for c in counts for n in c.values()], dtype=float)) * value[term]
        weight /= np.sqrt(np.bincount(row, weight ** 2, len(counts)))[row]
        n_blocks = -(-len(counts) // BLOCK)
        largest = np.zeros((len(links), n_blocks))
        np.maximum.at(largest, (term, row // BLOCK), weight)
        order = np.argsort(term, kind="stable")  # rows stay in order within a term
        cell = (term * n_blocks + row // BLOCK)[order]
        starts = np.arange(len(links))[:, None] * n_blocks + np.arange(n_blocks + 1)
        return cls(place, value, np.array(ids, dtype=np.int64), np.array(toxic, dtype=float), row[order], weight[order],
                   np.searchsorted(cell, starts), largest, float(np.mean(toxic)) if toxic else 0.0)

    def _cosines(self, terms: np.ndarray, query: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The examples in ``blocks`` that share a term with the query, and their cosines."""
        first = self.first[terms[:, None], blocks].ravel()
        n = self.first[terms[:, None], blocks + 1].ravel() - first
        at = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
        cosines = np.bincount(self.rows[at], self.weights[at] * np.repeat(np.repeat(query, len(blocks)), n))
        rows = np.flatnonzero(cosines)
        return rows, cosines[rows]

    def nearest(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The examples with the largest cosines above 0, and those cosines."""
        found = Counter(w for w in WORD.findall(text.lower()) if w in self.terms)
        best, scores = np.empty(0, dtype=np.int64), np.empty(0)
        if not found:
            return best, scores
        terms = np.array([self.terms[w] for w in found])
        query = np.log1p(np.array(list(found.values()), dtype=float)) * self.value[terms]
        query /= np.linalg.norm(query)
        bounds = query @ self.largest[terms]
        order = np.argsort(-bounds, kind="stable")
        # The most promising blocks come first. What they hold rules out most of the others.
        for blocks in (order[:PROMISING], order[PROMISING:]):
            blocks = blocks[bounds[blocks] > (scores[-1] - ROUNDING if len(scores) == NEAREST else 0)]
            rows, cosines = self._cosines(terms, query, blocks)
            best, scores = np.concatenate([best, rows]), np.concatenate([scores, cosines])
            top = np.lexsort((best, -scores))[:NEAREST]
            best, scores = best[top], scores[top]
        return best, scores

    def score(self, text: str) -> tuple[float, np.ndarray, np.ndarray]:
        """The share of toxic votes, each example weighing as much as its cosine."""
        best, cosines = self.nearest(text)
        votes = cosines @ self.toxic[best] + PRIOR_WEIGHT * self.prior
        return float(votes / (cosines.sum() + PRIOR_WEIGHT)), best, cosines


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the ids, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def _link(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log-likelihood ratio of how many toxic and clean examples hold a term."""
    share = (toxic + clean) / (n_toxic + n_clean)
    part = lambda seen, n: seen * np.log(np.maximum(seen, 1e-9) / np.maximum(n * share, 1e-9)) + (
        (n - seen) * np.log(np.maximum(n - seen, 1e-9) / np.maximum(n * (1 - share), 1e-9)))
    return 2 * (part(toxic, n_toxic) + part(clean, n_clean))


def learn_examples(docs: DataFrame, labels: DataFrame, size: int = EXAMPLES) -> Examples:
    """An index over at most ``size`` labelled documents outside the held-out fifth.

    The classifier is fitted on this sample only; its size bounds what reaches the driver. Terms count
    by the log-likelihood ratio of their link with the label. Weak ones are kept: texts of a language with
    few examples have no others.
    """
    labelled = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
                .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    # The lowest hashes are all in this share of their range, so only about twice the sample is sorted.
    share = min(1.0, (2 * size + 100) / max(labelled.count(), 1))
    order = F.xxhash64("doc_id")
    chosen = labelled.where(order / 2.0 ** 64 + 0.5 <= share).orderBy(order).limit(size)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [sorted(set(WORD.findall((t.as_py() or "").lower()))) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], pa.array(words, pa.list_(pa.string()))],
                                             ["doc_id", "toxic", "words"])

    examples = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", F.col("toxic").cast("int"))), "doc_id")
    words = examples.mapInArrow(count, "doc_id bigint, toxic int, words array<string>")
    n_toxic, n_all = chosen.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    least = max(3, n_toxic // 100)
    seen = (words.select("toxic", F.explode("words").alias("word")).groupBy("word")
            .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).where(F.col("toxic") >= least)
            .orderBy("word").toPandas())  # at most 100 times the words of an average toxic example
    toxic, clean = seen["toxic"].to_numpy(float), seen["clean"].to_numpy(float)
    n_clean = max(n_all - n_toxic, 1)
    link = np.where(toxic / max(n_toxic, 1) > LEAST_RATIO * clean / n_clean,
                    _link(np.minimum(toxic, n_toxic), np.minimum(clean, n_clean), max(n_toxic, 1), n_clean), 0)
    links = {w: float(x) for w, x in zip(seen["word"], link) if x > 0}

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Counter(w for w in WORD.findall((t.as_py() or "").lower()) if w in links) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["toxic"], pa.array([list(c.items()) for c in found], pa.map_(pa.string(), pa.int32()))],
                ["doc_id", "toxic", "terms"])

    held = examples.mapInArrow(vectors, "doc_id bigint, toxic int, terms map<string,int>").collect()
    held.sort(key=lambda r: (sorted(r["terms"] or {}), r["doc_id"]))  # alike examples share blocks
    return Examples.build(links, [Counter(r["terms"] or {}) for r in held], [r["doc_id"] for r in held], [r["toxic"] for r in held])


def score_toxicity(docs: DataFrame, labels: DataFrame, *, size: int = EXAMPLES) -> DataFrame:
    """``doc_id, held_out, score, predicted, evidence``, one row per row of ``docs``.

    ``score`` is between 0 and 1 and ``predicted`` is 1 from 0.5 on. ``evidence`` names the three
    nearest examples with their labels and cosines. A text without telling terms, empty and NULL
    ones too, gets the share of toxic examples as its score. Only ``text`` is an input of the score.
    """
    examples = docs.sparkSession.sparkContext.broadcast(learn_examples(docs, labels, size))
    kind = "score double, evidence array<struct<doc_id:bigint,toxic:int,cosine:double>>"

    @F.arrow_udf(f"struct<{kind.replace('score double', 'score:double').replace('evidence array', 'evidence:array')}>")
    def score(texts: pa.Array) -> pa.Array:
        own, scores, evidence = examples.value, [], []
        for text in texts:
            value, best, cosines = own.score(text.as_py() or "")
            scores.append(value)
            evidence.append([{"doc_id": int(own.ids[b]), "toxic": int(own.toxic[b]), "cosine": float(c)}
                             for b, c in zip(best[:3], cosines)])
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.struct(
            [("doc_id", pa.int64()), ("toxic", pa.int32()), ("cosine", pa.float64())])))], ["score", "evidence"])

    return (docs.select("doc_id", score(F.col("text")).alias("s"))
            .select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "s.score",
                    (F.col("s.score") >= 0.5).cast("int").alias("predicted"), "s.evidence"))


def drop_toxic(docs: DataFrame, labels: DataFrame, *, size: int = EXAMPLES) -> DataFrame:
    """``docs`` without the rows whose text is predicted to be toxic."""
    examples = docs.sparkSession.sparkContext.broadcast(learn_examples(docs, labels, size))

    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([examples.value.score(t.as_py() or "")[0] < 0.5 for t in texts], pa.bool_())

    return docs.where(clean(F.col("text")))


def run_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every document."""
    return score_toxicity(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
