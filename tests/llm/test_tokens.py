import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortflow.llm import token_files
from cohortflow.llm.bpe import decode, encode, round_trip
from cohortflow.llm.token_counts import count_section_tokens, paragraphs
from cohortflow.llm.token_files import compress, read_token_files, write_token_files
from cohortflow.llm.vocabulary import Vocabulary, tokenizer_path
from llm.corpus import SCHEMA, odd_texts, prose, rows

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"
TRICKY = ["<|endoftext|>a <|startoftext|> <|endoftext|>", "  a  b\n\n c", "it's 'twas   x  ", "  \n\n x", "é ́ é", "ΑΣ Σ",
          "a\x00b \x0b\x0c x", "tab\t\tx\r\n", "   x y", "123 4,5 !?'s'd", "don't!'re", "\x1c\x1d x"]


def library(name, texts):
    own = Tokenizer.from_file(tokenizer_path(name))
    ids = [e.ids for e in own.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    return own, ids


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_ids_equal_the_tokenizers_library(name):
    texts = [t or "" for t in odd_texts() + TRICKY + [prose(i, 300) for i in range(30)]]
    assert [x.tolist() for x in Vocabulary(tokenizer_path(name)).encode(texts)] == library(name, texts)[1]


def test_round_trip_digests(spark):
    data = rows(odd_texts() + TRICKY)
    df = spark.createDataFrame(data, SCHEMA).withColumn("ids", F.lit("x"))
    own, ids = library(BYTES, [r[1] for r in data])
    got = {r["doc_id"]: r for r in round_trip(df, tokenizer_path(BYTES)).collect()}
    for (doc_id, *_), x in zip(data, ids):
        assert got[doc_id]["n_tokens"] == len(x)
        assert got[doc_id]["ids_sha256"] == hashlib.sha256(",".join(map(str, x)).encode()).hexdigest()
        text = own.decode(x, skip_special_tokens=False)
        assert got[doc_id]["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    path = tokenizer_path(BYTES)
    back = decode(encode(df, path), path)
    assert back.columns == [*df.columns, "decoded"]
    assert all((r["text"] or "") == r["decoded"] for r in back.collect())
    assert round_trip(spark.createDataFrame([], SCHEMA), path).count() == 0


def test_grammar_expands_and_reads_anywhere():
    rng = np.random.default_rng(1)
    ids = np.concatenate([np.tile(rng.integers(0, 50, 37), 60), np.zeros(99, int), rng.integers(0, 1000, 3000)])
    last = np.zeros(len(ids), dtype=bool)
    last[[10, 11, 500, len(ids) - 1]] = True
    grammar, ends = compress(ids, last, 1000)
    assert len(grammar.symbols) < len(ids) * 0.8 and ends.sum() == 4
    assert (grammar.expand(grammar.symbols) == ids).all()
    assert grammar.lengths(grammar.symbols).sum() == len(ids)
    for a, b in [(0, 1), (5, 90), (499, 503), (len(ids) - 3, len(ids)), (2000, 2000)]:
        assert grammar.read(a, b).tolist() == ids[a:b].tolist()


def test_token_files_give_back_every_document(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_TOKENS", 3000)
    data = rows(odd_texts() + TRICKY + [prose(i, 200) for i in range(60)], start=5)
    path, name = f"{scratch_dir}/tokens", tokenizer_path(WORDS)
    write_token_files(spark.createDataFrame(data, SCHEMA).repartition(5), path, name, end_id=2)
    got = {r["doc_id"]: r for r in read_token_files(spark, path).collect()}
    start = 0
    for (doc_id, *_), ids in zip(data, library(WORDS, [r[1] for r in data])[1]):
        ids = np.array([*ids, 2], dtype="<u4")
        assert tuple(got[doc_id]) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    write_token_files(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/none", name, end_id=2)
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_section_tokens_add_up_and_follow_their_first_character(spark):
    texts = [t or "" for t in odd_texts()[:-1] + TRICKY] + ["one\n\ntwo \n three"]
    df = spark.createDataFrame(rows(texts), SCHEMA).withColumn("section", F.lit(1))
    got = count_section_tokens(df, paragraphs(F.col("text")), tokenizer_path(BYTES)).collect()
    own, _ = library(BYTES, [])
    for doc_id, text in enumerate(texts):
        sections = sorted((r["section"], r["n_chars"], r["n_tokens"]) for r in got if r["doc_id"] == doc_id)
        starts = [a for a, _ in own.encode(text, add_special_tokens=False).offsets]
        assert sum(n for _, n, _ in sections) == len(text) and sum(n for *_, n in sections) == len(starts)
        if text.isascii():
            end = 0
            for _, chars, tokens in sections:
                assert tokens == sum(end <= a < end + chars for a in starts)
                end += chars
    fields = spark.createDataFrame([(1, ["Title", None, " and text"]), (2, None)], "doc_id bigint, f array<string>")
    assert [r["n_tokens"] for r in count_section_tokens(fields, F.col("f"), tokenizer_path(BYTES)).collect()] == [1, 0, 2]
