import hashlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortflow.llm import token_alignment
from cohortflow.llm.token_alignment import align, align_tokens, merge_pieces
from cohortflow.llm.vocabulary import tokenizer_path
from llm.corpus import SCHEMA, odd_texts, prose, rows

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"
TRICKY = ["<|endoftext|>a <|endoftext|>", "<s>x</s> <0x41>", "▁x", "  a  b\n\n c", "a\x00b\t\tc", "日本 ﬁ é́", " "]


def spans(lengths):
    ends = np.cumsum(lengths).tolist()
    return list(zip([0, *ends], ends))


def brute_force(texts):
    """Tokens from the two libraries, and every pair of them compared."""
    own = Tokenizer.from_file(tokenizer_path(A))
    own.encode_special_tokens = True
    other = SentencePieceProcessor(model_file=tokenizer_path(B))
    shown = {c: b for b, c in byte_characters().items()}
    docs = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = own.encode(" " + (text or ""), add_special_tokens=False).ids
        b = other.encode(text or "")
        a_bytes = [bytes(shown[c] for c in own.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(other.id_to_piece(i)[3:5], 16)]) if other.is_byte(i)
                   else other.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not whole == b"".join(a_bytes) == b"".join(b_bytes):
            docs.append(([], [], [], []))
            continue
        sa, sb = spans(list(map(len, a_bytes))), spans(list(map(len, b_bytes)))
        links, j = [], 0
        for i, (s, e) in enumerate(sa):
            links += [(a[i], b[k]) for k, (t, f) in enumerate(sb[max(0, j - 50):j + 50], max(0, j - 50)) if t < e and s < f]
            while j < len(sb) and sb[j][1] <= e:
                j += 1
        groups, cuts = [], sorted({e for _, e in sa} & {e for _, e in sb})
        for s, e in zip([0, *cuts], cuts):
            groups.append("|".join(",".join(str(i) for i, (t, f) in zip(ids, own_spans) if s <= t and f <= e)
                                   for ids, own_spans in ((a, sa), (b, sb))))
        docs.append((a, b, groups, links))
    held = Counter(p for *_, links in docs for p in set(links))
    most = {}
    for (a, _), n in held.items():
        most[a] = max(most.get(a, 0), n)
    return [(len(a), len(b), len(g), len(links), hashlib.sha256(";".join(g).encode()).hexdigest() if g else "",
             sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links)) for a, b, g, links in docs]


def byte_characters():
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(rest)}


@pytest.mark.parametrize("block", [1 << 21, 300])
def test_equals_comparing_all_tokens(spark, monkeypatch, block):
    texts = [t for t in odd_texts() if len(t or "") < 2000] + TRICKY + [prose(i, 60) for i in range(40)] + [prose(3, 60)] * 3
    df = spark.createDataFrame(rows(texts), SCHEMA).repartition(3)
    monkeypatch.setattr(token_alignment, "BLOCK", block)
    got = sorted(align_tokens(df, tokenizer_path(A), tokenizer_path(B)).collect())
    assert [tuple(r)[1:] for r in got] == brute_force(texts)
    assert [r["doc_id"] for r in got] == list(range(len(texts)))


def test_long_and_missing_texts(spark):
    texts = [prose(9, 150_000), None, "x" * 300_000]
    got = sorted(align_tokens(spark.createDataFrame(rows(texts), SCHEMA), tokenizer_path(A), tokenizer_path(B)).collect())
    assert got[0]["n_links"] == got[0]["n_a"] + got[0]["n_b"] - got[0]["n_groups"] > 1e6 / 2
    assert tuple(got[1])[1:] == (0, 0, 0, 0, "", 0, 0)
    none = align_tokens(spark.createDataFrame([], SCHEMA), tokenizer_path(A), tokenizer_path(B))
    assert none.count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 7, 1000])
def test_pieces_give_the_same_overlaps(size):
    rng = np.random.default_rng(size)
    for _ in range(50):
        total = int(rng.integers(1, 60))
        a, b = (np.append(np.flatnonzero(rng.random(total - 1) < p) + 1, total) for p in rng.random(2))
        i, j, common = align(a, b, size)
        spans_a, spans_b = list(zip([0, *a], a)), list(zip([0, *b], b))
        expected = [(x, y) for x, (s, e) in enumerate(spans_a) for y, (t, f) in enumerate(spans_b) if t < e and s < f]
        assert list(zip(i.tolist(), j.tolist())) == expected
        assert [min(a[x], b[y]) for x, y in zip(i[common], j[common])] == sorted(set(a) & set(b))
        cuts = merge_pieces(a, b, size)
        assert (np.diff(cuts.sum(axis=1))[:-1] == size).all() and cuts[-1].tolist() == [len(a), len(b)]
