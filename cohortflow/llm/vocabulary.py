"""Byte-pair encoding with the vocabulary files of public tokenizers.

A text is cut where no token can reach across: between two bytes that never stand side by side
inside any token of the vocabulary. Merges on either side of such a cut cannot affect each other,
so each fragment is encoded alone and the results are joined. Words recur, and so do fragments;
each task remembers those it has seen.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: Characters of fragments that a task remembers before it starts afresh, and of the longest it remembers.
REMEMBERED, LONGEST = 1 << 20, 100
#: Bytes of words that it remembers where white space is no part of tokens.
KNOWN_WORDS = 1 << 23
#: White space at which the usual split patterns begin a new piece.
SPACES = " \n\t\r"
#: Marks that most often follow a word.
MARKS = frozenset(".,;:!?")
OTHER_SPACES = regex.compile(r"[^\S\n ]+")
#: The split patterns of the two kinds of vocabulary files.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Encodes texts to ids and back, as the tokenizers library does with the same file.

    Fragments new to a task are encoded by tiktoken with the file's own vocabulary and merge order,
    which is several times faster; those that hold a special token are left to the file's library.
    """

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model = stored["model"]
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.size = max([*model["vocab"].values(), *self.special.values()]) + 1
        alphabet = _byte_alphabet()
        self.end = model["end_of_word_suffix"] or ""
        self.pieces = [b""] * self.size
        ranks, ends = {}, {}
        for token, i in model["vocab"].items():
            if token in self.special:
                continue
            ended = self.end and token.endswith(self.end)
            piece = bytes(alphabet[c] for c in (token[:-len(self.end)] if ended else token))
            self.pieces[i] = piece
            if self.end and b"\n" in piece:
                continue  # white space is no part of words, which leaves the line break to end them
            (ends if ended and len(piece) == 1 else ranks)[piece + b"\n" * bool(ended)] = i
        for token, i in self.special.items():
            self.pieces[i] = token.encode()
        self.lengths = np.array([len(p) for p in self.pieces], dtype=np.int64)
        self._ranks = ranks, ends
        self.fragments = re.compile(self._pattern())
        self.seen: dict[str, bytes] = {}
        self.held = 0
        self.words = None

    @functools.cached_property
    def tokenizer(self):
        """The file's own library, loaded for the first text that holds a special token."""
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @functools.cached_property
    def encoder(self):
        """tiktoken's encoder: a rank for each piece, in the order of the ids, word ends first."""
        from tiktoken import Encoding
        ranks, ends = self._ranks
        if self.end:
            ranks[b"\n"] = -1
        order = sorted(ends, key=ends.get) + sorted(ranks, key=ranks.get)
        known = ends | ranks
        self.ids = np.array([known[p] for p in order], dtype=np.int64)
        self.id_of_rank = self.ids.tolist()
        self.gap = order.index(b" ")
        return Encoding("fragments", pat_str=r"[^\n ]+\n| " if self.end else PIECES,
                        mergeable_ranks={p: r for r, p in enumerate(order)}, special_tokens={})

    def _encode_new(self, fragments: list[str]) -> list[bytes]:
        if self.end:
            return self._encode_words(fragments)
        encode = self.encoder.encode_ordinary
        ids = self.id_of_rank
        return [array("I", [ids[r] for r in encode(f)]).tobytes() for f in fragments]

    def _encode_words(self, fragments: list[str]) -> list[bytes]:
        """All fragments in one text, with an end after each word and gaps between fragments."""
        ended = " ".join([f + "\n" if f.isalpha() else f"{f[:-1]}\n{f[-1]}\n" if f[-1:] in MARKS and f[:-1].isalpha()
                          else OTHER_SPACES.sub("", WORD_PIECES.sub("\\g<0>\n", f.strip(SPACES))) for f in fragments])
        ranks = np.array(self.encoder.encode_ordinary(ended), dtype=np.int64)
        cuts = np.flatnonzero(ranks == self.gap)
        cuts = 4 * (cuts - np.arange(len(cuts)))
        found = self.ids[ranks[ranks != self.gap]].astype(np.uint32).tobytes()
        return [found[a:b] for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(found)])]

    def inner_pairs(self) -> np.ndarray:
        """Which byte pairs occur inside a token."""
        inside = np.zeros((256, 256), dtype=bool)
        for piece in self.pieces:
            inside[list(piece[:-1]), list(piece[1:])] = True
        return inside

    def _pattern(self) -> str:
        """Cuts before white space after anything else, where the vocabulary makes that certain.

        Other pairs that no token holds would do for the merges, but the split patterns look ahead
        past white space, so only cuts in front of it leave their pieces as they are.
        """
        inside = self.inner_pairs()
        visible = [b for b in range(256) if chr(b) not in SPACES]
        certain = [c for c in SPACES if not inside[visible, ord(c)].any()]
        if not certain:
            return r"(?s).+"
        space = re.escape("".join(certain))
        return f"[{space}]*[^{space}]+|[{space}]+"

    def _encode_any(self, fragments: list[str]) -> list[bytes]:
        """The ids of fragments new to the task; those with special tokens are left to the file's library."""
        marked = {i for i, f in enumerate(fragments) if "|" in f and any(t in f for t in self.special)}
        if not marked:
            return self._encode_new(fragments) if fragments else []
        plain = iter(self._encode_any([f for i, f in enumerate(fragments) if i not in marked]))
        return [array("I", self.tokenizer.encode(f, add_special_tokens=False).ids).tobytes() if i in marked else next(plain)
                for i, f in enumerate(fragments)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without special tokens at its ends."""
        if self.end:
            return self._encode_by_words(texts)
        split = [self.fragments.findall(t) for t in texts]
        if self.held > REMEMBERED:
            self.seen.clear()
            self.held = 0
        new = list(set().union(*split).difference(self.seen))
        self.seen.update(zip(new, self._encode_any(new)))
        self.held += sum(map(len, new))
        look = self.seen.__getitem__
        found = [np.frombuffer(b"".join(map(look, fragments)), dtype=np.uint32) for fragments in split]
        for f in [f for f in new if len(f) > LONGEST]:
            self.held -= len(f)
            del self.seen[f]
        return found

    def _encode_by_words(self, texts: list[str]) -> list[np.ndarray]:
        """White space is no part of any token here, so every distinct word is encoded once."""
        normal = [unicodedata.normalize("NFC", t).replace("\u03a3", "\u03c3").lower() for t in texts]
        split = pc.ascii_split_whitespace(pa.array(normal, pa.large_string()))
        coded = split.flatten().dictionary_encode()
        if self.words is None or self.words.nbytes > KNOWN_WORDS:
            self.words, self.word_ids, self.word_sizes = coded.dictionary[:0], np.empty(0, np.uint32), np.empty(0, np.int64)
        place = pc.index_in(coded.dictionary, value_set=self.words)
        new = coded.dictionary.filter(pc.is_null(place))
        place = place.fill_null(-1).to_numpy(zero_copy_only=False).copy()
        place[place < 0] = len(self.words) + np.arange(len(new))
        found = self._encode_any(new.to_pylist())
        self.words = pa.concat_arrays([self.words, new])
        self.word_ids = np.append(self.word_ids, np.frombuffer(b"".join(found), dtype=np.uint32))
        self.word_sizes = np.append(self.word_sizes, np.array(list(map(len, found)), dtype=np.int64) // 4)

        word = place[coded.indices.to_numpy()]
        count = self.word_sizes[word]
        ends = np.cumsum(count)
        first = np.cumsum(self.word_sizes) - self.word_sizes
        ids = self.word_ids[np.repeat(first[word] - ends + count, count) + np.arange(count.sum())]
        ends = np.append(0, ends)[np.append(0, np.cumsum(pc.list_value_length(split).to_numpy()))]
        return [ids[a:b] for a, b in zip(ends, ends[1:])]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, loaded once by each Python worker."""
    return Vocabulary(path)


def in_portions(texts: pa.Array, size: int = 1 << 20) -> Iterator[list[str]]:
    """``texts`` in runs of about ``size`` characters, NULL ones as empty texts."""
    portion, held = [], 0
    for text in texts:
        portion.append(text.as_py() or "")
        held += len(portion[-1])
        if held >= size:
            yield portion
            portion, held = [], 0
    if portion:
        yield portion
