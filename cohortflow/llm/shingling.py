"""Word shingle hashes of many texts at once with numpy, for tasks that already run Python."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes hashed in one go; a longer text is hashed alone.
CHUNK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _inverse_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    up, down = np.full(n, _BASE), np.full(n, inverse)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Distinct ``width``-word shingles of texts, as sorted 64-bit hashes.

    A-Z are lower-cased; words are runs of anything but ASCII white space. A text of fewer words
    is one shingle, and a text without words has none.
    """

    def __init__(self, width: int):
        self.width = width
        self.up, self.down = _inverse_powers(CHUNK)
        self.fold = np.arange(256, dtype=np.uint64) + np.uint64(1)
        self.fold[65:91] += np.uint64(32)
        self.inside = np.ones(256, dtype=bool)
        self.inside[[32, 9, 10, 11, 12, 13]] = False

    def sets(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For successive runs of texts: all their hashes, and where each text's hashes end."""
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK, side="right")) - 1)
            yield self._sets(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
            first = last

    def _sets(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(data)
        if n > len(self.up):
            self.up, self.down = _inverse_powers(n)
        inside = np.zeros(n + 2, dtype=bool)
        inside[1:-1] = self.inside[data]
        change = inside[1:] != inside[:-1]
        change[offsets] |= inside[offsets] & inside[offsets + 1]  # a text may end and the next begin with a word
        edges = np.flatnonzero(change)
        both = offsets[(inside[offsets] & inside[offsets + 1])]
        if len(both):
            edges = np.sort(np.concatenate([edges, np.unique(both)]))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(self.fold[data] * self.up[:n], out=sums[1:])
        words = mix((sums[ends] - sums[starts]) * self.down[starts])

        text = np.searchsorted(offsets, starts, side="right") - 1
        count = np.bincount(text, minlength=len(offsets) - 1)
        hashes = words.copy()
        for k in range(1, self.width):
            hashes[:-k or None] = mix(hashes[:-k or None] * np.uint64(3) + words[k:])
        first = np.cumsum(count) - count
        length = np.zeros(len(words) + self.width, dtype=np.int64)
        np.cumsum(ends - starts, out=length[1:len(words) + 1])
        length[len(words) + 1:] = length[len(words)]
        length = length[self.width:] - length[:len(words)]
        whole = np.arange(len(words)) - first[text] + self.width <= count[text]
        short = np.flatnonzero((count > 0) & (count < self.width))
        for t in short:
            h = words[first[t]:first[t] + 1]
            for w in words[first[t] + 1:first[t] + count[t]]:
                h = mix(h * np.uint64(3) + w)
            hashes[first[t]] = h[0] + np.uint64(count[t])
            length[first[t]] = (ends - starts)[first[t]:first[t] + count[t]].sum()
            whole[first[t]] = True
        # Long shingles are rare ones: the top byte falls with the length, so they sort first.
        rank = (255 - np.minimum(length, 255)).astype(np.uint64)
        hashes = hashes >> np.uint64(8) | rank << np.uint64(56)
        hashes, text = hashes[whole], text[whole]
        size = np.bincount(text, minlength=len(offsets) - 1)
        end = np.cumsum(size)
        for a, b in zip(end - size, end):
            hashes[a:b].sort()
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        return hashes[new], np.cumsum(np.bincount(text[new], minlength=len(offsets) - 1))
