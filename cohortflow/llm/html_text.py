"""Main text of web pages by a recurrent labeller of their blocks.

A page is cut into leaf blocks of text. Each block is described by hashed vectors of its tag path,
with class and id names, and of its words. A bidirectional LSTM reads the blocks of the whole page
in both directions and tells article text from menus, notices, comments and the like, so a block is
judged by everything around it.
"""

from __future__ import annotations

import html
import math
import random
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.sources.tables import read_table

MARKUP = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>?", re.S)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*["']?([^"'>]*)""", re.I)
PART = re.compile(r"[a-z]+")
WORD = re.compile(r"\w+")

#: Their text is never shown.
HIDDEN = frozenset("script style template noscript title iframe noframes object svg canvas select datalist option".split())
#: Elements in which nothing is markup but their own end tag.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in "script style title iframe noframes textarea".split()}
#: What a page's head may hold; any other element ends it, as its end tag may be left out.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that do not end a block of text.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup "
                   "time tt u var wbr".split())

#: Names that page layouts give to their parts, for the pages that the labeller learns from.
CONTENT_NAMES = ["article", "main", "div.content", "div.post", "section.article-body", "div.entry-content", "div#story",
                 "main.page", "div.text", "td.content"]
OTHER_NAMES = {
    "menu": ["nav", "ul.menu", "div.navbar", "div#navigation", "div.breadcrumb", "ul.links"],
    "header": ["header", "div.header", "div#masthead", "div.banner", "div.topbar"],
    "footer": ["footer", "div.footer", "div#colophon", "div.copyright", "div.legal"],
    "side": ["aside", "div.sidebar", "div.related", "div.widget", "div.recommended", "div.newsletter"],
    "advert": ["div.ad", "div.ads", "div.advert", "div.sponsored", "div.promo", "aside.ad"],
    "notice": ["div.cookie", "div.cookie-notice", "div.consent", "div.notice", "div.alert", "div.popup"],
    "form": ["form", "form.search", "div.login form", "div.subscribe form"],
    "comments": ["section.comments", "div.comment", "div#comments", "ol.comment-list", "div.replies"],
}
PATH_SIZE, WORD_SIZE, HIDDEN_SIZE = 96, 24, 16
INPUT_SIZE = PATH_SIZE + WORD_SIZE + 3
#: Pages whose texts fill the training layouts, and training layouts made of them.
SAMPLE_PAGES, LAYOUTS, STEPS = 300, 1200, 260


def blocks(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """The leaf blocks of a page in order: tag path, text with single spaces, linked characters."""
    found, stack, parts, linked, at, hidden, head = [], [], [], 0, 0, None, None

    def close() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((tuple(name for _, name in stack), text, linked))
        parts, linked = [], 0

    def say(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if any(tag == "a" for tag, _ in stack):
            linked += len(text)

    marks = MARKUP.finditer(page)
    while m := next(marks, None):
        tag = (m[2] or "").lower()
        if tag in RAW and not m[1] and not m[3].endswith("/"):
            end = RAW[tag].search(page, m.end())
            marks = MARKUP.finditer(page, end.start() if end else len(page))
        if hidden:
            if m[1] and tag == hidden:
                hidden = None
            at = m.end()
            continue
        if m.start() > at:
            say(page[at:m.start()])
        at = m.end()
        if not tag:
            continue
        if tag not in INLINE:
            close()
        if head is not None and not m[1] and tag not in IN_HEAD:
            del stack[head:]
            head = None
        if m[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
        elif tag in HIDDEN and not m[3].endswith("/"):
            hidden = tag
        elif tag not in VOID:
            if tag in ("p", "li", "td", "tr", "dd", "dt", "option"):
                depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
                if depth is not None and all(t in INLINE or t == tag for t, _ in stack[depth:]):
                    del stack[depth:]
            if tag == "head":
                head = len(stack)
            names = " ".join(NAMES.findall(m[3])) if m[3] else ""
            stack.append((tag, f"{tag} {names}".lower()))
    if not hidden:
        rest = page[at:]
        say(rest[:rest.rfind("<")] if re.search(r"<[!/a-zA-Z][^>]*$", rest) else rest)
    close()
    return found


class Hashes(dict):
    """Remembered hashes: a vector for each tag path, a place for each word."""

    def __missing__(self, key: tuple[str, ...] | str) -> np.ndarray | int:
        if isinstance(key, str):
            self[key] = value = zlib.crc32(key.lower().encode()) % WORD_SIZE
        else:
            self[key] = value = np.zeros(PATH_SIZE)
            for name in key:
                for part in PART.findall(name):
                    value[zlib.crc32(part.encode()) % PATH_SIZE] = 1
        return value


def features(found: list[tuple[tuple[str, ...], str, int]], hashes: Hashes) -> np.ndarray:
    """For each block its hashed tag path and words, its length, share of links and depth."""
    x = np.zeros((len(found), INPUT_SIZE))
    look = hashes.__getitem__
    for row, (path, text, linked) in zip(x, found):
        row[:PATH_SIZE] = look(path)
        if words := WORD.findall(text):
            places = np.fromiter(map(look, words), dtype=np.int64, count=len(words))
            row[PATH_SIZE:-3] = np.bincount(places, minlength=WORD_SIZE) / len(words)
        row[-3:] = math.log1p(len(text)) / 8, min(linked / len(text), 1), len(path) / 10
    return x


class Labeller:
    """A bidirectional LSTM with a logistic output for every step."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        n = HIDDEN_SIZE
        self.weights = [rng.normal(0, 0.15, s) for s in ((INPUT_SIZE, 4 * n), (n, 4 * n), (INPUT_SIZE, 4 * n), (n, 4 * n), (2 * n,))]
        self.biases = [np.zeros(4 * n), np.zeros(4 * n), np.zeros(1)]
        self.biases[0][n:2 * n] = self.biases[1][n:2 * n] = 1  # remember at first

    @staticmethod
    def _sigmoid(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))

    def _read(self, x: np.ndarray, mask: np.ndarray, w: np.ndarray, u: np.ndarray, b: np.ndarray, keep: bool):
        """Hidden states for ``x`` (steps, pages, inputs); padding leaves the state as it is."""
        n, given = HIDDEN_SIZE, x @ w + b
        h = c = np.zeros((x.shape[1], n))
        states, trace = np.empty((*x.shape[:2], n)), []
        for t in range(len(x)):
            gates = given[t] + h @ u
            ifo, g = self._sigmoid(gates[:, :3 * n]), np.tanh(gates[:, 3 * n:])
            i, f, o = ifo[:, :n], ifo[:, n:2 * n], ifo[:, 2 * n:]
            new = f * c + i * g
            squashed = np.tanh(new)
            m = mask[t][:, None]
            if keep:
                trace.append((h, c, i, f, o, g, squashed, m))
            h, c = np.where(m, o * squashed, h), np.where(m, new, c)
            states[t] = h
        return states, trace

    def predict(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """The chance that each block is article text."""
        w1, u1, w2, u2, v = self.weights
        ahead, _ = self._read(x, mask, w1, u1, self.biases[0], False)
        back, _ = self._read(x[::-1], mask[::-1], w2, u2, self.biases[1], False)
        return self._sigmoid(np.concatenate([ahead, back[::-1]], axis=2) @ v + self.biases[2])

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> tuple[list, list]:
        """Gradients of the mean log loss for the weights and the biases."""
        w1, u1, w2, u2, v = self.weights
        n = HIDDEN_SIZE
        ahead, trace1 = self._read(x, mask, w1, u1, self.biases[0], True)
        back, trace2 = self._read(x[::-1], mask[::-1], w2, u2, self.biases[1], True)
        both = np.concatenate([ahead, back[::-1]], axis=2)
        error = (self._sigmoid(both @ v + self.biases[2]) - y) * mask / mask.sum()
        out = error[..., None] * v
        g1 = self._back(x, trace1, u1, out[..., :n])
        g2 = self._back(x[::-1], trace2, u2, out[::-1, :, n:])
        return [*g1[:2], *g2[:2], np.einsum("tb,tbn->n", error, both)], [g1[2], g2[2], error.sum(keepdims=True).ravel()]

    @staticmethod
    def _back(x: np.ndarray, trace: list, u: np.ndarray, out: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        gates, du = np.empty((*x.shape[:2], u.shape[1])), np.zeros_like(u)
        dh = dc = np.zeros(out.shape[1:])
        for t in range(len(x) - 1, -1, -1):
            h, c, i, f, o, g, squashed, m = trace[t]
            total = dh + out[t]
            live, passed = np.where(m, total, 0), np.where(m, 0, total)
            dnew = np.where(m, dc, 0) + live * o * (1 - squashed ** 2)
            gates[t] = np.concatenate([dnew * g * i * (1 - i), dnew * c * f * (1 - f), live * squashed * o * (1 - o),
                                       dnew * i * (1 - g ** 2)], axis=1)
            du += h.T @ gates[t]
            dh, dc = gates[t] @ u.T + passed, dnew * f + np.where(m, 0, dc)
        return x.reshape(-1, x.shape[2]).T @ gates.reshape(-1, gates.shape[2]), du, gates.sum(axis=(0, 1))

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], steps: int = STEPS, batch: int = 32, rate: float = 0.01) -> None:
        """Adam on batches of ``pages``, each its blocks' features and labels."""
        rng = np.random.default_rng(2)
        params = [*self.weights, *self.biases]
        first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        for step in range(1, steps + 1):
            chosen = [pages[i] for i in rng.integers(0, len(pages), batch)]
            x, mask = padded([f for f, _ in chosen])
            y = padded([labels[:, None] for _, labels in chosen])[0][..., 0]
            weights, biases = self.gradients(x, mask, y)
            for p, g, a, b in zip(params, [*weights, *biases], first, second):
                a += 0.1 * (g - a)
                b += 0.01 * (g * g - b)
                p -= rate * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.99 ** step)) + 1e-8)


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages of different lengths as one array (steps, pages, values), and where it holds blocks."""
    longest = max(len(p) for p in pages)
    x, mask = np.zeros((longest, len(pages), pages[0].shape[1])), np.zeros((longest, len(pages)), dtype=bool)
    for i, p in enumerate(pages):
        x[:len(p), i], mask[:len(p), i] = p, True
    return x, mask


def _layout(texts: list[str], rng: random.Random) -> tuple[str, list[int]]:
    """A page in a random layout filled with ``texts``, and the label of each of its blocks."""
    out, labels = ["<html><body>"], []

    def part(name: str, filling: list[tuple[str, str]], label: int) -> None:
        opened = []
        for element in name.split():
            tag, kind, value = re.fullmatch(r"(\w+)([.#]?)([\w-]*)", element).groups()
            out.append(f"<{tag}" + (f' {"class" if kind == "." else "id"}="{value}"' if kind else "") + ">")
            opened.append(tag)
        for tag, text in filling:
            out.append(f"<{tag}>{html.escape(text)}</{tag.split()[0]}>")
            labels.append(label)
        out.extend(f"</{tag}>" for tag in reversed(opened))

    def short() -> str:
        words = rng.choice(texts).split()
        start = rng.randrange(len(words))
        return " ".join(words[start:start + rng.choice([1, 1, 2, 4, 9, 20])])

    def other(kind: str) -> None:
        tag = {"menu": "li", "form": "p", "comments": "p"}.get(kind, rng.choice(["p", "div", "li"]))
        part(rng.choice(OTHER_NAMES[kind]), [(tag, rng.choice(texts) if kind == "comments" and rng.random() < 0.5 else short())
                                            for _ in range(rng.randint(1, 6))], 0)

    wrapped = rng.random() < 0.5
    out.append('<div class="wrapper">' if wrapped else "")
    for kind in ("notice", "header", "menu", "advert", "side"):
        if rng.random() < 0.55:
            other(kind)
    name = rng.choice(CONTENT_NAMES)
    body = [(rng.choice(["h1", "h2"]), short())] * (rng.random() < 0.8) + [
        (rng.choice(["p", "p", "p", "li", "blockquote", "h2", "div"]), rng.choice(texts) if rng.random() < 0.8 else short())
        for _ in range(rng.choice([0, 1, 2, 4, 8, 14]))]
    cut = rng.randint(0, len(body))
    if rng.random() < 0.25:  # something else inside the article
        tag = name.split(".")[0].split("#")[0]
        value = re.search(r"([.#])(.*)", name)
        out.append(f"<{tag}" + (f' {"class" if value[1] == "." else "id"}="{value[2]}"' if value else "") + ">")
        part("div", body[:cut], 1)
        other(rng.choice(["advert", "side", "form", "comments", "notice", "menu"]))
        part("div", body[cut:], 1)
        out.append(f"</{tag}>")
    else:
        part(name, body, 1)
    for kind in ("comments", "side", "form", "advert", "menu", "footer", "notice"):
        if rng.random() < 0.45:
            other(kind)
    out.append("</div></body></html>" if wrapped else "</body></html>")
    return "".join(out), labels


def train_labeller(pages: DataFrame, sample: int = SAMPLE_PAGES) -> Labeller:
    """A labeller trained on made-up layouts filled with the texts of at most ``sample`` pages.

    Layouts name their parts as real pages do, and the labels follow from the layout.
    """
    filled = pages.where(F.length("html") > 0).select("html", F.xxhash64("page_id", "html").alias("o"))
    # Only hashes are compared at first, so no more than the sampled pages themselves are sent.
    last = filled.select("o").distinct().orderBy("o").limit(sample).agg(F.max("o")).first()[0]
    chosen = filled.where(F.col("o") <= F.lit(last).cast("long")).dropDuplicates(["o"]).collect()
    texts = [text for row in sorted(chosen, key=lambda r: r["o"]) for _, text, _ in blocks(row["html"])] or ["no text"]
    rng, hashes, examples = random.Random(3), Hashes(), []
    for _ in range(LAYOUTS):
        page, labels = _layout(texts, rng)
        found = blocks(page)
        if found and len(found) == len(labels):
            examples.append((features(found, hashes), np.array(labels, dtype=float)))
    labeller = Labeller()
    labeller.fit(examples)
    return labeller


def main_texts(pages: list[str], labeller: Labeller, hashes: Hashes) -> list[str]:
    """The article text of each page, its blocks joined by line breaks."""
    found = [blocks(p) for p in pages]
    texts = [""] * len(pages)
    order = sorted((i for i in range(len(pages)) if found[i]), key=lambda i: len(found[i]))
    for first in range(0, len(order), 64):
        part = order[first:first + 64]
        x, mask = padded([features(found[i], hashes) for i in part])
        chances = labeller.predict(x, mask)
        for k, i in enumerate(part):
            texts[i] = "\n".join(text for (_, text, _), chance in zip(found[i], chances[:, k]) if chance >= 0.5)
    return texts


def extract_text(pages: DataFrame, *, sample: int = SAMPLE_PAGES) -> DataFrame:
    """``page_id, url, text, n_chars``, one row per row of ``pages``.

    ``text`` is the article of the page without markup, menus, notices, forms and comments, one line
    for each block, with character references decoded. It is empty for a page without an article and
    for NULL or empty ``html``. Other columns are ignored.
    """
    labeller = pages.sparkSession.sparkContext.broadcast(train_labeller(pages, sample))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Hashes()
        for batch in batches:
            for first in range(0, len(batch), 512):
                part = batch.slice(first, 512)
                texts = main_texts([p or "" for p in part["html"].to_pylist()], labeller.value, hashes)
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string())],
                                                 ["page_id", "url", "text"])
                if len(hashes) > 300_000:
                    hashes.clear()

    return (pages.select("page_id", "url", "html").mapInArrow(extract, "page_id bigint, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))


def run_html_extraction(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, tables, "pages"))
