import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortflow.llm import html_text
from cohortflow.llm.html_text import Hashes, Labeller, blocks, extract_text, features, padded
from llm.corpus import prose

ARTICLE = "<article><h1>Head&amp;line</h1><p>First  <b>bold</b>\n text<p>Second &eacute;<br>third</article>"
PAGE = (f"<html><head><title>T</title><script>var a='<p>x</p>';</script></head><body><nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a>"
        f"</ul></nav><!-- note --><div class=ad>Buy now</div>{ARTICLE}<section class='comments'><p>I liked reading this</p></section>"
        f"<footer>&copy; site</footer></body></html>")


def pages(spark, htmls):
    return spark.createDataFrame([(i, f"http://x/{i}", h, "x") for i, h in enumerate(htmls)],
                                 "page_id bigint, url string, html string, text string")


def test_article_text_is_found(spark):
    filled = [PAGE.replace("First", prose(i, 50).replace("\n", " ")) for i in range(40)]
    odd = [None, "", "no markup", "<p>", "<<>><a", "<article><p>cut off in the mid", "<nav><a href='x'>menu</a></nav>", "&lt;p&gt;"]
    got = {r["page_id"]: r for r in extract_text(pages(spark, [PAGE, *filled, *odd])).collect()}
    assert len(got) == 41 + len(odd)
    assert got[0]["text"] == "Head&line\nFirst bold text\nSecond é\nthird"
    assert all(r["text"].endswith("text\nSecond é\nthird") for i, r in got.items() if i < 41)
    assert all(r["n_chars"] == len(r["text"]) for r in got.values())
    assert got[41]["text"] == got[42]["text"] == got[47]["text"] == ""
    assert extract_text(pages(spark, [])).count() == 0


def test_blocks_decode_and_join_white_space():
    assert [t for _, t, _ in blocks("a&nbsp;b <i>c</i>\n\td<div>e&amp;lt;</div><style>p{}</style>f<!-- g")] == ["a b c d", "e&lt;", "f"]


@pytest.mark.parametrize("before", [
    "<body><script>for(i=0;i<n;i++)go();</script>", "<head><script>if(a<b)go('</p>')</SCRIPT ><title>a <b</title></head><body>",
    "<html><head><meta charset=utf-8><title>T</title><body>", "<head><title>T</title><link rel=x>",
    "<svg><style>a<b{}</style></svg>", "<datalist><option value=a><option value=b></datalist>"])
def test_scripts_and_open_heads_hide_only_themselves(before):
    assert [(path[-1].strip(), text) for path, text, _ in blocks(f"{before}<p>one</p><div>two</div>")] == [("p", "one"), ("div", "two")]
    assert not any("head" in path for path, _, _ in blocks(f"{before}<p>one</p>"))


def test_held_out_layouts():
    texts, hashes = [prose(i, 40).replace("\n", " ") for i in range(80)], Hashes()

    def sample(seed, n):
        rng, out = random.Random(seed), []
        while len(out) < n:
            page, labels = html_text._layout(texts, rng)
            if labels and len(found := blocks(page)) == len(labels):
                out.append((features(found, hashes), np.array(labels, dtype=float)))
        return out

    labeller = Labeller()
    labeller.fit(sample(1, 600), steps=150)
    x, mask = padded([f for f, _ in sample(2, 200)])
    y = padded([labels[:, None] for _, labels in sample(2, 200)])[0][..., 0]
    assert ((labeller.predict(x, mask) >= 0.5) == y)[mask].mean() > 0.97


@pytest.mark.parametrize("which", range(5))
def test_gradients_equal_differences(which):
    rng, labeller = np.random.default_rng(0), Labeller()
    x, mask = padded([rng.normal(size=(n, html_text.INPUT_SIZE)) for n in (4, 2)])
    y = rng.integers(0, 2, mask.shape) * 1.0
    loss = lambda: -np.where(mask, np.log(np.where(y > 0, p := labeller.predict(x, mask), 1 - p)), 0).sum() / mask.sum()
    gradient = labeller.gradients(x, mask, y)[0][which].ravel()
    flat = labeller.weights[which].reshape(-1)
    for i in rng.integers(0, flat.size, 6):
        flat[i] += 1e-5
        up = loss()
        flat[i] -= 2e-5
        down = loss()
        flat[i] += 1e-5
        assert abs((up - down) / 2e-5 - gradient[i]) < 1e-6
