"""Small made-up corpora for the tests of the corpus operators, and plain-Python text rules."""

import random
import re

GAP = re.compile(r"[\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(text):
    return [w for w in GAP.split(text or "") if w]


def prose(seed, n, vocabulary=600):
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra se ti vo za é ñu".split()
    out = []
    for i in range(n):
        word = "".join(syllables[(rng.randrange(vocabulary) // 12 ** k) % 12] for k in range(3))
        out.append(word + rng.choice(["", "", "", ".", ",", "\n"]))
    return " ".join(out)


def odd_texts():
    """Texts at the edges: nothing, white space only, one word, repeated lines, wide characters, long."""
    again = "same eight words stand here again and again"
    return [None, "", " \n\t ", "one", "two words", "a\x0bb\x0cc\rd", "no-break space   stays", "\n\nx\n\nx\nx ",
            f"{again}\n{again}\n{again} then something else", "# * $ % & | < > ###", "é" * 50, "😀 smile 😀 " * 9,
            prose(7, 30), prose(8, 9000), "x" * 20000]


def rows(texts, start=0):
    return [(start + i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"host{i % 3}", None)
            for i, t in enumerate(texts)]
