"""Secrets in texts: known formats, and strings that do not compress in sensitive places.

Passwords and keys are random, so a compressor that knows the text around a string and a list of
common identifiers still needs about as many bytes for it as it has. Names, words and repeated
values cost few. Only strings shortly after a word such as "key" or "credential" are measured, and
those shortly after a measured one, as long keys are written in several parts.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.sources.tables import read_table

#: Kinds of spans in the order that breaks ties.
KINDS = ("assign", "access", "hex", "novel")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LEAST_ASSIGN, LEAST_ACCESS, LEAST_HEX = 12, 18, 16

SENSITIVE_WORDS = ("password", "passwd", "passphrase", "secret", "token", "key", "credential", "bearer",
                   "authorization", "private", "signature")
SENSITIVE = re.compile(rf"(?:{'|'.join(SENSITIVE_WORDS)})", re.IGNORECASE | re.ASCII)
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{12,}")
#: A candidate begins at most so many characters after a sensitive word or the last candidate.
REACH = 40
#: The last line of a key block, which may be short or have no digit.
LAST_LINE = re.compile(r"(?:\s|\\[rn])+([A-Za-z0-9+/=]+)(?=(?:\s|\\[rn])*-----END)")
#: Characters on either side that the compressor knows.
AROUND = 400
#: Compressed bytes for each character from which a string counts as random.
NOVELTY = 0.7
#: Common identifiers, known to the compressor beforehand.
IDENTIFIERS = """access account address admin api application auth authorization bearer bucket certificate client
config connection credential database default development email endpoint environment example false function
header host https http id import index key localhost login name null number object password path placeholder port
private production project public region request response return secret server service session signature string
test token true type undefined update url user username value version www your_api_key_here changeme
0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ xxxxxxxxxxxxxxxx 0000000000000000"""

_IS_HEX = bytes(104 if chr(b) in "0123456789abcdef" else 32 for b in range(256))


def _known(text: str, lowered: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of the known formats."""
    spans = []
    if any(w in lowered for w in ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGN]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    if b"h" * LEAST_HEX in text.encode("utf-8", "replace").translate(_IS_HEX):
        spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text) if len(m[0]) >= LEAST_HEX]
    return spans


def novelty(candidate: str, around: str) -> float:
    """Compressed bytes that ``candidate`` adds for each of its characters, given its surroundings."""
    import zstandard

    known = zstandard.ZstdCompressionDict(f"{IDENTIFIERS}\n{around}".encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    cost = lambda x: len(zstandard.ZstdCompressor(level=9, dict_data=known, write_content_size=False).compress(x))
    return (cost(candidate.encode()) - cost(b"")) / len(candidate)


def _novel(text: str, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Incompressible strings in sensitive places that overlap none of the sorted spans ``taken``.

    Each candidate is searched for once, however many sensitive words stand before it.
    """
    starts, furthest = [s for s, _ in taken], list(accumulate((e for _, e in taken), max))
    after, found = 0, CANDIDATE.search(text)
    for word in SENSITIVE.finditer(text):
        near = word.end()
        while found:
            if found.start() < max(after, word.end()):
                found = CANDIDATE.search(text, max(after, word.end()))
                continue
            if found.start() > near + REACH:
                break
            after = near = found.end()
            if last := LAST_LINE.match(text, after):
                yield last.span(1)
                after = near = last.end(1)
            before = bisect_left(starts, found.end())
            if before and furthest[before - 1] > found.start():
                continue
            around = text[max(0, found.start() - AROUND):found.start()] + text[found.end():found.end() + AROUND]
            if novelty(found[0], around) >= NOVELTY:
                yield found.span()


def secret_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of all secrets of a text, in order; ``kind`` indexes ``KINDS``."""
    lowered = text.lower()
    spans = _known(text, lowered)
    if any(w in lowered for w in SENSITIVE_WORDS):
        spans += [(start, 3, end) for start, end in _novel(text, sorted((s, e) for s, _, e in spans))]
    return sorted(spans)


def find_secrets(text: Column) -> Column:
    """All secrets of a text as ``array<struct<kind, start, end>>``, by start and then kind.

    Offsets count characters from 0, ``end`` is exclusive. A NULL or empty text has none.
    """
    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.array([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in secret_spans(t.as_py() or "")]
                         for t in texts], kind)

    return scan(text.cast("string"))


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``, and ``n_chars`` counted anew.

    Overlapping secrets become one mark. Texts without secrets, NULL ones too, stay as they are.
    """
    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([_redacted(t.as_py(), mark) for t in texts], pa.string())

    cleaned = docs.withColumn("text", clean(F.col("text")))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def _redacted(text: str | None, mark: str) -> str | None:
    out, end = [], 0
    for s, _, e in secret_spans(text or ""):
        if s >= end:
            out += [text[end:s], mark]
        end = max(end, e)
    return "".join([*out, text[end:]]) if out else text


def report_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_novel``, one row per row of ``docs``.

    ``spans`` lists all secrets as ``kind:start:end`` joined by commas; ``base_sha256`` is the digest
    of that list without the incompressible strings. NULL texts count as empty.
    """
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    found = docs.select("doc_id", find_secrets(F.col("text")).alias("secrets"))
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "novel")).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"), count("novel"))


def run_secret_scans(spark: SparkSession, tables: str) -> DataFrame:
    """The secrets of every document."""
    return report_secrets(read_table(spark, tables, "documents"))
