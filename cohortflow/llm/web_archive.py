"""Web archives (WARC) written from tables of pages and read back as chunks of payloads.

An archive is a series of records: a few header lines, then a block of as many bytes as they say.
Payloads can be larger than a task should hold, so no step of reading takes a record as a whole. The
files are read line by line as a stream, and every record becomes rows of a bounded size: its
identifier, the number of the chunk, and the chunk. Each row also carries the length and the digest of
the payload up to its end, so that the last row of a record has those of the whole payload.

Large payloads are written as several physical records, as the format provides: the first segment and
its continuations. A page whose payload was archived before is written as a ``revisit``, which names
the earlier record instead of repeating the payload.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.skew import join_groups
from cohortflow.llm.storage import stored
from cohortflow.session import run_dir
from cohortflow.sources.tables import read_table

#: Payload bytes in one physical record, and in one row of the chunk table.
SEGMENT, CHUNK = 1 << 24, 1 << 20
#: Shorter payloads are repeated rather than referred to.
LEAST_REVISIT = 100
#: What every chunk row tells; the last two cover the payload up to the end of its chunk.
CHUNKS = ("record_id string, record_type string, target_uri string, refers_to string, chunk int, last boolean, "
          "data binary, payload_bytes bigint, payload_digest string")
END, GAP = "\r\n", "\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _earlier_copies(pages: DataFrame) -> DataFrame:
    """``id, digest, first`` of the pages whose payload a page with a smaller id has as well."""
    prints = stored(pages.where(F.col("bytes") >= LEAST_REVISIT).select("id", "digest"), "payload-digests")
    groups = (prints.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
              .where("copies > 1"))
    return (join_groups(prints, groups, "digest", "copies", prints.count())
            .where("id > first").select("id", "digest", "first").distinct())


def _urn(value: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(value.cast("string"), F.lit("")), F.lit(">"))


def _header(name: str, value: Column) -> Column:
    """A header line, or NULL if there is no value; line breaks in it are percent-encoded."""
    value = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(F.lit(f"{name}: "), value)


def write_archives(pages: DataFrame, path: str, *, page_id: str = "page_id", url: str = "url",
                   payload: str = "html", segment: int = SEGMENT) -> None:
    """Write one record for each row of ``pages`` to gzipped archives at ``path``, one for each task.

    The payload is ``payload`` in UTF-8; NULL counts as empty. Of the pages with equal payloads of at
    least ``LEAST_REVISIT`` bytes, the one with the smallest id is a ``response``, and so are its own
    repeated rows; the others are ``revisit`` records that refer to it. Pages without an id are
    responses. Payloads above ``segment`` bytes continue in further records. Other columns are ignored.
    """
    text = F.coalesce(F.col(payload), F.lit(""))
    pages = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), text.alias("payload"),
                         F.octet_length(text).cast("long").alias("bytes"),
                         F.sha2(text.cast("binary"), 256).alias("digest"))
    number, revisit = F.col("segment"), F.col("first").isNotNull()
    last = F.when(revisit | (F.col("bytes") == 0), 0).otherwise(F.floor((F.col("bytes") - 1) / segment)).cast("int")
    cut = (pages.join(_earlier_copies(pages), ["id", "digest"], "left")
           .withColumn("last", last).withColumn("segment", F.explode(F.sequence(F.lit(0), "last"))))
    # A payload that fits one segment is used as it is.
    part = (F.when(revisit, F.lit("").cast("binary")).when(F.col("last") == 0, F.col("payload").cast("binary"))
            .otherwise(F.substring(F.col("payload").cast("binary"), number * segment + 1, F.lit(segment))))
    answer = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                      F.col("bytes").cast("string"), F.lit(GAP))
    cut = (cut.withColumn("part", part).withColumn("answer", F.when(number == 0, answer).otherwise(""))
           .withColumn("size", F.octet_length("part") + F.octet_length("answer")))

    begins, goes_on, segmented = number == 0, number > 0, F.col("last") > 0
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    own = F.when(begins, _urn(F.col("id"))).otherwise(
        F.concat(F.lit("<urn:segment:"), (number + 1).cast("string"), F.lit(":"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">")))
    total = F.when(segmented & (number == F.col("last")), (F.col("bytes") + F.octet_length(answer)).cast("string"))
    head = F.concat_ws(
        END, F.lit("WARC/1.1"),
        _header("WARC-Type", F.when(goes_on, "continuation").when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", own), _header("WARC-Date", F.lit(now)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.when(begins, F.concat(F.lit("sha256:"), F.col("digest")))),
        _header("WARC-Profile", F.when(revisit, IDENTICAL)), _header("WARC-Refers-To", F.when(revisit, _urn(F.col("first")))),
        _header("WARC-Segment-Number", F.when(segmented, (number + 1).cast("string"))),
        _header("WARC-Segment-Origin-ID", F.when(goes_on, _urn(F.col("id")))), _header("WARC-Segment-Total-Length", total),
        _header("Content-Type", F.when(begins, "application/http; msgtype=response")),
        _header("Content-Length", F.col("size").cast("string")))
    record = F.concat(F.concat(head, F.lit(GAP), F.col("answer")).cast("binary"), F.col("part"))
    # The text writer ends each row with the gap that ends a record, and passes bytes through as they are.
    cut.select(record.cast("string").alias("value")).write.option("lineSep", GAP).option("compression", "gzip").text(path)


def _fields(lines: Iterator[bytes]) -> tuple[dict[str, str], int]:
    """Header fields up to the next empty line, by lower-case name, and the bytes they take."""
    fields, size = {}, 0
    for line in lines:
        size += len(line) + 1
        if line in (b"\r", b""):
            return fields, size
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    raise ValueError("an archive ends within the header of a record")


def _body(lines: Iterator[bytes], size: int, chunk: int) -> Iterator[bytes]:
    """The next ``size`` bytes in pieces of at most ``chunk``."""
    while size > 0:
        line = next(lines, None)
        if line is None:
            raise ValueError("an archive ends within a record")
        line = (line + b"\n")[:size]
        size -= len(line)
        for at in range(0, len(line), chunk):
            yield line[at:at + chunk]


def read_records(lines: Iterator[bytes], chunk: int = CHUNK) -> Iterator[tuple]:
    """The rows of ``CHUNKS`` for the lines of one archive, in order."""
    first = None  # the header of a record that has further segments
    for line in lines:
        if line in (b"\r", b""):
            continue  # the gap between two records
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record begins with {line[:40]!r}")
        own, _ = _fields(lines)
        left, goes_on = int(own["content-length"]), own["warc-type"] == "continuation"
        if goes_on != (first is not None):
            raise ValueError(f"{own['warc-record-id']} does not follow the segment before it")
        if not goes_on:
            first, answer, held, number, size, digest = own, {}, bytearray(), 0, 0, hashlib.sha256()
            if left and own.get("content-type", "").startswith("application/http"):
                status = next(lines)
                answer, used = _fields(lines)
                left -= len(status) + 1 + used
        identity = (first["warc-record-id"].strip("<>"), first["warc-type"], first.get("warc-target-uri"),
                    first.get("warc-refers-to", "").strip("<>") or None)
        for piece in _body(lines, left, chunk):
            held += piece
            if len(held) > chunk:
                data = bytes(held[:chunk])
                del held[:chunk]
                digest.update(data)
                size += chunk
                yield *identity, number, False, data, size, digest.hexdigest()
                number += 1
        if "warc-segment-number" in own and "warc-segment-total-length" not in own:
            continue
        digest.update(held)
        size, found = size + len(held), digest.hexdigest()
        kind, _, stated = first.get("warc-payload-digest", "").partition(":")
        if first["warc-type"] == "revisit":
            size, found = int(answer.get("content-length", 0)), stated
        elif kind == "sha256" and stated != found:
            raise ValueError(f"the payload of {identity[0]} is damaged")
        yield *identity, number, True, bytes(held), size, found
        first = None
    if first is not None:
        raise ValueError(f"the last segments of {first['warc-record-id']} are missing")


def read_archives(spark: SparkSession, path: str, *, chunk: int = CHUNK) -> DataFrame:
    """The records of all archives at ``path`` as rows of ``CHUNKS``, none with over ``chunk`` bytes of data.

    ``payload_bytes`` and ``payload_digest`` (SHA-256) grow from chunk to chunk; those of the row marked
    ``last`` are the payload's own. A ``revisit`` is one row without data that repeats the length and
    the digest of the payload it refers to. HTTP headers are no part of the payload. An archive that is
    cut short, or whose payload does not have the SHA-256 digest that its header states, is an error.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (pair for batch in batches for pair in zip(batch["file"].to_pylist(), batch["value"].to_pylist()))
        held, size = [], 0
        for _, archive in groupby(lines, key=itemgetter(0)):
            for row in read_records(map(itemgetter(1), archive), chunk):
                held.append(row)
                size += len(row[6]) + 100
                if size > 8 * chunk:
                    yield _batch(held)
                    held, size = [], 0
        if held:
            yield _batch(held)

    text = spark.read.option("lineSep", "\n").text(path)
    return text.select(F.xxhash64("_metadata.file_path").alias("file"),
                       F.col("value").cast("binary").alias("value")).mapInArrow(rows, CHUNKS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * 4 + [pa.int32(), pa.bool_(), pa.binary(), pa.int64(), pa.string()]
    names = [field.split()[0] for field in CHUNKS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def run_web_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages in the shared folder; length, digest and kind of each record as read back."""
    path = run_dir(spark, "web-archive")
    write_archives(read_table(spark, tables, "pages"), path)
    number = lambda name: F.regexp_extract(name, r"(-?\d+)$", 1).try_cast("bigint")
    return read_archives(spark, path).where("last").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))
