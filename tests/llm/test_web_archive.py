import glob
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from cohortflow.llm import skew
from cohortflow.llm.web_archive import read_archives, read_records, write_archives

SCHEMA = "page_id bigint, url string, html string, digest string"
ODD = [None, "", "\r\n\r\n", "\n", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc", "x" * 99, "x" * 100, "x" * 100, "é😀\r" * 900,
       "line\n" * 500 + "\r\n", "x" * 100, None, "y" * 5000, "y" * 5000]


def expected(rows):
    first = {}
    for page_id, _, html, _ in sorted(rows, key=lambda r: r[0]):
        first.setdefault(html, page_id)
    out = []
    for page_id, _, html, _ in rows:
        data = (html or "").encode()
        again = len(data) >= 100 and first[html] != page_id
        out.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response",
                    first[html] if again else None))
    return sorted(out, key=str)


def summary(chunks):
    number = lambda text: int(text.rsplit(":", 1)[1]) if text else None
    return sorted([(number(r["record_id"]), r["payload_bytes"], r["payload_digest"], r["record_type"],
                    number(r["refers_to"])) for r in chunks if r["last"]], key=str)


@pytest.mark.parametrize("segment,chunk", [(1 << 24, 1 << 20), (1000, 300), (100, 100)])
def test_pages_come_back(spark, scratch_dir, segment, chunk):
    rows = [(7 * i % 101, None if i % 3 else f"http://a.b/é?q={i}\r\nWARC-Type: none", t, "x") for i, t in enumerate(ODD)]
    path = f"{scratch_dir}/archive"
    write_archives(spark.createDataFrame(rows + rows[-1:], SCHEMA).repartition(3), path, segment=segment)
    chunks = read_archives(spark, path, chunk=chunk).collect()
    assert summary(chunks) == expected(rows + rows[-1:])
    assert max(len(r["data"]) for r in chunks) <= chunk
    html = {r[0]: (r[2] or "").encode() for r in rows}
    for page_id in {r[0] for r in rows[:-1]}:
        own = sorted((r for r in chunks if r["record_id"] == f"urn:page:{page_id}"), key=lambda r: r["chunk"])
        data = b""
        for r in own if own[0]["record_type"] == "response" else []:
            data += r["data"]
            assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert own[0]["record_type"] == "revisit" or data == html[page_id]


def test_no_pages(spark, scratch_dir):
    write_archives(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/none")
    assert read_archives(spark, f"{scratch_dir}/none").count() == 0


def test_large_payload_in_bounded_rows(spark, scratch_dir):
    page = spark.range(1).select(F.lit(None).cast("bigint").alias("page_id"), F.lit(None).cast("string").alias("url"),
                                 F.repeat(F.lit("0123456789"), 2_000_000).alias("html"))
    write_archives(page, f"{scratch_dir}/large", segment=1 << 22)
    chunks = read_archives(spark, f"{scratch_dir}/large").select("record_id", "last", F.length("data").alias("n"), "payload_bytes")
    got = chunks.collect()
    assert sum(r["n"] for r in got) == 20_000_000 and max(r["n"] for r in got) == 1 << 20
    assert [(r["record_id"], r["payload_bytes"]) for r in got if r["last"]] == [("urn:page:", 20_000_000)]


def test_records_are_standard_and_damage_is_found(spark, scratch_dir):
    write_archives(spark.createDataFrame([(1, "http://a.b/", "<p>hello", "")], SCHEMA), f"{scratch_dir}/one")
    [file] = [f for f in glob.glob(f"{scratch_dir}/one/*.gz") if gzip.open(f).read()]
    record = gzip.open(file).read()
    head, answer, payload = record.removesuffix(b"\r\n\r\n").split(b"\r\n\r\n")
    assert head.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and payload == b"<p>hello"
    assert int(head.rsplit(b": ", 1)[1]) == len(answer) + 4 + len(payload)
    lines = lambda data: iter(data.split(b"\n"))
    assert len(list(read_records(lines(record)))) == 1
    for damaged in (record.replace(b"hello", b"hallo"), record[:-9], record[:100], b"x" + record):
        with pytest.raises(ValueError):
            list(read_records(lines(damaged)))


def test_join_with_large_and_small_groups(spark, monkeypatch):
    monkeypatch.setattr(skew, "PARTS", 4)
    rows = spark.range(100).select("id", F.when(F.col("id") < 60, 0).otherwise(F.col("id") % 30).alias("k"))
    groups = rows.where("k <> 7").groupBy("k").count()
    got = {r["id"]: r["count"] for r in skew.join_groups(rows, groups, "k", "count", 100).collect()}
    sizes = {r["k"]: r["count"] for r in groups.collect()}
    assert got == {r["id"]: sizes[r["k"]] for r in rows.collect() if r["k"] != 7}
