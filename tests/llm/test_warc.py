import base64
import gzip
import hashlib
import io
import re

from pricewire.llm import warc
from tests.llm.rows import by_repr, stored


def expected(pages):
    """Rows of (id, html) restated in plain Python; ids do not repeat."""
    data = {i: (h or "").encode() for i, h in pages}
    first = {}
    for i, p in data.items():
        if len(p) >= 1000:
            first[p] = max(i, first.get(p, i))
    for i, p in data.items():
        to = first.get(p, i)
        yield (i, len(p), hashlib.sha1(p).hexdigest(), *(("response", None) if to == i else ("revisit", to)))


def test_stored_pages(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    want = expected([(r.page_id, r.html) for r in pages.collect()])
    assert by_repr(warc.archived(pages).collect()) == by_repr(want)


def test_odd_pages(spark, tmp_path):
    same, accents = "<p>same</p>" * 100, "é\r\n\r\nWARC/1.1\r\n" * 200
    rows = [(1, same), (2, None), (3, ""), (4, same), (5, accents), (6, "small"), (7, "small"), (8, same), (9, "x" * 3_000_000)]
    pages = stored(
        spark.createDataFrame(
            [(i, None if i == 2 else "http://a b\r\nc", h, "?", 1) for i, h in rows],
            "page_id long, url string, html string, place string, id int",
        ),
        tmp_path / "pages",
    )
    found = warc.archived(pages, keep_payload=True).collect()
    assert by_repr(r[:5] for r in found) == by_repr(expected(rows))
    assert all(r.payload.decode() == (dict(rows)[r.page_id] or "") for r in found if r.record_type == "response")
    assert warc.archived(pages.where("page_id < 0")).collect() == []


def test_repeated_and_null_ids_keep_one_response(spark, tmp_path):
    rows = [(1, "y" * 2000), (1, "y" * 2000), (None, "y" * 2000), (None, "z" * 2000)]
    pages = stored(spark.createDataFrame([(i, "u", h) for i, h in rows], "page_id long, url string, html string"), tmp_path / "p")
    found = by_repr(r[3:] + r[:1] for r in warc.archived(pages).collect())
    assert found == by_repr(
        [("response", None, 1), ("revisit", 1, 1), ("revisit", 1, None), ("response", None, None)]
    )


def test_one_stream_becomes_members_that_open_alone():
    raw = [warc.record({"WARC-Record-ID": f"<{n}>"}, {}, b"x\r\n\r\n" * n) for n in range(50)]
    for packed in (gzip.compress(b"".join(raw)), b"".join(map(gzip.compress, raw))):
        out = io.BytesIO()
        index = warc.normalise(io.BytesIO(packed), out)
        assert [name for name, _, _ in index] == [f"<{n}>" for n in range(50)]
        assert [gzip.decompress(out.getvalue()[at : at + size]) for _, at, size in index] == raw


def test_archives_of_other_programs(spark, tmp_path):
    """Field names in any case, no space after the colon, folded lines, base 32 digests and other record types."""
    page = b"<p>caf\xc3\xa9</p>\r\n\r\n<p>end</p>"
    digest = base64.b32encode(hashlib.sha1(page).digest())
    http = b"HTTP/1.1 200 OK\r\ncontent-type:text/html\r\n\r\n" + page
    info = b"software: made up for this test\r\n"
    raw = (
        b"WARC/1.0\r\nwarc-type:warcinfo\r\nwarc-record-id:<urn:a>\r\ncontent-type:application/warc-fields\r\n"
        b"content-length:%d\r\n\r\n%s\r\n\r\n" % (len(info), info)
        + b"WARC/1.0\r\nWARC-TYPE:response\r\nWarc-Record-Id:\t<urn:b>\r\nWARC-Target-URI:http://a.example/\r\n\tpage\r\n"
        b"WARC-Payload-Digest:sha1:%s\r\nContent-Type:application/http;msgtype=response\r\nCONTENT-LENGTH:%d\r\n\r\n%s\r\n\r\n"
        % (digest, len(http), http)
    )
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(raw))
    files = spark.createDataFrame([(f"file://{tmp_path}/crawl.warc.gz",)], "path string")
    found = warc.read_records(warc.normalised(files), keep_payload=True).collect()
    assert [tuple(r) for r in found] == [
        (None, len(info), hashlib.sha1(info).hexdigest(), "warcinfo", None, None, info),
        (None, len(page), hashlib.sha1(page).hexdigest(), "response", None, "http://a.example/ page", page),
    ]


def test_revisits_name_the_record_they_refer_to(spark, tmp_path):
    rows = [(n, "http://a.example/", "w" * 2000) for n in range(3)]
    pages = stored(spark.createDataFrame(rows, "page_id long, url string, html string"), tmp_path / "p")
    typed = warc.typed_pages(pages, "page_id", "url", "html", 1000)
    files = warc.write_archives(typed, f"file://{tmp_path}/archives").collect()
    heads = []
    for file in files:
        with open(file.path.removeprefix("file://"), "rb") as source:
            heads += [h for h, _ in warc.records(warc.inflate(source))]
    (first,) = [h["warc-record-id"] for h in heads if h["warc-type"] == "response"]
    assert [h["warc-refers-to"] for h in heads if h["warc-type"] == "revisit"] == [first] * 2
    assert all(re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", h["warc-date"]) for h in heads)
