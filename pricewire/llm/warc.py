"""Web archives: write records, give each its own gzip member, and read them by offset.

A crawler may gzip an archive as one stream, which can only be read from its
start.  ``normalise`` inflates such a file once, writes each record as a gzip
member of its own and lists where the members lie in a sidecar index, so that
readers can start at any record.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewire.llm.storage import free_name, new_folder, open_store, placed, saved

BLOCK = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(headers: dict[str, str], http: dict[str, str], payload: bytes) -> bytes:
    """One WARC record with an HTTP response as its block."""
    block = b"HTTP/1.1 200 OK\r\n" + _lines(http) + b"\r\n" + payload
    named = headers | {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + _lines(named) + b"\r\n" + block + b"\r\n\r\n"


def _lines(fields: dict[str, str]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode()


def _fields(head: bytes) -> dict[str, str]:
    """Header fields below the first line, by name in lower case; a line that starts with white space goes on with the last."""
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")[1:]
    named = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, colon, value in named if colon}


def _sha1(digest: str) -> str | None:
    """The bare hex form of a labelled SHA-1 digest, which other programs write in base 32; null for other digests."""
    label, _, value = digest.partition(":")
    if label.lower() != "sha1":
        return None
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()


def _record_id(place: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, place)}>"


def inflate(source: BinaryIO) -> Iterator[bytes]:
    """The content of a gzip file in blocks, whether it has one member or many."""
    engine = zlib.decompressobj(31)
    while data := source.read(BLOCK):
        while data:
            yield engine.decompress(data, BLOCK)
            data = engine.unconsumed_tail
            if engine.eof:
                data, engine = engine.unused_data, zlib.decompressobj(31)
    if rest := engine.flush():
        yield rest


def records(blocks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and raw bytes of each record of an inflated archive."""
    held = bytearray()
    for block in blocks:
        held += block
        while (split := held.find(b"\r\n\r\n")) >= 0:
            headers = _fields(bytes(held[:split]))
            end = split + 4 + int(headers["content-length"]) + 4
            if len(held) < end:
                break
            yield headers, bytes(held[:end])
            del held[:end]
    if held.strip():
        raise ValueError("the archive ends inside a record")


def normalise(source: BinaryIO, target: BinaryIO) -> list[tuple[str, int, int]]:
    """Rewrite an archive record by record; returns each record's id, offset and length in ``target``."""
    index, at = [], 0
    for headers, raw in records(inflate(source)):
        engine = zlib.compressobj(6, zlib.DEFLATED, 31)
        member = engine.compress(raw) + engine.flush()
        target.write(member)
        index.append((headers["warc-record-id"], at, len(member)))
        at += len(member)
    return index


def typed_pages(pages: DataFrame, id: str, url: str, html: str, least_bytes: int) -> DataFrame:
    """Pages with payload size, digest and type of record.

    Of pages with equal payloads of at least ``least_bytes``, that with the
    largest id is a response and the others revisit it; of rows that repeat
    this id, one is the response.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    place = free_name(pages, "place")
    rows = placed(pages, place).select(
        F.col(place).alias("place"),
        F.col(id).alias("id"),
        F.col(url).alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    ).withColumn("bytes", F.octet_length("payload").cast("long"))
    first = F.max(F.struct("id", "place"))
    shared = (
        rows.where(F.col("bytes") >= least_bytes)
        .groupBy("digest")
        .agg(first.alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    # Only pages that share a payload take part in the join; a payload held by many is spread by place.
    spread = F.explode(F.sequence(F.lit(0), F.lit(15))).alias("part")
    revisits = (
        rows.select("place", "digest", "bytes", F.pmod(F.xxhash64("place"), F.lit(16)).cast("int").alias("part"))
        .where(F.col("bytes") >= least_bytes)
        .join(shared.select("digest", "first", spread), ["digest", "part"])
        .where(F.col("place") != F.col("first.place"))
        .select(
            "place", F.col("first.id").alias("refers_to"), F.col("first.place").alias("original"), F.lit(True).alias("revisit")
        )
    )
    return rows.join(saved(revisits), "place", "left")


def write_archives(typed: DataFrame, folder: str) -> DataFrame:
    """Write one archive per task as a single gzip stream; returns the ``path`` of each.

    A task that runs again writes a file of another name, and only the files
    of tasks that succeeded are returned.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, at = open_store(folder)
        store.create_dir(at, recursive=True)
        name, engine, out = f"{uuid.uuid4().hex}.warc.gz", zlib.compressobj(3, zlib.DEFLATED, 31), None
        written = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
        for rows in batches:
            out = out or store.open_output_stream(f"{at}/{name}", compression=None)
            for r in rows.itertuples(index=False):
                headers = {
                    "WARC-Type": "revisit" if r.revisit is True else "response",
                    "WARC-Record-ID": _record_id(r.place),
                    "WARC-Date": written,
                    "WARC-Target-URI": "".join((r.url or "").split()),
                    "WARC-Payload-Digest": f"sha1:{r.digest}",
                    "X-Page": json.dumps([_whole(r.id), _whole(r.refers_to)]),
                }
                if r.revisit is True:
                    headers |= {"WARC-Profile": PROFILE, "WARC-Refers-To": _record_id(r.original)}
                http = {"Content-Type": "text/html; charset=utf-8", "Content-Length": str(r.bytes)}
                out.write(engine.compress(record(headers, http, b"" if r.revisit is True else r.payload)))
        if out:
            out.write(engine.flush())
            out.close()
            yield pd.DataFrame({"path": [f"{folder}/{name}"]})

    named = typed.withColumns({c: F.col(c).cast("string") for c in ("place", "original")})
    return saved(named.mapInPandas(write, "path string"))


def _whole(value) -> int | None:
    return None if pd.isna(value) else int(value)


def normalised(archives: DataFrame) -> DataFrame:
    """Normalise each archive in ``path``; returns ``path, records`` of the new files.

    Beside each new file lies its index, ``.idx``: a line with record id,
    offset and length for each record.
    """

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                new = f"{path.removesuffix('.warc.gz')}-{uuid.uuid4().hex[:8]}-records.warc.gz"
                (store, old_at), (_, new_at) = open_store(path), open_store(new)
                with (
                    store.open_input_stream(old_at, compression=None) as source,
                    store.open_output_stream(new_at, compression=None) as target,
                ):
                    index = normalise(source, target)
                with store.open_output_stream(f"{new_at}.idx") as sidecar:
                    sidecar.write("".join(f"{name} {at} {size}\n" for name, at, size in index).encode())
                yield pd.DataFrame({"path": [new], "records": [len(index)]})

    return saved(_one_each(archives).mapInPandas(rewrite, "path string, records long"))


def _one_each(files: DataFrame) -> DataFrame:
    """Deal the files out evenly, a few to a task."""
    return files.repartition(max(1, min(files.count(), files.sparkSession.sparkContext.defaultParallelism * 4)))


def read_records(archives: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Read every record of normalised archives through their indexes.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``
    and, on demand, ``target_uri`` and the ``payload`` (null for revisits).
    The digest of a response is computed from what was read and must agree
    with its header, if that gives one.  Records of any type that other
    programs wrote are read as well; they have no page ids, and a record that
    holds no HTTP message has its whole block as payload.
    """
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    schema += ", target_uri string, payload binary" * keep_payload
    names = [field.split()[0] for field in schema.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            store, at = open_store(path)
            with store.open_input_stream(f"{at}.idx") as sidecar:
                index = [line.rsplit(" ", 2) for line in io.BytesIO(sidecar.read()).read().decode().splitlines()]
            rows = []
            with store.open_input_file(at) as source:
                for name, offset, size in index:
                    source.seek(int(offset))
                    headers, row = _content(zlib.decompress(source.read(int(size)), 31))
                    if headers["warc-record-id"] != name:
                        raise ValueError(f"{path} does not hold {name} at {offset}")
                    rows.append(row)
                    if len(rows) == 1000:
                        yield _typed(rows, names)
                        rows = []
            yield _typed(rows, names)

    return _one_each(archives).mapInPandas(read, schema)


def _content(raw: bytes) -> tuple[dict[str, str], tuple]:
    """The headers of a record and its row for ``read_records``."""
    head, _, payload = raw[:-4].partition(b"\r\n\r\n")
    headers, http = _fields(head), {}
    if headers.get("content-type", "").lower().startswith("application/http"):
        top, _, payload = payload.partition(b"\r\n\r\n")
        http = _fields(top)
    kind, digest = headers["warc-type"].lower(), _sha1(headers.get("warc-payload-digest", ""))
    page, refers_to = json.loads(headers.get("x-page", "[null, null]"))
    if kind == "revisit":
        # What is left out is as long as the original message says.
        length, payload = int(http.get("content-length", len(payload))), None
    else:
        length, found = len(payload), hashlib.sha1(payload).hexdigest()
        # Programs differ in whether they take the digest of a chunked message before or after joining the chunks.
        if digest not in (None, found) and "transfer-encoding" not in http:
            raise ValueError(f"the payload of {headers['warc-record-id']} does not match its digest")
        digest = found
    return headers, (page, length, digest, kind, refers_to, headers.get("warc-target-uri"), payload)


def _typed(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    out = pd.DataFrame([r[: len(names)] for r in rows], columns=names)
    return out.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})


def archived(
    pages: DataFrame,
    id: str = "page_id",
    url: str = "url",
    html: str = "html",
    least_bytes: int = 1000,
    keep_payload: bool = False,
) -> DataFrame:
    """Archive every page and read the archives back: one row per row of ``pages``.

    Payloads are the pages in UTF-8, null ones empty.  The files stay in a new
    folder under ``spark.checkpoint.dir``.
    """
    folder = new_folder(pages.sparkSession, "warc")
    files = write_archives(typed_pages(pages, id, url, html, least_bytes), folder)
    return read_records(normalised(files), keep_payload)
