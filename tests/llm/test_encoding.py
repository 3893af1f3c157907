import hashlib
import struct
import zlib

import pytest

from pricewire.llm import chunk_encoding, token_files
from tests.llm.rows import by_repr, odd_texts, prose, table, tokenizer, tokenizer_path


def ids_of(text):
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def sha(data):
    return hashlib.sha256(data).hexdigest()


def restated(rows):
    words = tokenizer()
    for i, text in rows:
        ids = words.encode(text or "", add_special_tokens=False).ids
        yield i, len(ids), sha(packed(ids)), sha(words.decode(ids, skip_special_tokens=False).encode())


def test_stored_documents_encode_as_the_tokenizer_does(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = chunk_encoding.encoded(docs, tokenizer_path()).collect()
    assert by_repr(found) == by_repr(restated((r.doc_id, r.text) for r in docs.collect()))


def test_odd_rows(spark):
    found = chunk_encoding.encoded(table(spark, odd_texts()), tokenizer_path()).collect()
    assert by_repr(found) == by_repr(restated(odd_texts()))
    assert chunk_encoding.encoded(table(spark, []), tokenizer_path()).collect() == []


def test_shared_passages_are_cut_alike():
    passage = prose(9, 3000)
    bodies = [{p for p, body in chunk_encoding.pieces((start + passage).encode()) if body} for start in ("", "x " * 77)]
    assert len(bodies[0] & bodies[1]) > 0.8 * len(bodies[0])
    for text in ("", "a", passage, "no-space" * 3000):
        assert b"".join(p for p, _ in chunk_encoding.pieces(text.encode())) == text.encode()


def file_rows(rows):
    """Documents in id order with the ids before each."""
    start = 0
    for i, text in sorted(rows, key=lambda r: r[0]):
        ids = packed([*ids_of(text), 0])
        yield i, start, len(ids) // 4, zlib.crc32(ids)
        start += len(ids) // 4


def test_token_files_hold_documents_in_id_order(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id % 4 = 0")
    found = token_files.tokenised(docs, tokenizer_path()).collect()
    assert sorted(map(tuple, found)) == list(file_rows([(r.doc_id, r.text) for r in docs.collect()]))


def test_token_files_with_odd_rows(spark):
    found = sorted(token_files.tokenised(table(spark, odd_texts()), tokenizer_path()).collect(), key=lambda r: r.start)
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:n]) for n in range(len(found))]
    assert [r.doc_id for r in found] == sorted((i for i, _ in odd_texts()), key=lambda i: -1 if i is None else i)
    checks = by_repr((i, zlib.crc32(packed([*ids_of(t), 0]))) for i, t in odd_texts())
    assert by_repr((r.doc_id, r.ids_crc32) for r in found) == checks
    assert token_files.tokenised(table(spark, []), tokenizer_path()).collect() == []


def test_a_damaged_frame_is_noticed(spark, tmp_path):
    files = token_files.write_token_files(table(spark, odd_texts()), tokenizer_path(), f"file://{tmp_path}/t", 0)
    path = max(files.collect(), key=lambda r: r.documents).path
    whole = token_files.TokenFile(path)
    assert packed(ids_of(dict(odd_texts())[int(whole.ids[-1])]) + [0]) == whole.document(len(whole.ids) - 1)
    name = path.removeprefix("file://")
    data = bytearray(open(name, "rb").read())
    # Deliberately corrupted for the test: another checksum in the last entry of the table.
    data[-10] ^= 1
    open(name, "wb").write(data)
    with pytest.raises(ValueError):
        token_files.TokenFile(path).document(len(whole.ids) - 1)
