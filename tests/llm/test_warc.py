import gzip
import hashlib
import io

import pytest
from tables import bag, save

from shelfwise.llm import warc

LONG = "<p>é</p>" * 200


def expected(rows):
    """The records by a plain loop over all pages."""
    payloads = {}
    for page, _, html in rows:
        payloads.setdefault((html or "").encode(), []).append(page)
    for page, _, html in rows:
        payload = (html or "").encode()
        last = max(payloads[payload], key=lambda p: -1 if p is None else p)
        revisit = len(payload) >= 1000 and page is not None and page < last
        yield page, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", last if revisit else None


def test_archives_give_back_every_page(spark, tmp_path):
    rows = [(1, "http://a.example/x y", LONG), (2, None, LONG), (3, "http://a.example/\r\nEvil: 1", "short"), (4, "u", "short"), (5, "u", None), (6, "u", ""), (7, "u", LONG), (8, "u", LONG + "\r\n\r\nx"), (8, "u", "z" * 3_000_000)]
    folder = save(spark, tmp_path, "pages", rows, "page_id long, url string, html string")
    got = bag(warc.archived_pages(spark, folder), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted(got.elements(), key=str) == sorted(expected(rows), key=str)


def test_empty_table_has_no_records(spark, tmp_path):
    folder = save(spark, tmp_path, "pages", [], "page_id long, url string, html string, payload string")
    assert warc.archived_pages(spark, folder).count() == 0


def record_of(payload):
    digest = hashlib.sha1(payload).hexdigest()
    row = type("Row", (), {"record_id": "urn:page:1", "record_type": "response", "refers_to": None, "target_uri": "u", "payload_bytes": len(payload), "payload_digest": digest, "payload": payload})
    return warc.record(row, "2024-01-01T00:00:00Z")


def test_reader_frames_by_length_and_verifies_digests():
    archive = record_of(b"first\r\n\r\nrecord") + record_of(b"")
    assert [r[-1] for r in warc.read_records(io.BytesIO(archive))] == [b"first\r\n\r\nrecord", b""]
    damaged = gzip.compress(gzip.decompress(record_of(b"payload")).replace(b"payload\r\n", b"paylaod\r\n"))  # corrupted on purpose
    with pytest.raises(ValueError, match="digest"):
        list(warc.read_records(io.BytesIO(damaged)))
    with pytest.raises(EOFError):
        list(warc.read_records(io.BytesIO(archive[:-30])))
