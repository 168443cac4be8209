"""Responses stored as they were sent; all of them are made up for these tests."""

from __future__ import annotations

import gzip
import zlib

import pytest

from shoplens.llm.web_records import derive
from tests.llm.test_records_and_replies import PAGE, response

RAW = zlib.compressobj(wbits=-15)
DEFLATED = RAW.compress(PAGE) + RAW.flush()


def chunked(body: bytes) -> bytes:
    return b"".join(b"%X;a=b\r\n%s\r\n" % (len(body[i:i + 50]), body[i:i + 50]) for i in range(0, len(body), 50)) + b"0\r\n\r\n"


@pytest.mark.parametrize(("headers", "body"), [
    ("Content-Encoding: gzip", gzip.compress(PAGE)),
    ("Content-Encoding: x-gzip", gzip.compress(PAGE[:40]) + gzip.compress(PAGE[40:])),
    ("Content-Encoding: deflate", zlib.compress(PAGE)),
    ("Content-Encoding: deflate", DEFLATED),
    ("Transfer-Encoding: chunked", chunked(PAGE)),
    ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", chunked(gzip.compress(PAGE))),
    ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", PAGE),
])
def test_text_of_packed_responses(headers, body):
    found = derive(response(body, f"Content-Type: text/html\r\n{headers}"))
    assert [r["warc_type"] for r in found] == ["metadata", "conversion"]
    assert found[1]["content"] == "A & B\nOne\ntwo three"


@pytest.mark.parametrize(("coding", "body"), [("br", b"x"), ("gzip", b"\x1f\x8bdamaged on purpose")])
def test_unreadable_bodies_have_metadata_only(coding, body):
    assert [r["warc_type"] for r in derive(response(body, f"Content-Encoding: {coding}"))] == ["metadata"]
