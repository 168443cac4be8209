"""Web records, licences and quoted replies on small cases made up for these tests."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from shoplens.llm.licence_texts import MIT
from shoplens.llm.licences import common_licences, licence_matches
from shoplens.llm.quoted_replies import conversations
from shoplens.llm.web_records import derivatives, digest, read_records, write_records

PAGE = ("<html><title>A &amp; B</title><style>p{}</style><p title='x>y'>One<br>two <b>three</b></p>"
        "<script>if (a<b) {}</script><!-- gone --></html>").encode()


def response(body: bytes, http: str = "Content-Type: text/html; charset=utf-8", kind: str = "response", ident: str = "<urn:x:1>") -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{http}\r\n\r\n".encode() + body
    return (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {ident}\r\nWARC-Target-URI: http://a.example/\r\n"
            f"WARC-Date: 2024-01-01T00:00:00Z\r\nContent-Length: {len(block)}\r\n\r\n").encode() + block


def test_derivatives_refer_to_their_source(spark):
    latin = response("café".encode("latin-1"), "Content-Type: text/plain; charset=iso-8859-1", ident="<urn:x:2>")
    rows = [response(PAGE), latin, response(b"\x89PNG", "Content-Type: image/png", ident="<urn:x:3>"), response(b"", ident="<urn:x:4>"),
            response(PAGE, kind="request"), b"", None, b"junk"]
    df = spark.createDataFrame([(r, "x") for r in rows], "record binary, headers string")
    found = {(r.refers_to, r.warc_type): r for r in derivatives(df).collect()}
    assert set(found) == {(f"<urn:x:{i}>", k) for i in (1, 2, 4) for k in ("metadata", "conversion")} | {("<urn:x:3>", "metadata")}
    text = found["<urn:x:1>", "conversion"]
    assert text.content == "A & B\nOne\ntwo three"
    assert text.headers["WARC-Refers-To"] == "<urn:x:1>" and text.headers["WARC-Block-Digest"] == digest(text.content.encode())
    assert f"source-warc-payload-digest: {digest(PAGE)}" in found["<urn:x:1>", "metadata"].content
    assert found["<urn:x:2>", "conversion"].content == "café" and found["<urn:x:4>", "conversion"].content == ""


def test_written_records_are_read_again(spark, tmp_path):
    made = derivatives(spark.createDataFrame([(response(PAGE),), (response(b"a"),)], "record binary"))
    write_records(made, str(tmp_path / "out"))
    assert glob.glob(str(tmp_path / "out" / "part-*"))
    again = [bytes(r.record) for r in read_records(spark, str(tmp_path / "out")).collect()]
    assert len(again) == 4 and all(r.startswith(b"WARC/1.1\r\nWARC-Type: ") for r in again)


def test_licences_in_other_dress(spark):
    notice = "licensed under the   apache license - version 2.0"
    rows = [(1, "Copyright (c) 2019 Some One\n\n" + MIT.upper().replace(",", " ,")), (2, f"Prose here.\n{notice}\nMore."), (3, MIT[:300]),
            (4, None), (5, ""), (6, notice), (6, notice), (7, "word " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns({c: F.lit("x") for c in ("licence", "digest", "line")})
    found = sorted(map(tuple, licence_matches(docs, common_licences(spark)).collect()), key=str)
    assert [x for x in found if x[1] is None] == [(1, None, "MIT"), (6, None, "Apache-2.0"), (6, None, "Apache-2.0")]
    assert [x for x in found if x[0] == 2] == [(2, 1, "Apache-2.0")]
    assert {x[0] for x in found} == {1, 2, 6}


def test_replies_follow_their_quotes(spark):
    rows = [(1, 10, "Shall we meet on Friday?"), (2, 20, "On Monday, A. wrote:\n> Shall we meet\n> on friday?\n\nYes, at noon."),
            (3, 30, "> > Shall we meet on Friday?\n> Yes, at noon.\n\nFine."), (4, 40, "> Shall we meet on Friday?\n\nI can't."),
            (5, 50, "> nobody wrote this\n\nHello."), (6, 60, None), (7, 70, ""), (None, 80, "> Fine.\n\nlost"), (3, 30, "> > Shall we meet on Friday?\n> Yes, at noon.\n\nFine.")]
    df = spark.createDataFrame(rows, "message_id bigint, sent bigint, text string").withColumns({c: F.lit("x") for c in ("id", "top", "depth", "passages")})
    found = [(r.conversation, r.depth, r.message_id, r.parent, r.text) for r in conversations(df).collect()]
    assert [x for x in found if x[0] == 1] == [
        (1, 0, 1, None, "Shall we meet on Friday?"), (1, 1, 2, 1, "Yes, at noon."), (1, 1, 4, 1, "I can't."), (1, 2, 3, 2, "Fine."), (1, 2, 3, 2, "Fine.")]
    assert {x[:4] for x in found if x[0] != 1} == {(5, 0, 5, None), (6, 0, 6, None), (7, 0, 7, None), (None, 0, None, None)}
    assert conversations(df.where("sent < 0")).collect() == []


def test_long_reply_chain(spark):
    rows = [(i, i, (f"> message number {i - 1}\n\n" if i else "") + f"message number {i}") for i in range(40)]
    found = conversations(spark.createDataFrame(rows, "message_id bigint, sent bigint, text string")).collect()
    assert [(r.conversation, r.depth, r.message_id) for r in found] == [(0, i, i) for i in range(40)]
