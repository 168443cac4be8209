"""Metadata and plain-text records derived from the responses of a web archive.

Each response of a WARC file yields a ``metadata`` record with the headers and digests of its
source, and, if its payload is text, a ``conversion`` record with the plain text.  Both name
the response in WARC-Refers-To and keep its address and date.  Record ids follow from the id
of the response, so a task that runs again writes the same records.  The work is one pass
over the responses without a shuffle.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_START = "WARC/1."
RECORD_END = "\r\n\r\n"
SCHEMA = ("record_id string, warc_type string, refers_to string, target_uri string, warc_date string, "
          "headers map<string,string>, content string")
ROWS_AT_ONCE = 200

# A tag ends at the first > outside quotes, and never reaches past the next <.
_TAG_REST = r"""[^<>"']*(?:"[^"<]*"[^<>"']*|'[^'<]*'[^<>"']*)*>"""
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b[^>]*>.*?(?:</\1\s*>|\Z)", re.I | re.S)
_BREAK = re.compile(r"</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|figure|footer|form|h[1-6]|head|header"
                    r"|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b" + _TAG_REST, re.I)
_TAG = re.compile(r"<[a-z/!?]" + _TAG_REST + r"|<[a-z/!?][^<>]*>", re.I)
_CHUNK = re.compile(rb"([0-9a-f]+)[ \t]*(?:;[^\r\n]*)?\r\n", re.I)
_CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w.:-]+)", re.I)


def plain_text(page: str) -> str:
    """The visible text of an HTML page, one line for each block; source line ends are spaces."""
    page = _TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", page.replace("\n", " "))))
    lines = (" ".join(line.split()) for line in html.unescape(page).split("\n"))
    return "\n".join(line for line in lines if line)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def fields(head: bytes) -> dict[str, str]:
    """Header fields by name, after the first line; a repeated field's values are joined."""
    found: dict[str, str] = {}
    names: dict[str, str] = {}
    name = None
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        if line[:1] in (" ", "\t") and name:
            found[name] += " " + line.strip()
        elif ":" in line:
            own, _, value = line.partition(":")
            name = names.setdefault(own.strip().lower(), own.strip())
            found[name] = f"{found[name]}, {value.strip()}" if name in found else value.strip()
    return found


def decoded(payload: bytes, content_type: str) -> str:
    """Text in the charset that the header, or else the page itself, declares; UTF-8 otherwise."""
    declared = _CHARSET.search(content_type.encode()) or _CHARSET.search(payload[:2048])
    try:
        name = codecs.lookup(declared[1].decode("ascii", "replace")).name if declared else "utf-8"
        return payload.decode(name, "replace")
    except (LookupError, ValueError, TypeError):
        return payload.decode("utf-8", "replace")


def joined_chunks(payload: bytes) -> bytes:
    """A chunked body in one piece; one that was stored without its chunk marks stays as it is."""
    parts, at = [], 0
    while size := _CHUNK.match(payload, at):
        end = size.end() + int(size[1], 16)
        if payload[end:end + 2] not in (b"\r\n", b"\r", b"") and int(size[1], 16):
            break
        parts.append(payload[size.end():end])
        at = end + 2
        if end == size.end():  # the last chunk is empty; trailers may follow
            return b"".join(parts)
    return b"".join(parts) + payload[at:]


def inflated(payload: bytes, windows: int) -> bytes:
    """All members of a compressed body, as far as it was stored."""
    parts = []
    while payload:
        member = zlib.decompressobj(windows)
        parts.append(member.decompress(payload) + member.flush())
        payload = member.unused_data if member.unused_data[:2] == b"\x1f\x8b" else b""
    return b"".join(parts)


def unpacked(payload: bytes, codings: str) -> bytes | None:
    """A body without its codings, which are listed in the order they were applied; None if one
    can't be read.  Bodies that were stored decoded, under their old headers, stay as they are."""
    for coding in reversed([x.strip().lower() for x in codings.split(",")]):
        try:
            if coding == "chunked":
                payload = joined_chunks(payload)
            elif coding in ("gzip", "x-gzip"):
                payload = inflated(payload, 31) if payload[:2] == b"\x1f\x8b" else payload
            elif coding == "deflate":  # with the zlib header, or, from some servers, without
                headed = payload[:1] and payload[0] & 15 == 8 and int.from_bytes(payload[:2]) % 31 == 0
                payload = inflated(payload, 15 if headed else -15)
            elif coding not in ("", "identity"):
                return None
        except zlib.error:
            return None
    return payload


def derive(record: bytes | None) -> list[dict]:
    """The records derived from one response; none from other records or malformed ones."""
    head, _, block = (record or b"").partition(b"\r\n\r\n")
    source = fields(head)
    known = {k.lower(): v for k, v in source.items()}
    if not head.startswith(RECORD_START.encode()) or known.get("warc-type", "").lower() != "response":
        return []
    if known.get("content-length", "").isdecimal():
        block = block[:int(known["content-length"])]
    status, http, payload = "", {}, block
    if block.startswith(b"HTTP/"):
        http_head, _, payload = block.partition(b"\r\n\r\n")
        status, http = http_head.partition(b"\r\n")[0].decode("utf-8", "replace"), fields(http_head)
    sent = {k.lower(): v for k, v in http.items()}
    refers_to = known.get("warc-record-id") or f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, digest(record))}>"
    target, date = known.get("warc-target-uri"), known.get("warc-date")

    def made(kind: str, content_type: str, content: str) -> dict:
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {kind}')}>"
        data = content.encode("utf-8", "replace")
        headers = {"WARC-Type": kind, "WARC-Record-ID": own, "WARC-Refers-To": refers_to, "WARC-Target-URI": target,
                   "WARC-Date": date, "WARC-Refers-To-Target-URI": target, "WARC-Refers-To-Date": date,
                   "WARC-Block-Digest": digest(data), "Content-Type": content_type, "Content-Length": str(len(data))}
        return {"record_id": own, "warc_type": kind, "refers_to": refers_to, "target_uri": target, "warc_date": date,
                "headers": [(k, v) for k, v in headers.items() if v is not None], "content": data.decode()}

    lines = [f"source-{k.lower()}: {v}" for k, v in source.items()]
    if "warc-payload-digest" not in known:
        lines.append(f"source-warc-payload-digest: {digest(payload)}")
    lines += [f"http-status-line: {status}"] * bool(status) + [f"http-{k.lower()}: {v}" for k, v in http.items()]
    found = [made("metadata", "application/warc-fields", "\r\n".join(lines) + "\r\n")]
    kind = sent.get("content-type", "text/html").split(";")[0].strip().lower()
    body = unpacked(payload, f"{sent.get('content-encoding', '')},{sent.get('transfer-encoding', '')}")
    if kind in ("text/html", "application/xhtml+xml", "text/plain") and body is not None:
        text = decoded(body, sent.get("content-type", ""))
        found.append(made("conversion", "text/plain; charset=utf-8", text if kind == "text/plain" else plain_text(text)))
    return found


def derivatives(responses: DataFrame, record_col: str = "record") -> DataFrame:
    """The metadata and conversion records of each WARC record in the binary ``record_col``.

    Null and malformed records, and records of other types, yield nothing.  An empty payload
    yields an empty conversion; chunked ones and those packed by gzip or deflate are unpacked first.
    One in another coding, a damaged one and one that is not text yield metadata only.
    Records that repeat yield their derivatives again, under the same ids.  Other columns are ignored.
    """
    kind = pa.schema([(n, pa.string()) for n in ("record_id", "warc_type", "refers_to", "target_uri", "warc_date")]
                     + [("headers", pa.map_(pa.string(), pa.string())), ("content", pa.string())])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = [x for record in batch.column(0).slice(i, ROWS_AT_ONCE) for x in derive(record.as_py())]
                yield pa.RecordBatch.from_pylist(rows, kind)

    return responses.select(F.col(record_col).cast("binary")).mapInArrow(convert, SCHEMA)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(record): the records of WARC files, plain or compressed as a whole.  A payload that holds
    an empty line followed by the start of another WARC record is cut there."""
    value = F.col("value")
    whole = F.when(value.startswith(RECORD_START), value).otherwise(F.concat(F.lit(RECORD_START), value))
    return spark.read.text(path, lineSep=RECORD_END + RECORD_START).select(whole.cast("binary").alias("record"))


def written_form(headers: Column, content: Column) -> Column:
    """A record as it stands in a WARC file."""
    lines = F.transform(F.map_entries(headers), lambda x: F.concat(x["key"], F.lit(": "), x["value"]))
    return F.concat(F.lit("WARC/1.1\r\n"), F.array_join(lines, "\r\n"), F.lit("\r\n\r\n"), content)


def write_records(records: DataFrame, path: str) -> None:
    """Write derived records as WARC files in the folder ``path``."""
    records.select(written_form(F.col("headers"), F.col("content"))).write.text(path, lineSep=RECORD_END)
