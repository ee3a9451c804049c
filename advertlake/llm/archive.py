"""Building derived web-archive records from fetched pages.

Crawls are kept as WARC files. From each response this module derives what a text
corpus needs: a metadata record with what is known about the page and a
conversion record with its plain text. Both name the response they were made from
(WARC-Refers-To) and carry its target address, date and digests, so a text can be
traced to its source. Records are independent gzip members, so files of any size can be
concatenated, split and read in parallel.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from advertlake.llm.main_text import extract_main_text
from advertlake.llm.words import slices, utf8

VERSION = b"WARC/1.1"
#: Record ids are name-based, so a repeated task makes the same records.
ID_SPACE = uuid.UUID("5b2c64a5-6f0e-5c0e-9a53-2f1f0a3f7c11")

Record = tuple[dict[str, str], bytes]


def digest(payload: bytes) -> str:
    """The digest notation of archives: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(kind: str, *parts: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(ID_SPACE, json.dumps([kind, *parts]))}>"


def _one_line(value: str) -> str:
    """Header values end at the line's end, so breaks inside them become spaces."""
    return " ".join(value.split())


def response_record(page: str, url: str, date: str, html: bytes) -> Record:
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(html) + html
    return {"WARC-Type": "response", "WARC-Record-ID": record_id("response", page, url, digest(html)), "WARC-Date": date,
            "WARC-Target-URI": _one_line(url), "WARC-Payload-Digest": digest(html), "WARC-Block-Digest": digest(block),
            "Content-Type": "application/http; msgtype=response"}, block


def payload(record: Record) -> tuple[list[str], bytes]:
    """HTTP header lines and body of a response record."""
    head, _, body = record[1].partition(b"\r\n\r\n")
    return head.decode("latin-1").split("\r\n"), body


def _page(headers: list[str], body: bytes) -> str:
    """The body as text, by the character set its headers name, UTF-8 if none or an unknown one."""
    named = re.search(r"(?im)^content-type:[^\n]*charset=[\"']?([\w.:-]+)", "\n".join(headers))
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def derived_records(response: Record) -> tuple[Record, Record]:
    """The metadata and the conversion record of a response. Digests that the response
    lacks are taken from its block."""
    headers, body = payload(response)
    source = {"WARC-Date": "", "WARC-Target-URI": "", "WARC-Record-ID": ""} | response[0]
    for name, content in (("WARC-Payload-Digest", body), ("WARC-Block-Digest", response[1])):
        if name not in source:
            source[name] = digest(content)
    text = extract_main_text(_page(headers, body)).encode()
    linked = {"WARC-Date": source["WARC-Date"], "WARC-Target-URI": source["WARC-Target-URI"],
              "WARC-Refers-To": source["WARC-Record-ID"], "WARC-Refers-To-Target-URI": source["WARC-Target-URI"],
              "WARC-Refers-To-Date": source["WARC-Date"]}
    facts = [("http-status", headers[0]), *(("http-header", h) for h in headers[1:]), ("source-payload-digest", source["WARC-Payload-Digest"]),
             ("source-block-digest", source["WARC-Block-Digest"]), ("text-digest", digest(text)), ("text-bytes", str(len(text)))]
    notes = "".join(f"{k}: {v}\r\n" for k, v in facts).encode()
    made = []
    for kind, content, block in (("metadata", "application/warc-fields", notes), ("conversion", "text/plain; charset=utf-8", text)):
        made.append(({"WARC-Type": kind, "WARC-Record-ID": record_id(kind, source["WARC-Record-ID"]), **linked,
                      "WARC-Block-Digest": digest(block), "Content-Type": content}, block))
    return made[0], made[1]


def write_record(record: Record) -> bytes:
    """One record as a gzip member of its own."""
    headers, block = record
    lines = [VERSION, *(f"{k}: {v}".encode() for k, v in headers.items()), b"Content-Length: %d" % len(block)]
    return gzip.compress(b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def read_records(data: bytes) -> Iterator[Record]:
    """Records of a gzipped archive file or any run of its members."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(data)))
    while line := stream.readline():
        if line.strip() != VERSION:
            raise ValueError(f"not the start of a record: {line[:40]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.partition(b":")
            headers[name.decode()] = value.strip().decode()
        block = stream.read(int(headers.pop("Content-Length")))
        stream.read(4)
        yield headers, block


DERIVED = "url string, record_type string, record_id string, refers_to string, payload_digest string, content string, warc binary"


def _derived_rows(responses: list[Record]) -> list[pa.Array]:
    """Columns record_type to warc of DERIVED, two rows per response."""
    rows = []
    for response in responses:
        for record in derived_records(response):
            headers, block = record
            source = response[0].get("WARC-Payload-Digest") or digest(payload(response)[1])
            rows.append((headers["WARC-Type"], headers["WARC-Record-ID"], headers["WARC-Refers-To"], source, block.decode(), write_record(record)))
    return [pa.array([row[i] for row in rows], kind) for i, kind in enumerate([pa.string()] * 5 + [pa.binary()])]


def _twice(column: pa.Array) -> pa.Array:
    return column.take(pa.array([i for i in range(len(column)) for _ in range(2)], pa.int64()))


def archive_records(spark: SparkSession, path: str) -> DataFrame:
    """(file, record_type, headers, block) of every record in the gzipped archive files of a
    folder. A file is read by one task; Spark holds files of up to 2 GB."""
    def run(batches):
        for batch in batches:
            for file, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                for headers, block in read_records(data.as_py()):
                    yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([headers.get("WARC-Type")], pa.string()),
                                                      pa.array([list(headers.items())], pa.map_(pa.string(), pa.string())), pa.array([block], pa.binary())],
                                                     ["file", "record_type", "headers", "block"])
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, "file string, record_type string, headers map<string,string>, block binary")


def derive_from_responses(records: DataFrame) -> DataFrame:
    """The metadata and conversion records of the responses among ``records`` (record_type,
    headers, block), as in :func:`derive_archive`. They keep the responses' own headers, dates,
    ids and digests."""
    def run(batches):
        for part in slices(batches, 64):
            responses = [(dict(headers), block or b"") for headers, block in zip(part.column(0).to_pylist(), part.column(1).to_pylist())]
            urls = pa.array([headers.get("WARC-Target-URI") for headers, _ in responses], pa.string())
            yield pa.RecordBatch.from_arrays([_twice(urls), *_derived_rows(responses)], [c.split()[0] for c in DERIVED.split(", ")])
    return records.where("record_type = 'response'").select("headers", "block").mapInArrow(run, DERIVED)


def derive_archive(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Two rows per row of ``pages`` (page_id, url, html), for pages that were stored without
    their archive: the metadata and the conversion record, as (page_id, url, record_type,
    record_id, refers_to, payload_digest, content, warc). ``content`` is the record's block as
    text and ``warc`` the whole record as a gzip member. They refer to the response that
    :func:`response_record` makes of the page, with ``date`` as the time of the crawl.

    A null html is an empty page and gives an empty text, a null url an empty
    address. Repeated rows give the same records again. Other columns are ignored."""
    def run(batches):
        for part in slices(batches, 64):
            responses = [response_record(str(page), url or "", date, html)
                         for page, url, html in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), utf8(part.column(2)))]
            yield pa.RecordBatch.from_arrays([_twice(part.column(0)), _twice(part.column(1)), *_derived_rows(responses)],
                                             ["page_id", *(c.split()[0] for c in DERIVED.split(", "))])
    source = pages.select("page_id", "url", "html")
    return source.mapInArrow(run, f"page_id {source.schema[0].dataType.simpleString()}, {DERIVED}")
