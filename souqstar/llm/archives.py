"""Write web pages to WARC archives and read them back as captures.

A capture is three records: the request, the response and metadata about the
fetch. The request and the metadata name the response in ``WARC-Concurrent-To``.
A page whose payload equals that of a page with a smaller id is stored as a
``revisit`` that refers to that page's response and has only the HTTP headers.
Each record is a gzip member of its own, as usual for ``.warc.gz`` files.

Reading turns records into rows and joins them by these identifiers again, into
one nested row a capture, whichever files they are in. The table of files lists
only those of tasks that ended well.

A null payload is stored as an empty one; null and empty are equal payloads. A
null url is stored as an empty one. Rows that repeat a page id come back as one
capture. Payloads of any length are stored whole.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souqstar.llm.texts import stored
from souqstar.session import scratch_path, ship_package
from souqstar.sources.tables import read_table

# Payloads of fewer bytes are always stored.
MIN_REVISIT = 0

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(kind: str, name: str, url: str, content_type: str, block: bytes, **more: str) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", "WARC-Date: 1970-01-01T00:00:00Z"]
    lines += [f"WARC-Target-URI: {' '.join(url.split())}", f"Content-Type: {content_type}"]
    lines += [f"WARC-{key.replace('_', '-')}: {value}" for key, value in more.items()]
    lines += [f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + packer.flush()


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def capture_records(page_id: int | None, url: str | None, payload: bytes, first_id: int | None) -> Iterator[bytes]:
    """The records of one page; ``first_id`` is the page with the same payload
    that is stored, or the page itself."""
    name, url = f"urn:page:{page_id}", url or ""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    more = {"Payload_Digest": f"sha1:{payload_digest(payload)}"}
    if first_id == page_id:
        kind, block = "response", http.encode() + payload
    else:
        kind, block = "revisit", http.encode()
        more |= {"Refers_To": f"<urn:page:{first_id}>", "Profile": _PROFILE}
    yield _record("request", f"{name}:request", url, "application/http; msgtype=request", b"GET / HTTP/1.1\r\n\r\n", Concurrent_To=f"<{name}>")
    yield _record(kind, name, url, "application/http; msgtype=response", block, **more)
    fields = f"pageId: {'' if page_id is None else page_id}\r\n".encode()
    yield _record("metadata", f"{name}:metadata", url, "application/warc-fields", fields, Concurrent_To=f"<{name}>")


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        name, count, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                for row in batch.slice(start, 500).to_pylist():
                    out = out or files.open_output_stream(f"{root}/{name}", compression=None)
                    for record in capture_records(row["page_id"], row["url"], (row["html"] or "").encode(), row["first_id"]):
                        out.write(record)
                    count += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"file": name, "captures": count}])

    return run


def write_archives(pages: DataFrame, folder: str, min_revisit: int = MIN_REVISIT) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) and return the table of
    files: ``file`` and ``captures``."""
    ship_package(pages.sparkSession)
    files, root = FileSystem.from_uri(folder)
    files.create_dir(root)
    pages = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    first = pages.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    # Only payloads that come twice have rows to refer to another.
    known = pages.join(first, "digest").withColumn(
        "first_id", F.when(F.octet_length(F.coalesce("html", F.lit(""))) < min_revisit, F.col("page_id")).otherwise(F.col("first_id"))
    )
    return stored(known.select("page_id", "url", "html", "first_id").mapInArrow(_write(folder), "file string, captures long"), "archives")


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode().partition(":")
            headers[key.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def _read(folder: str, with_payload: bool):
    def row(headers: dict[str, str], block: bytes) -> dict:
        kind = headers["warc-type"]
        found = {
            "record_id": headers["warc-record-id"].strip("<>"),
            "type": kind,
            "url": headers.get("warc-target-uri"),
            "concurrent_to": headers.get("warc-concurrent-to", "").strip("<>") or None,
            "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
        }
        if kind in ("response", "revisit"):
            http, _, payload = block.partition(b"\r\n\r\n")
            lengths = [line for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
            found["payload_bytes"] = int(lengths[0].partition(b":")[2]) if lengths else len(payload)
            found["payload_digest"] = headers["warc-payload-digest"].removeprefix("sha1:")
            if kind == "response":
                if payload_digest(payload) != found["payload_digest"]:
                    raise ValueError(f"payload of {found['record_id']} differs from its digest")
                found["payload_bytes"] = len(payload)
                found["payload"] = payload if with_payload else None
        elif kind == "metadata":
            found["fields"] = [tuple(map(str.strip, line.split(":", 1))) for line in block.decode().splitlines() if ":" in line]
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        text = pa.string()
        schema = pa.schema(
            [(name, text) for name in ("record_id", "type", "url", "concurrent_to", "refers_to", "payload_digest")]
            + [("payload_bytes", pa.int64()), ("payload", pa.binary()), ("fields", pa.map_(text, text))]
        )
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows = []
                with files.open_input_stream(f"{root}/{name}", compression=None) as data, gzip.GzipFile(fileobj=data) as stream:
                    for headers, block in read_records(stream):
                        rows.append(row(headers, block))
                        if len(rows) == 500:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def read_captures(listed: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """One nested row a capture, from the files of ``write_archives`` or others of
    the kind: ``response`` (a response or revisit record), ``request`` and
    ``metadata``, null where an archive has none."""
    ship_package(listed.sparkSession)
    schema = (
        "record_id string, type string, url string, concurrent_to string, refers_to string, "
        "payload_digest string, payload_bytes long, payload binary, fields map<string, string>"
    )
    files = listed.select("file").repartition(max(1, listed.count()), "file")
    records = files.mapInArrow(_read(folder, with_payload), schema)
    if not with_payload:
        records = stored(records, "records")

    def of(*kinds: str, key: str, columns: list[str]) -> DataFrame:
        some = records.where(F.col("type").isin(*kinds)).dropDuplicates([key])
        return some.select(F.col(key).alias("id"), F.struct(*columns).alias(kinds[0]))

    head = ["record_id", "url"]
    responses = of("response", "revisit", key="record_id", columns=[*head, "type", "refers_to", "payload_digest", "payload_bytes", "payload"])
    requests = of("request", key="concurrent_to", columns=head)
    metadata = of("metadata", key="concurrent_to", columns=[*head, "fields"])
    return responses.join(requests, "id", "left").join(metadata, "id", "left").drop("id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and report what became of each."""
    target = scratch_path(spark, "warc")
    captures = read_captures(write_archives(read_table(spark, folder, "pages"), target), target, with_payload=False)
    return captures.select(
        F.expr("try_cast(metadata.fields['pageId'] as long)").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        F.col("response.type").alias("record_type"),
        F.expr("try_cast(substring_index(response.refers_to, ':', -1) as long)").alias("refers_to"),
    )
