"""Writing captures as WARC archives and assembling them again.

A capture is three records: the response with the page (or a revisit, if another capture already
holds the same payload), the request and a metadata record. The last two name the first in
``WARC-Concurrent-To``. Reading joins the records through that identifier into one nested row a
capture. Every record is a gzip member of its own, as archive readers expect.

Records of one capture may lie in any file. A NULL page is an empty payload, a NULL url an empty
target; repeated rows are captures of their own.
"""

from __future__ import annotations

import gzip
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import load_table
from tessera.sources.workspace import checkpoint_root

HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
RECORD = ("archive string, record_type string, record_id string, concurrent_to string, target_uri string, "
          "payload_digest string, refers_to string, payload_bytes long, fields map<string,string>, payload binary")
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)


def _record(kind: str, record_id: str, body: bytes, content_type: str, **headers: str | None) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", "WARC-Date: 2025-01-01T00:00:00Z"]
    lines += [f"{k.replace('_', '-')}: {v}" for k, v in headers.items() if v is not None]
    lines += [f"Content-Type: {content_type}", f"Content-Length: {len(body)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    """A gzip member without its last zero byte, which the text writer adds as its separator.

    A member ends with the top byte of the record's length, zero below 16 MiB; an empty member
    follows longer records.
    """
    packed = gzip.compress(record, 6, mtime=0)
    return (packed if packed[-1] == 0 else packed + _EMPTY_MEMBER)[:-1]


def write_archives(pages: DataFrame, path: str, least_bytes: int = 1000, pages_per_file: int = 5000) -> None:
    """Writes ``page_id, url, html`` rows as archives under the new folder ``path``.

    Of equal payloads of at least ``least_bytes``, the capture with the largest ``page_id`` keeps
    the payload and the others revisit it.
    """
    html = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"),
                          F.octet_length(html).alias("size"))
    firsts = (hashed.where(F.col("size") >= least_bytes).groupBy(F.col("digest").alias("of"))
              .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisits = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    planned = hashed.join(firsts, F.col("digest") == F.col("of"), "left").select(
        "page_id", "url", F.when(~revisits, F.col("html")).alias("html"), "digest", "size",
        F.when(revisits, F.col("original")).alias("refers_to"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for page_id, url, html, digest, size, original in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                url = (url or "").replace("\r", "%0D").replace("\n", "%0A")
                main, host = uuid.uuid4().urn, url.partition("://")[2].partition("/")
                known = {"WARC_Target_URI": url, "WARC_Payload_Digest": f"sha1:{digest}"}
                body = HTTP.format(size).encode() + (html or "").encode("utf-8", "replace")
                out.append(_member(_record(
                    "response" if original is None else "revisit", main, body, "application/http;msgtype=response",
                    WARC_Refers_To=None if original is None else f"<urn:page:{original}>", **known)))
                ask = f"GET /{host[2]} HTTP/1.1\r\nHost: {host[0]}\r\n\r\n".encode()
                out.append(_member(_record("request", uuid.uuid4().urn, ask, "application/http;msgtype=request",
                                           WARC_Target_URI=url, WARC_Concurrent_To=f"<{main}>")))
                about = b"" if page_id is None else f"page-id: {page_id}\r\n".encode()
                out.append(_member(_record("metadata", uuid.uuid4().urn, about, "application/warc-fields",
                                           WARC_Target_URI=url, WARC_Concurrent_To=f"<{main}>")))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["value"])

    (planned.mapInArrow(run, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", 3 * pages_per_file).text(path))


def records(packed: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers (names in lower case) and block of every record of an archive file."""
    view, at = memoryview(packed), 0
    while at < len(view):
        reader, parts = zlib.decompressobj(31), []
        while not reader.eof and at < len(view):
            part = view[at:at + 16384]  # what follows the member is copied, so not the whole rest
            parts.append(reader.decompress(part))
            at += len(part) - len(reader.unused_data)
        record = b"".join(parts)
        if record:
            head, _, rest = record.partition(b"\r\n\r\n")
            headers = dict(x.split(": ", 1) for x in head.decode("utf-8", "replace").split("\r\n")[1:])
            headers = {k.lower(): v for k, v in headers.items()}
            yield headers, rest[:int(headers["content-length"])]


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row for every record of the archives under ``path``; a task holds one file at a time."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1), strict=True):
                rows: list[dict] = []
                held = 0
                for head, block in records(content.as_buffer()):
                    fields, payload, size = [], None, 0
                    if "application/http" in head["content-type"]:
                        http, _, payload = block.partition(b"\r\n\r\n")
                        lines = [x.partition(b": ") for x in http.split(b"\r\n")[1:]]
                        size = int({k.lower(): v for k, _, v in lines}.get(b"content-length", len(payload)))
                    else:
                        fields = [tuple(x.split(": ", 1)) for x in block.decode().split("\r\n") if x]
                    digest = head.get("warc-payload-digest")
                    rows.append({
                        "archive": file.as_py(), "record_type": head["warc-type"],
                        "record_id": head["warc-record-id"], "concurrent_to": head.get("warc-concurrent-to"),
                        "target_uri": head.get("warc-target-uri"), "payload_digest": digest and digest[5:],
                        "refers_to": head.get("warc-refers-to"), "payload_bytes": size, "fields": fields,
                        "payload": payload if with_payload else None})
                    held += len(block)
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    text = pa.string()
    schema = pa.schema([("archive", text), ("record_type", text), ("record_id", text), ("concurrent_to", text),
                        ("target_uri", text), ("payload_digest", text), ("refers_to", text),
                        ("payload_bytes", pa.int64()), ("fields", pa.map_(text, text)), ("payload", pa.binary())])
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, RECORD)


def captures(rows: DataFrame) -> DataFrame:
    """One row a capture, ``capture_id, response, request, metadata``, each a nested record."""
    record = F.struct(*rows.columns)
    return rows.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        F.first(F.when(F.col("record_type").isin("response", "revisit"), record), True).alias("response"),
        F.first(F.when(F.col("record_type") == "request", record), True).alias("request"),
        F.first(F.when(F.col("record_type") == "metadata", record), True).alias("metadata"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every page of ``pages`` and reports what the archives hold for it."""
    path = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(load_table(spark, data_dir, "pages"), path)
    found = captures(read_records(spark, path, with_payload=False))
    return found.select(
        F.expr("try_cast(metadata.fields['page-id'] as long)").alias("page_id"), "response.payload_bytes",
        "response.payload_digest", "response.record_type",
        F.expr("try_cast(regexp_extract(response.refers_to, '[0-9]+', 0) as long)").alias("refers_to"),
        "response.target_uri")
