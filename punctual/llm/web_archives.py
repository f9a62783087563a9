"""WARC archives of web pages: writing, giving each record its own gzip member, reading.

Some crawlers compress a whole archive as one gzip stream, from which no record
can be read without inflating all before it. The normaliser inflates such a
stream once, writes every record as a member of its own and keeps the members'
offsets in an index file beside the archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.session import file_system, read_table, run_folder, ship_package

#: Payloads shorter than this are stored again rather than referred to.
LEAST_REVISIT_BYTES = 1000
READ_BYTES = 1 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    digits = (record_id or "").removeprefix("<urn:page:").rstrip(">")
    return int(digits) if digits else None


def _record(page_id, url, html, digest, refers_to, date: str) -> bytes:
    """One WARC record: the page as an HTTP response, or a reference to an equal one."""
    payload = (html or "").encode()
    block = _HTTP.format(len(payload)).encode()
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: quote(c[0]), url or ""),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
    }
    if refers_to is None:
        block += payload
    else:
        headers |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": _record_id(refers_to)}
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC archives, one gzip stream each.

    Of pages with equal payloads of ``LEAST_REVISIT_BYTES`` or more, the one with
    the largest page_id is stored and the others refer to it. A null html is an
    empty payload; a page without an id refers to an equal one that has an id, and is
    stored if there is none. White space and control characters in a url are percent-encoded,
    anything else stays as it is. Returns the archives written: ``path``, ``n_records``.
    """
    spark = pages.sparkSession
    ship_package(spark)
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html", F.sha1(html.cast("binary")).alias("digest"))
    # Stored first, so that Spark knows the size when it plans the join.
    pages.where(F.octet_length(html) >= LEAST_REVISIT_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("stored"), F.count("*").alias("n")
    ).where("n > 1").select("digest", "stored").write.parquet(f"{folder}/equal")
    equal = spark.read.parquet(f"{folder}/equal")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored"))
    # Pages too short to be in that table, such as all empty ones, don't gather under one digest.
    key = F.when(F.octet_length(html) >= LEAST_REVISIT_BYTES, F.col("digest")).otherwise(
        F.xxhash64("page_id", "url").cast("string")
    )
    equal = equal.withColumnRenamed("digest", "key")
    joined = pages.withColumn("key", key).join(equal, "key", "left").select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A repeated attempt writes a file of its own; only those reported here are read.
        files, base = file_system(folder)
        path, n = f"{base}/whole/{uuid.uuid4().hex}.warc.gz", 0
        packer = zlib.compressobj(1, wbits=31)
        files.create_dir(f"{base}/whole", recursive=True)
        with files.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in zip(*(column.to_pylist() for column in batch.columns)):
                    out.write(packer.compress(_record(*row, date)))
                    n += 1
            out.write(packer.flush())
        yield pa.RecordBatch.from_pydict({"path": [path.removeprefix(base + "/")], "n_records": [n]})

    joined.mapInArrow(run, "path string, n_records long").write.parquet(f"{folder}/written")
    return spark.read.parquet(f"{folder}/written")


def _head(stream) -> tuple[list[bytes], dict[str, str]]:
    """The lines of a record's or response's head, and its headers in lower case."""
    lines = [stream.readline()]
    while lines[-1] not in (b"\r\n", b"\n", b""):
        lines.append(stream.readline())
    headers = (line.decode().split(":", 1) for line in lines[1:-1])
    return lines, {k.strip().lower(): v.strip() for k, v in headers}


def normalise(source, target) -> list[dict]:
    """Copy an archive, giving every record its own gzip member; where each one lies.

    ``source`` may hold one gzip member or many. It is inflated once, from start
    to end, and no record is held whole.
    """
    index, offset = [], 0
    with gzip.GzipFile(fileobj=source) as stream:
        while True:
            lines, headers = _head(stream)
            if lines == [b""]:
                return index
            if not lines[0].strip():
                continue  # the empty lines between records
            packer, length = zlib.compressobj(6, wbits=31), 0
            left = int(headers["content-length"])
            part = b"".join(lines)
            while part:
                length += target.write(packed) if (packed := packer.compress(part)) else 0
                part = stream.read(min(left, READ_BYTES))
                left -= len(part)
            if left:
                raise EOFError(f"record {headers.get('warc-record-id')} ends {left} bytes early")
            length += target.write(packer.compress(b"\r\n\r\n") + packer.flush())
            index.append({"id": headers.get("warc-record-id"), "offset": offset, "length": length})
            offset += length


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Normalise the archives of ``folder`` named in ``path``, one task for each.

    Each becomes ``records/NAME.warc.gz`` with an index ``NAME.warc.gz.json``: a line
    per record with its id, offset and length. Returns their ``path`` and ``n_records``.
    """
    spark = archives.sparkSession

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = file_system(folder)
        files.create_dir(f"{base}/records", recursive=True)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                name = f"records/{uuid.uuid4().hex}.warc.gz"
                with (
                    files.open_input_stream(f"{base}/{path}", compression=None, buffer_size=READ_BYTES) as source,
                    files.open_output_stream(f"{base}/{name}", compression=None, buffer_size=READ_BYTES) as target,
                ):
                    index = normalise(source, target)
                with files.open_output_stream(f"{base}/{name}.json") as out:
                    out.write("".join(json.dumps(x) + "\n" for x in index).encode())
                yield pa.RecordBatch.from_pydict({"path": [name], "n_records": [len(index)]})

    one_each = archives.select("path").repartition(max(1, archives.count()))
    one_each.mapInArrow(run, "path string, n_records long").write.parquet(f"{folder}/normalised")
    return spark.read.parquet(f"{folder}/normalised")


def read_record(data: bytes) -> dict:
    """The fields of one record from its gzip member."""
    import io

    stream = io.BytesIO(gzip.decompress(data))
    _, headers = _head(stream)
    _, http = _head(stream)
    digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:"))
    size, payload = int(http["content-length"]), None
    if headers["warc-type"] == "response":
        payload = stream.read(size)
        if hashlib.sha1(payload).digest() != digest:
            raise ValueError(f"record {headers['warc-record-id']} does not match its digest")
    return {
        "page_id": _page_id(headers["warc-record-id"]),
        "url": headers["warc-target-uri"],
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest.hex(),
        "record_type": headers["warc-type"],
        "refers_to": _page_id(headers.get("warc-refers-to")),
    }


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """All records of normalised archives, each read at its offset in the index.

    Returns ``page_id``, ``url``, ``payload`` (null for a revisit), ``payload_bytes``
    and ``payload_digest`` (both of the full payload), ``record_type``, ``refers_to``.
    """
    schema = (
        "page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
        "record_type string, refers_to long"
    )
    types = pa.schema(
        [
            ("page_id", pa.int64()),
            ("url", pa.string()),
            ("payload", pa.binary()),
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
            ("record_type", pa.string()),
            ("refers_to", pa.int64()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = file_system(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with files.open_input_stream(f"{base}/{path}.json") as lines:
                    index = [json.loads(line) for line in lines.read().splitlines()]
                with files.open_input_file(f"{base}/{path}") as archive:
                    rows, held = [], 0
                    for entry in index:
                        rows.append(read_record(archive.read_at(entry["length"], entry["offset"])))
                        held += rows[-1]["payload_bytes"]
                        if held > 8 * READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, types)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, types)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(run, schema)


def archived_pages(spark, tables_dir: str) -> DataFrame:
    """Write all pages as archives, normalise these and read every record back."""
    folder = run_folder(spark, "web-archives")
    whole = write_archives(read_table(spark, tables_dir, "pages"), folder)
    records = read_archives(normalise_archives(whole, folder), folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
