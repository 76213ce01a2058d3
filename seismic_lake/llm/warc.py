"""WARC archives: write pages as records, and read archives back in parallel.

Every record is its own gzip member.  A reading task scans a range of bytes for
the gzip magic, accepts a place only where a WARC header decompresses, and owns
the records that start inside its range; it reads past the range to finish the
last one.  So one large archive is shared among many tasks without an index.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismic_lake.llm.files import open_file, write_file
from seismic_lake.sources.tables import materialize, run_dir

_MAGIC = b"\x1f\x8b\x08"
_ARCHIVE_BYTES = 64 << 20
_RANGE_BYTES = 4 << 20
_RANGES_PER_TASK = 16
_CHUNK = 1 << 18
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_SALTS = 16
_RECORD = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
           "payload_bytes long, payload binary")


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed record.  A revisit repeats no payload but states its length and digest."""
    block = _HTTP if refers_to is not None else _HTTP + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{_digest(payload)}", f"Payload-Length: {len(payload)}"]
    if url is not None:
        # Control characters would end the line.
        lines.append("WARC-Target-URI: " + re.sub(r"[%\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode()) + packer.compress(block + b"\r\n\r\n") + packer.flush()


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"path": write_file(folder, ".warc.gz", records), "size": size}])

        for batch in batches:
            for i in range(batch.num_rows):
                page_id, url, html, refers_to = (batch.column(c)[i].as_py() for c in ("page_id", "url", "html", "refers_to"))
                records.append(_record(page_id, url, (html or "").encode(), refers_to))
                size += len(records[-1])
                if size >= _ARCHIVE_BYTES:
                    yield close()
                    records, size = [], 0
        if records:
            yield close()
    return run


def write_archives(pages: DataFrame, least_bytes: int = 0, folder: str | None = None) -> DataFrame:
    """Write one record per page; of equal payloads the page with the largest id holds the content.

    ``pages`` has ``page_id``, ``url`` and ``html``; further columns are ignored,
    rows without a ``page_id`` are left out, and a null ``html`` is an empty
    payload.  The other pages of equal payloads become revisits of that page,
    unless the payload is shorter than ``least_bytes``.  Returns the archives'
    ``path`` and ``size``; ``folder`` must be shared by all executors, and
    defaults to a new one under the session's checkpoint folder.
    """
    folder = folder or run_dir(pages.sparkSession, "warc")
    # A page of a hot payload meets one of several copies of its group's row.
    rows = (pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")).where("page_id is not null")
            .withColumns({"digest": F.sha1("html"), "salt": F.pmod("page_id", F.lit(_SALTS)).cast("int")}))
    holders = (rows.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("holder"), F.min("page_id").alias("least"))
               .where("least < holder").select("digest", "holder", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt")))
    joined = rows.join(holders, ["digest", "salt"], "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") < F.col("holder"), F.col("holder")).alias("refers_to"))
    return materialize(joined.mapInArrow(_write(folder), "path string, size long"), "archives")


class _Member:
    """Decompresses the gzip member at one place of a file, piece by piece."""

    def __init__(self, file, start: int):
        self.file, self.at, self.size = file, start, 1 << 10
        self.unpacker = zlib.decompressobj(31)
        self.out = b""

    def more(self) -> bool:
        """Decompress another, larger piece; false at the member's end.  Raises zlib.error where there is no gzip data."""
        if self.unpacker.eof:
            return False
        data = self.file.read_at(self.size, self.at)
        self.size = min(2 * self.size, _CHUNK)
        if not data:
            raise zlib.error("the file ends inside a record")
        self.out += self.unpacker.decompress(data)
        self.at += len(data) - len(self.unpacker.unused_data)
        return True


def _header(member: _Member) -> dict[str, str] | None:
    """The record's header fields, or none if no WARC record starts here."""
    try:
        while b"\r\n\r\n" not in member.out:
            if not b"WARC/1.".startswith(member.out[:7]) or not member.more():
                return None
    except zlib.error:
        return None
    head, _, member.out = member.out.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    if not lines[0].startswith("WARC/1."):
        return None
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}


def _row(fields: dict[str, str], member: _Member) -> dict:
    length = int(fields["content-length"])
    parts = [member.out]
    while True:
        member.out = b""
        if not member.more():
            break
        parts.append(member.out)
    _, _, payload = b"".join(parts)[:length].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name].rpartition(":")[2].rstrip(">")) if name in fields else None
    revisit = fields["warc-type"] == "revisit"
    url = fields.get("warc-target-uri")
    return {
        "page_id": number("warc-record-id"), "record_type": fields["warc-type"], "refers_to": number("warc-refers-to"),
        "url": url and re.sub("%([0-9A-F]{2})", lambda m: chr(int(m[1], 16)), url),
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:") if revisit else _digest(payload),
        "payload_bytes": int(fields["payload-length"]) if revisit else len(payload), "payload": None if revisit else payload,
    }


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in _RECORD.split(", ")]
    types = {"url": pa.string(), "record_type": pa.string(), "payload_digest": pa.string(), "payload": pa.binary()}
    schema = pa.schema([(n, types.get(n, pa.int64())) for n in names])
    for batch in batches:
        for part in batch.to_pylist():
            with open_file(part["path"]) as file:
                at, end, rows, held, size = part["first"], min(part["first"] + _RANGE_BYTES, part["size"]), [], 0, 16
                while at < end:
                    data = file.read_at(min(size, end - at) + len(_MAGIC) - 1, at)
                    found = data.find(_MAGIC)
                    if found < 0:
                        at += max(1, len(data) - len(_MAGIC) + 1)
                        size = min(2 * size, _CHUNK)
                        continue
                    at += found
                    member = _Member(file, at)
                    fields = _header(member)
                    if fields is None:
                        at += 1
                        continue
                    rows.append(_row(fields, member))
                    at, size = member.at, 16
                    held += len(rows[-1]["payload"] or b"")
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of archives listed with ``path`` and ``size``.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_digest``, ``payload_bytes`` and ``payload`` (null for revisits).
    """
    ranges = archives.select("path", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(_RANGE_BYTES).cast("long"))).alias("first"))
    # A number of its own, or Spark would merge the short list of ranges into one task.
    n, cores = ranges.count(), archives.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, min(n, 4 * cores), n // _RANGES_PER_TASK)
    return ranges.repartition(tasks, "path", "first").mapInArrow(_read, _RECORD)
