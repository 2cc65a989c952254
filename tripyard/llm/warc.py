"""WARC archives: a distributed writer and a splittable reader.

The writer stores each page as a gzip member of its own, and pages whose
payload repeats an earlier one as short revisit records. The reader splits
archives into byte ranges. A task looks for gzip magic in its range, accepts a
place only if a WARC header can be decoded there, and reads the records that
start inside its range, the last of them past the range's end.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.operators.joins import broadcast_checked
from tripyard.llm.cluster import prepare

MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 16
_DATE = "2000-01-01T00:00:00Z"
_SAFE = "!#$&'()*+,/:;=?@[]%~"


def record(id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One compressed WARC record: a response, or a revisit if it refers to another."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if id is None else id}>",
        "WARC-Date": _DATE,
        "WARC-Target-URI": None if url is None else quote(url, safe=_SAFE),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    pack = zlib.compressobj(4, zlib.DEFLATED, 31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def write_warc(pages: DataFrame, folder: str, id: str, url: str, payload: str, least_revisit: int = 100) -> DataFrame:
    """Write every row as a WARC record under ``folder`` and return the archives: path, size.

    Of rows with equal payloads of at least ``least_revisit`` bytes, that with
    the smallest id is a response and the others revisit it; shorter payloads
    and rows without an id are responses. Rows that share an id are judged each by their own payload. A null payload is empty, a null url is
    left out. Other columns are ignored; no rows give no archives.

    ``folder`` must be reachable by all executors through a URI that Arrow
    opens. Each attempt of a task writes a file of its own, and only the files of finished tasks are
    returned, so a repeated task adds no records.
    """
    prepare(pages.sparkSession)
    content = F.encode(F.coalesce(F.col(payload), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id).cast("long").alias("id"), F.col(url).alias("url"), content.alias("payload"))
    digests = rows.where(F.octet_length("payload") >= least_revisit).select("id", F.sha2("payload", 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    revisits = digests.join(first, "digest").where("id > refers_to").select("id", "digest", "refers_to").distinct().checkpoint()
    told = rows.withColumn("digest", F.sha2("payload", 256)).join(broadcast_checked(revisits)[0], ["id", "digest"], "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        path, size, out = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("id", "url", "payload", "refers_to"))):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{path}", compression=None)
                member = record(*row[:3], hashlib.sha256(row[2]).hexdigest(), row[3])
                out.write(member)
                size += len(member)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path}"], "size": [size]})

    return told.select("id", "url", "payload", "refers_to").mapInArrow(write, "path string, size long").checkpoint()


class _Members:
    """Gzip members of one file that hold WARC records, by the place where they start."""

    def __init__(self, file: pa.NativeFile):
        self.file = file

    def read(self, at: int) -> tuple[bytes, int] | None:
        """The decoded member at ``at`` and the place after it; None if no WARC record starts there."""
        unpack, parts, size, place = zlib.decompressobj(31), [], 0, at
        self.file.seek(at)
        while not unpack.eof:
            data = self.file.read(READ_BYTES)
            if not data:
                return None
            try:
                parts.append(unpack.decompress(data))
            except zlib.error:
                return None
            place += len(data)
            size += len(parts[-1])
            if size >= 5 and not b"".join(parts[:2])[:5] == b"WARC/":
                return None
        return b"".join(parts), place - len(unpack.unused_data)

    def starting_in(self, start: int, end: int) -> Iterator[bytes]:
        """Records of members that start in [start, end)."""
        at = start
        while at < end:
            found = self.read(at) if self._is_magic(at) else None
            if found:
                yield found[0]
                at = found[1]
            else:
                at = self._next_magic(at + 1, end)

    def _is_magic(self, at: int) -> bool:
        self.file.seek(at)
        return self.file.read(len(MAGIC)) == MAGIC

    def _next_magic(self, at: int, end: int) -> int:
        """The next place in [at, end) with gzip magic, or ``end``."""
        while at < end:
            self.file.seek(at)
            data = self.file.read(min(READ_BYTES, end - at) + len(MAGIC) - 1)
            place = data.find(MAGIC)
            if place >= 0:
                return at + place
            at += max(1, len(data) - len(MAGIC) + 1)
        return end


def _parse(data: bytes) -> dict:
    head, _, block = data.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}
    http, _, payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")
    sizes = [int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
    number = lambda name: int(fields[name].strip("<>").rpartition(":")[2]) if fields.get(name, "<urn:page:>") != "<urn:page:>" else None
    response = fields["warc-type"] == "response"
    url = fields.get("warc-target-uri")
    return {
        "id": number("warc-record-id"),
        "url": None if url is None else unquote(url),
        "record_type": fields["warc-type"],
        "refers_to": number("warc-refers-to"),
        "payload_bytes": len(payload) if response else sizes[0],
        "payload_digest": hashlib.sha256(payload).hexdigest() if response else fields["warc-payload-digest"].removeprefix("sha256:"),
        "payload": payload if response else None,
    }


_SCHEMA = "id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def read_warc(archives: DataFrame, range_bytes: int = 32 << 20) -> DataFrame:
    """Read the records of WARC archives given as rows (path, size).

    Returns id, url, record_type, refers_to, payload_bytes, payload_digest and
    payload, one row per record. Of a revisit, whose payload is not stored, size
    and digest are those that its header states and the payload is null. Tasks
    read ranges of ``range_bytes``; a record belongs to the range in which it
    starts. Bytes that are no WARC record are skipped.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(_SCHEMA))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, start in zip(*(batch.column(c).to_pylist() for c in ("path", "size", "start"))):
                store, name = fs.FileSystem.from_uri(path if ":" in path else f"file://{path}")
                with store.open_input_file(name) as file:
                    rows, held = [], 0
                    for data in _Members(file).starting_in(start, min(size, start + range_bytes)):
                        rows.append(_parse(data))
                        held += len(data)
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    prepare(archives.sparkSession)
    ranges = archives.where("size > 0").select("path", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    # A number of its own for every range: ranges are small rows of much work, which must not be put together.
    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, _SCHEMA)
