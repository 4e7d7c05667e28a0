"""WARC archives with an index that is written first and read first.

Every task writes its records as separately compressed members of an archive of its own
and returns one index row per record: archive, offset, length, URL and payload digest.
Only index rows of tasks that succeeded are committed, so an archive left by a lost
executor is never read.  Reading selects index rows, sorts them by archive and offset,
joins neighbouring byte ranges and fetches each joined range once.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import arrays
from fleetlens.sources.scratch import Scratch

ARCHIVE_BYTES = 64 << 20
INDEX = "archive string, offset long, length long, page_id long, url string, payload_digest string"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _headers(first: str, fields: dict) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def _record(page_id, url, payload: bytes, refers_to, date: str) -> tuple[bytes, str]:
    """One WARC record, and the payload digest it names."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = refers_to is not None
    block = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block += b"" if revisit else payload
    return _headers("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _PROFILE if revisit else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }) + block + b"\r\n\r\n", digest


def _file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path if ":/" in path else f"file://{path}")


def write_archives(pages: DataFrame, scratch: Scratch, date: str = "2025-01-01T00:00:00Z",
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record per row of ``pages(page_id, url, html)`` and return the index.

    Of records with equal payloads, that with the smallest page id is a response and
    the others are revisits of it that hold no payload.  Rows that share the smallest id
    are all responses.  A null html is an empty payload; a null page id never is the
    smallest, unless all of its group are null, which are then all responses.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"))
    first = pages.groupBy(F.sha1("html").alias("digest")).agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    repeated = first.filter("copies > 1 and first is not null").select("digest", "first")
    linked = pages.join(repeated, F.sha1("html") == F.col("digest"), "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")
    )
    folder = scratch.path("archives")

    def write(batches):
        system, at = _file_system(folder)
        system.create_dir(at, recursive=True)
        out, name, offset = None, "", 0
        for batch in arrays.chunks(batches, "html"):
            rows = []
            for page_id, url, text, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None or offset >= archive_bytes:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{at}/{name}", compression=None)
                record, digest = _record(page_id, url, text.encode(), refers_to, date)
                packer = zlib.compressobj(1, wbits=31)
                member = packer.compress(record) + packer.flush()
                out.write(member)
                rows.append((f"{folder}/{name}", offset, len(member), page_id, url, digest))
                offset += len(member)
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    zip(*rows), (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
                )],
                names=["archive", "offset", "length", "page_id", "url", "payload_digest"],
            )
        if out is not None:
            out.close()

    return scratch.save(linked.mapInArrow(write, INDEX), "index")


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _page(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_archives(index: DataFrame, gap_bytes: int = 64 << 10, range_bytes: int = 8 << 20) -> DataFrame:
    """Records that ``index`` (any rows of it) names, as stored in the archives.

    Ranges at most ``gap_bytes`` apart are read at once, up to ``range_bytes``.  ``payload``
    is null for revisits; ``payload_bytes`` is the length of the full payload either way.
    """
    partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def fetch(archive: str, wanted: list[tuple[int, int]]):
        """Members at ``wanted`` (offset, length), ascending, read in joined ranges."""
        system, at = _file_system(archive)
        with system.open_input_file(at) as source:
            start = 0
            while start < len(wanted):
                low, stop = wanted[start][0], start + 1
                high = low + wanted[start][1]
                while stop < len(wanted) and wanted[stop][0] - high <= gap_bytes and sum(wanted[stop]) - low <= range_bytes:
                    high = max(high, sum(wanted[stop]))
                    stop += 1
                source.seek(low)
                data = source.read(high - low)
                for offset, length in wanted[start:stop]:
                    yield zlib.decompress(data[offset - low : offset - low + length], wbits=31)
                start = stop

    def parse(record: bytes) -> tuple:
        head, _, rest = record.partition(b"\r\n\r\n")
        fields = _fields(head)
        http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
        revisit = fields["WARC-Type"] == "revisit"
        size = int(_fields(http)["Content-Length"])
        return (
            _page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"], size,
            fields["WARC-Payload-Digest"].removeprefix("sha1:"), _page(fields.get("WARC-Refers-To")),
            None if revisit else payload,
        )

    kinds = {
        "page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "payload_bytes": pa.int64(),
        "payload_digest": pa.string(), "refers_to": pa.int64(), "payload": pa.binary(),
    }

    def read(batches):
        for batch in arrays.chunks(batches, "archive"):
            wanted: dict[str, list] = {}
            for archive, offset, length in zip(*(column.to_pylist() for column in batch.columns)):
                wanted.setdefault(archive, []).append((offset, length))
            rows, size = [], 0
            for archive, ranges in wanted.items():
                for record in fetch(archive, ranges):
                    rows.append(parse(record))
                    size += len(record)
                    if size >= range_bytes:
                        yield _batch(rows)
                        rows, size = [], 0
            if rows:
                yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], names=list(kinds))

    return (
        index.select("archive", "offset", "length").repartitionByRange(partitions, "archive", "offset")
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(read, "page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
                          "refers_to long, payload binary")
    )
