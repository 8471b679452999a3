"""Web archives: writing pages as WARC records and reading archives in parallel."""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.session import run_folder

from .common import read_table, utf8, written

MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20
STEP = 1 << 13
SPLIT_BYTES = 16 << 20
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member holding a page's response, or its revisit of another page's payload."""
    name = lambda page: f"<urn:page:{'' if page is None else page}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = name(refers_to)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(head.encode()) + pack.compress(block) + pack.compress(b"\r\n\r\n") + pack.flush()


def write_warc(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> DataFrame:
    """Write every page as a WARC record; returns (``path``, ``bytes``) of the archives.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored and a
    null ``html`` is an empty payload.  Among pages with equal payloads of at least
    ``min_revisit_bytes`` bytes the smallest ``page_id`` is a response and the others
    are revisits of it.  Rows that repeat that ``page_id`` are responses too, and so
    are pages without an id whose payload no page with an id has.  Each task writes
    an archive of its own into ``folder``, a path that every executor reaches.  Only
    the archives in the returned list count: a task that ran twice leaves one that
    is not listed.
    """
    payload = utf8(F.col("html"))
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    shared = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1 and first_id is not null")
        .drop("copies")
    )
    # Written first: where few payloads repeat, its known size lets the pages stay where they are.
    shared = written(shared, "warc")
    refers = F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("first_id")), F.col("first_id"))
    rows = pages.join(shared, "digest", "left").select("page_id", "url", "payload", refers.alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next(batches, None)
        if batch is None:
            return
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            while batch is not None:
                for k in range(len(batch)):
                    size += out.write(record(*(column[k].as_py() for column in batch.columns), date))
                batch = next(batches, None)
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([size], pa.int64())], ["path", "bytes"])

    return written(rows.mapInArrow(run, "path string, bytes long"), "warc")


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}


def _member(file: io.BufferedReader, place: int) -> tuple[bytes, int] | None:
    """Content and end of the WARC record whose gzip member starts at ``place``; None if none does."""
    file.seek(place)
    unpack, parts = zlib.decompressobj(31), []
    while not unpack.eof:
        if not (data := file.read(STEP)):
            return None
        try:
            parts.append(unpack.decompress(data))
        except zlib.error:
            return None
        if not parts[0].startswith(b"WARC/"):
            return None
    return b"".join(parts), file.tell() - len(unpack.unused_data)


def records_in(file: io.BufferedReader, start: int, end: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record that starts in bytes ``start`` to ``end`` of an archive.

    The range is searched for gzip magic.  A candidate counts if its content
    begins with a WARC version line and decodes to its end, which may lie beyond
    the range; magic inside compressed data fails that and is passed over.
    """
    place = start
    while place < end:
        file.seek(place)
        data = file.read(STEP)
        found = data.find(MAGIC)
        if found < 0:
            if len(data) < STEP:
                return
            place += STEP - len(MAGIC) + 1
            continue
        place += found
        member = _member(file, place) if place < end else None
        if member is None:
            place += 1
            continue
        content, place = member
        head, _, block = content.partition(b"\r\n\r\n")
        fields = _fields(head)
        yield fields, block[: int(fields["content-length"])]


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_warc(archives: DataFrame, with_payload: bool = True, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Records of web archives, read in ranges of ``split_bytes``.

    ``archives`` has (``path``, ``bytes``).  Every range is a task's own work: it finds
    the first record that starts in it and reads on to the last such record, so
    one large archive is read by many tasks and no record twice.  Returns one row
    per response or revisit: ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes`` and ``payload_digest`` of the full payload, and with
    ``with_payload`` the ``payload`` (null for revisits, which do not repeat it).
    A response whose payload does not have the digest of its header raises an
    error.  Empty archives give no rows.
    """
    ranges = archives.select(
        "path", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), "bytes", F.lit(split_bytes).cast("long"))).alias("start")
    )
    count = archives.agg(F.sum(F.floor(F.col("bytes") / split_bytes) + 1)).first()[0] or 1
    schema = RECORDS + (", payload binary" if with_payload else "")
    names = [field.split()[0] for field in schema.split(", ")]

    def rows(path: str, start: int) -> Iterator[tuple]:
        store, name = fs.FileSystem.from_uri(path)
        with io.BufferedReader(store.open_input_file(name), READ_BYTES) as file:
            for fields, block in records_in(file, start, start + split_bytes):
                kind = fields["warc-type"]
                if kind not in ("response", "revisit"):
                    continue
                head, _, payload = block.partition(b"\r\n\r\n")
                digest = fields["warc-payload-digest"].removeprefix("sha1:")
                if kind == "response" and _digest(payload) != digest:
                    raise ValueError(f"damaged payload of {fields['warc-record-id']} in {path}")
                size = int(_fields(head)["content-length"])
                url = fields.get("warc-target-uri")
                row = (_page(fields["warc-record-id"]), url, kind, _page(fields.get("warc-refers-to")), size, digest)
                yield (*row, payload if kind == "response" else None) if with_payload else row

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                found = rows(path, start)
                while part := list(islice(found, 1000)):
                    columns = [pa.array(c, t) for c, t in zip(zip(*part, strict=True), types, strict=False)]
                    yield pa.RecordBatch.from_arrays(columns, names)

    return ranges.repartition(int(count)).mapInArrow(run, schema)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write the whole ``pages`` table as web archives and list the records read back from them."""
    archives = write_warc(read_table(spark, root, "pages"), run_folder(spark, "warc"))
    return read_warc(archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
