"""Writes web pages as WARC archives and makes archives readable record by record.

Archives are often compressed as one gzip stream, in which no record can be
reached without inflating all before it.  The normaliser inflates such a file
once, writes every record as a gzip member of its own, and lists the members'
offsets in a small index file beside the archive.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.llm.files import new_file, one_each, opened
from velostat.llm.texts import written
from velostat.session import fresh_folder

PART = 1 << 20  # bytes read or written at a time
READ_BYTES = 8 << 20  # payloads of about this size are returned at a time
MAX_HEADER = 1 << 26  # room for any address; a longer header means a damaged file
GZIP = 31  # zlib's number for a gzip stream with the largest window
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:{}>"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
FILES = "path string, records bigint"


def with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Adds ``digest``, ``bytes`` and ``original``: the page that already holds this payload.

    Pages are joined by their own id, so the copies of a frequent page spread
    over all tasks.
    """
    payload = F.coalesce("html", F.lit(""))
    full = pages.select(
        "page_id", "url", payload.alias("html"), F.sha1(payload).alias("digest"), F.octet_length(payload).cast("bigint").alias("bytes")
    )
    narrow = full.where((F.col("bytes") >= min_bytes) & F.col("page_id").isNotNull()).select("page_id", "digest")
    originals = narrow.groupBy("digest").agg(F.max("page_id").alias("original"), F.min("page_id").alias("least"))
    repeated = originals.where("least < original").drop("least")
    revisits = narrow.join(repeated, "digest").where("page_id < original").distinct()
    return full.join(revisits, ["page_id", "digest"], "left")


def header(fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode()


def record(page: dict, date: str) -> bytes:
    """The WARC record of a page: a full response, or a revisit that names the page with the same payload."""
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": RECORD_ID.format("" if page["page_id"] is None else page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": None if page["url"] is None else quote(page["url"], safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Payload-Length": page["bytes"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original"] is None:
        block = HTTP_HEADER + page["html"].encode()
    else:
        block = HTTP_HEADER
        fields |= {"WARC-Type": "revisit", "WARC-Profile": IDENTICAL, "WARC-Refers-To": RECORD_ID.format(page["original"])}
    return header(fields | {"Content-Length": len(block)}) + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 1000) -> DataFrame:
    """Writes every page to an archive, each one gzip stream; returns their ``path`` and number of ``records``.

    Among pages with the same payload of at least ``min_bytes`` bytes, that with
    the largest id is written in full and the others refer to it.  A null html
    is empty.  Pages without an id, and repeated rows, are all written in full.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, records = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz", 0
        packer = zlib.compressobj(wbits=GZIP)
        with new_file(path) as out:
            for batch in batches:
                for row in range(batch.num_rows):
                    page = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                    out.write(packer.compress(record(page, date)))
                    records += 1
            out.write(packer.flush())
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    return written(with_originals(pages, min_bytes).mapInArrow(write, FILES), "archives")


class Inflated:
    """A file of one or more gzip members, read as one stream of plain bytes."""

    def __init__(self, source, name: str):
        self.source, self.name, self.ready = source, name, b""
        self.inflater, self.packed = zlib.decompressobj(GZIP), b""

    def more(self) -> bool:
        """Inflates the next part; false at the end of the file."""
        while True:
            if self.inflater.eof:
                self.packed = self.inflater.unused_data or self.source.read(PART)
                if not self.packed:
                    return False
                self.inflater = zlib.decompressobj(GZIP)
            elif not self.packed:
                self.packed = self.source.read(PART)
                if not self.packed:
                    raise EOFError(f"{self.name} ends within a record")
            part = self.inflater.decompress(self.packed, PART)
            self.packed = self.inflater.unconsumed_tail
            if part:
                self.ready += part
                return True

    def parts(self, size: int) -> Iterator[bytes]:
        while size:
            if not self.ready and not self.more():
                raise EOFError(f"{self.name} ends within a record")
            part, self.ready = self.ready[:size], self.ready[size:]
            size -= len(part)
            yield part

    def record_header(self) -> bytes | None:
        """The next record's header with its empty line; none at the end of the file."""
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            if len(self.ready) > MAX_HEADER:
                raise ValueError(f"{self.name} has a record without an end of its header")
            if not self.more():
                if self.ready.strip():
                    raise EOFError(f"{self.name} ends within a record")
                return None
        return b"".join(self.parts(end + 4))


def fields_of(head: bytes) -> dict[str, str]:
    """A header's fields by lower-case name."""
    version, *lines = head.decode("utf-8", "surrogateescape").strip().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def split_members(source, name: str, out) -> Iterator[tuple[int, int]]:
    """Copies an archive with a gzip member for each record; yields the members' offsets and lengths."""
    stream, at = Inflated(source, name), 0
    while (head := stream.record_header()) is not None:
        packer, start = zlib.compressobj(wbits=GZIP), at
        rest = int(fields_of(head)["content-length"]) + 4
        at += out.write(packer.compress(head))
        for part in stream.parts(rest):
            at += out.write(packer.compress(part))
        at += out.write(packer.flush())
        yield start, at - start


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrites archives, one gzip member a record, with an index file ``<archive>.index`` of offset and length.

    ``archives`` has a ``path`` per row; the new ones go to ``folder`` under
    their old names, which must differ.  Returns ``path`` and ``records``.  A
    damaged or cut archive is refused with its name.
    """

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for old in batch.column(0).to_pylist():
                path, records = f"{folder}/{old.rpartition('/')[2]}", 0
                with opened(old) as source, new_file(path) as out, new_file(f"{path}.index") as index:
                    for offset, length in split_members(source, old, out):
                        index.write(f"{offset}\t{length}\n".encode())
                        records += 1
                yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    return written(one_each(archives.select("path")).mapInArrow(normalise, FILES), "normalised-archives")


def read_member(source, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """The fields and the block of the record at an offset."""
    source.seek(offset)
    head, _, rest = zlib.decompress(source.read(length), GZIP).partition(b"\r\n\r\n")
    return fields_of(head), rest[:-4]


def page_of(fields: dict[str, str], name: str) -> int | None:
    digits = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of normalised archives, found by the index files.

    Rows of ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and ``html``, which is null for revisits.  A payload that
    doesn't match its digest is refused.
    """
    schema = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, html string"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with opened(path) as source, opened(f"{path}.index") as index:
                    members = [tuple(map(int, line.split(b"\t"))) for line in index.read().splitlines()]
                    rows, size = [], 0
                    for member in members:
                        fields, block = read_member(source, *member)
                        rows.append(row(fields, block, path))
                        size += len(block)
                        if len(rows) == 500 or size > READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, shape)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, shape)

    def row(fields: dict[str, str], block: bytes, path: str) -> dict:
        kind, digest, size = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:"), int(fields["payload-length"])
        payload = block.partition(b"\r\n\r\n")[2] if kind == "response" else None
        if payload is not None and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
            raise ValueError(f"{path}: the payload of {fields['warc-record-id']} is damaged")
        return {
            "page_id": page_of(fields, "warc-record-id"),
            "payload_bytes": size,
            "payload_digest": digest,
            "record_type": kind,
            "refers_to": page_of(fields, "warc-refers-to"),
            "html": None if payload is None else payload.decode(),
        }

    numbers = {"page_id", "payload_bytes", "refers_to"}
    names = [field.split()[0] for field in schema.split(", ")]
    shape = pa.schema([(name, pa.int64() if name in numbers else pa.string()) for name in names])
    return one_each(archives.select("path")).mapInArrow(read, schema)


def archived(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Writes the pages to archives in a new folder on shared storage, normalises them and reads them back."""
    folder = fresh_folder(pages.sparkSession, "warc")
    return read_archives(normalise_archives(write_archives(pages, f"{folder}/streams", min_bytes), f"{folder}/records"))
