"""Zipped exports: monthly CSV members to typed trip rows.

A zip archive holds independent members, so the work is split per member, not
per archive: a first pass reads only each archive's directory and slices out
the still-compressed bytes of every monthly member, in parts of bounded size;
the parts are spread over tasks by (archive, member) and sorted by part; a
second pass inflates each member as a stream and emits its lines in bounded
batches.  One large archive is thus
unpacked by many tasks, no member is ever inflated whole into memory, and no
member text passes through the driver.  The lines are then parsed by the same
Spark expressions as ``trip_lines``.
"""

from __future__ import annotations

import io
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.functions.names import MONTHLY_FILE
from velostat.sources import csv_lines as C

MEMBER_SLICES_SCHEMA = (
    "archive_name string, member_index int, member_name string, method int, crc bigint, size bigint, part int, data binary"
)
MEMBER_LINES_SCHEMA = "archive_name string, member_name string, line_no bigint, line string"
BATCH_LINES = 8192
CHUNK_BYTES = 1 << 20
# Compressed bytes of a member travel in parts of this size, so no single value grows with the member.
SLICE_BYTES = 32 << 20
# Base names of monthly members, the same rule as monthly files on disk.
_MONTHLY_MEMBER = re.compile(MONTHLY_FILE)
# Fixed part of a zip local file header: signature and fields up to the name and extra lengths.
_LOCAL_HEADER = struct.Struct("<IHHHHHIIIHH")
_STORED, _DEFLATED = 0, 8


@contextmanager
def _named(key: tuple | None) -> Iterator[None]:
    """Names the archive and member in the error of a damaged one."""
    try:
        yield
    except (zlib.error, UnicodeDecodeError) as error:
        raise ValueError(f"{key[0]}: member {key[2]} is damaged: {error}") from error


def _opened(name: str, content: bytes) -> zipfile.ZipFile:
    try:
        return zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile as error:
        raise ValueError(f"{name} is damaged: {error}") from error


def _base_name(member: str) -> str:
    return member.rsplit("/", 1)[-1]


def _member_slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(archive, member, compression method, part number, compressed bytes) of every monthly member."""
    for batch in batches:
        for name, content in zip(batch["archive_name"], batch["content"]):
            view = memoryview(content)
            with _opened(name, content) as archive:
                for index, info in enumerate(archive.infolist()):
                    if info.is_dir() or not _MONTHLY_MEMBER.fullmatch(_base_name(info.filename)):
                        continue
                    if info.compress_type not in (_STORED, _DEFLATED) or info.flag_bits & 0x1:
                        raise ValueError(f"{name}: member {info.filename} uses an unsupported zip feature")
                    fields = _LOCAL_HEADER.unpack_from(view, info.header_offset)
                    start = info.header_offset + _LOCAL_HEADER.size + fields[9] + fields[10]
                    end = start + info.compress_size
                    for part, offset in enumerate(range(start, max(end, start + 1), SLICE_BYTES)):
                        yield pd.DataFrame(
                            {
                                "archive_name": [name],
                                "member_index": [index],
                                "member_name": [info.filename],
                                "method": [info.compress_type],
                                "crc": [info.CRC],
                                "size": [info.file_size],
                                "part": [part],
                                "data": [bytes(view[offset : min(offset + SLICE_BYTES, end)])],
                            }
                        )


class _Inflater:
    """Inflates one member's compressed parts, fed in order, into chunks of text bytes.

    Keeps the running length and checksum, which ``check`` compares with those
    in the archive's directory.
    """

    def __init__(self, method: int):
        self.method, self.size, self.crc = method, 0, 0
        self.inflater = zlib.decompressobj(-zlib.MAX_WBITS) if method == _DEFLATED else None

    def feed(self, data: bytes) -> Iterator[bytes]:
        for i in range(0, len(data), CHUNK_BYTES):
            piece = data[i : i + CHUNK_BYTES]
            out = piece if self.inflater is None else self.inflater.decompress(piece)
            if out:
                yield self.counted(out)

    def finish(self) -> bytes:
        return b"" if self.inflater is None else self.counted(self.inflater.flush())

    def counted(self, out: bytes) -> bytes:
        self.size, self.crc = self.size + len(out), zlib.crc32(out, self.crc)
        return out

    def check(self, size: int, crc: int) -> None:
        if (self.size, self.crc) != (size, crc):
            raise zlib.error(f"{self.size} of {size} bytes inflated, or changed bytes")


def _member_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stream (archive, member, line_no, line) for every line of every member.

    Input rows arrive sorted by (archive, member index, part), so one inflater
    and one line counter carry over from part to part of the same member; the
    index keeps two entries of the same name apart.
    """
    out: dict[str, list] = {"archive_name": [], "member_name": [], "line_no": [], "line": []}
    state = {"key": None, "inflater": None, "number": 0, "pending": b"", "expected": (0, 0)}

    def emit(raw: bytes) -> None:
        state["number"] += 1
        archive, _, member = state["key"]
        out["archive_name"].append(archive)
        out["member_name"].append(member)
        out["line_no"].append(state["number"])
        out["line"].append(raw.decode("utf-8"))

    def take(chunk: bytes) -> None:
        parts = (state["pending"] + chunk).split(b"\n")
        state["pending"] = parts.pop()
        for raw in parts:
            emit(raw)

    def close_member() -> None:
        if state["key"] is None:
            return
        take(state["inflater"].finish())
        state["inflater"].check(*state["expected"])
        if state["pending"]:
            emit(state["pending"])
        state.update(key=None, inflater=None, number=0, pending=b"")

    def flush() -> pd.DataFrame:
        frame = pd.DataFrame(out)
        for v in out.values():
            v.clear()
        return frame

    for batch in batches:
        columns = ["archive_name", "member_index", "member_name", "method", "size", "crc", "data"]
        for archive, index, member, method, size, crc, data in zip(*[batch[c] for c in columns]):
            if state["key"] != (archive, index, member):
                with _named(state["key"]):
                    close_member()
                state.update(key=(archive, index, member), inflater=_Inflater(int(method)), expected=(size, crc))
            with _named(state["key"]):
                for chunk in state["inflater"].feed(data):
                    take(chunk)
                    if len(out["line"]) >= BATCH_LINES:
                        yield flush()
    with _named(state["key"]):
        close_member()
    if out["line"]:
        yield flush()


def archive_member_lines(archives: DataFrame) -> DataFrame:
    """One row per text line of each monthly CSV member of each archive."""
    slices = archives.select("archive_name", "content").mapInPandas(_member_slices, MEMBER_SLICES_SCHEMA)
    spread = slices.repartition("archive_name", "member_index").sortWithinPartitions(
        "archive_name", "member_index", "part"
    )
    return spread.mapInPandas(_member_lines, MEMBER_LINES_SCHEMA)


def classify_member_lines(archives: DataFrame) -> DataFrame:
    """Member lines of the archives, classified like ``trip_lines``."""
    lines = archive_member_lines(archives).withColumn(
        "member_base", F.substring_index(F.col("member_name"), "/", -1)
    )
    return C.classify_lines(lines, name_col="member_base")


def scan_zip_archives(archives: DataFrame) -> DataFrame:
    """Typed trip rows of the monthly members of zipped exports."""
    return C.trip_rows_from_lines(classify_member_lines(archives), ["archive_name", "member_name", "line_no"])
