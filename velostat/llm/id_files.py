"""Files of token ids, packed into 64-bit words and cut into blocks that decode on their own.

A word holds a selector in its top four bits and below it as many ids as fit at
the selector's width (Simple-8b).  Ids too large for the widest slot are written
there as the escape value, and in full behind the block's words.  A file is

    blocks: the words, then the escaped ids as unsigned 32-bit numbers
    documents: ids of the documents as signed, their lengths as unsigned 64-bit numbers
    blocks' table: ids, words and escapes in each block, as unsigned 64-bit numbers
    footer: numbers of documents and of blocks, and the magic number, 8 bytes each

all little-endian.  A null document id is the smallest signed number.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostat.llm.files import new_file, one_each, opened
from velostat.llm.texts import written
from velostat.llm.tokens import encoder
from velostat.session import fresh_folder

WIDTHS = [1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15]  # by selector
COUNTS = np.array([60 // w for w in WIDTHS])
SELECTORS = np.repeat(np.arange(len(WIDTHS), dtype=np.uint8), np.diff([0, *[1 << w for w in WIDTHS]]))  # by id
ESCAPE = (1 << WIDTHS[-1]) - 1
BLOCK_IDS = 1 << 18
MAGIC = int.from_bytes(b"ids-s8b1", "little")
NO_ID = -(1 << 63)


def longest_fits(ids: np.ndarray) -> np.ndarray:
    """For each position the selector of the most ids that fit into one word from there on."""
    spans = {1: np.concatenate([SELECTORS[ids], np.zeros(COUNTS[0], np.uint8)])}  # widest of the next 1, 2, 4, ... ids
    while max(spans) * 2 <= COUNTS[0]:
        n = max(spans)
        spans[2 * n] = np.maximum(spans[n][:-n], spans[n][n:])
    selector = np.full(len(ids), len(WIDTHS) - 1, np.uint8)
    for s in reversed(range(len(WIDTHS) - 1)):
        n = 1 << (int(COUNTS[s]).bit_length() - 1)
        rest = int(COUNTS[s]) - n
        most = np.maximum(spans[n][: len(ids)], spans[n][rest : rest + len(ids)])
        selector[most <= s] = s
    return selector


def encode_block(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words and the escaped ids of a block."""
    escaped = ids[ids >= ESCAPE].astype("<u4")
    small = np.minimum(ids, ESCAPE).astype(np.uint64)
    selector = longest_fits(small)
    steps = COUNTS[selector].astype(np.uint8).tobytes()
    at, starts = 0, []
    while at < len(steps):
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    padded = np.concatenate([small, np.zeros(COUNTS[0], np.uint64)])
    words = selector[starts].astype(np.uint64) << np.uint64(60)
    for s in np.unique(selector[starts]):
        own = np.flatnonzero(selector[starts] == s)
        for k in range(COUNTS[s]):
            words[own] |= padded[starts[own] + k] << np.uint64(k * WIDTHS[s])
    return words.astype("<u8"), escaped


def decode_block(words: np.ndarray, escaped: np.ndarray, n_ids: int) -> np.ndarray:
    """The ids of a block, all words of one selector at a time."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selector])
    ids = np.zeros(int(ends[-1]) if len(ends) else 0, "<u4")
    for s in np.unique(selector):
        own = np.flatnonzero(selector == s)
        first, mask = ends[own] - COUNTS[s], np.uint64((1 << WIDTHS[s]) - 1)
        for k in range(COUNTS[s]):
            ids[first + k] = (words[own] >> np.uint64(k * WIDTHS[s])) & mask
    ids = ids[:n_ids]
    ids[ids == ESCAPE] = escaped
    return ids


class Writer:
    """Writes documents' ids to an open file in blocks."""

    def __init__(self, out):
        self.out, self.waiting, self.size = out, [], 0
        self.documents: list[tuple[int, int]] = []
        self.blocks: list[tuple[int, int, int]] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.documents.append((NO_ID if doc_id is None else doc_id, len(ids) // 4))
        self.waiting.append(ids)
        self.size += len(ids) // 4
        if self.size >= BLOCK_IDS:
            self.flush()

    def flush(self) -> None:
        every = np.frombuffer(b"".join(self.waiting), "<u4")
        for at in range(0, len(every), BLOCK_IDS):
            words, escaped = encode_block(every[at : at + BLOCK_IDS])
            self.out.write(words.tobytes())
            self.out.write(escaped.tobytes())
            self.blocks.append((min(BLOCK_IDS, len(every) - at), len(words), len(escaped)))
        self.waiting, self.size = [], 0

    def close(self) -> None:
        self.flush()
        self.out.write(np.array(self.documents, "<i8").reshape(-1, 2).T.tobytes())
        self.out.write(np.array(self.blocks, "<u8").reshape(-1, 3).tobytes())
        self.out.write(np.array([len(self.documents), len(self.blocks), MAGIC], "<u8").tobytes())


def read_ids(source) -> Iterator[tuple[int | None, int, Iterator[bytes]]]:
    """Each document of an open file: its id, its length, and its ids in one or more parts."""
    source.seek(source.size() - 24)
    n_documents, n_blocks, magic = np.frombuffer(source.read(24), "<u8").tolist()
    if magic != MAGIC:
        raise ValueError("not a file of packed token ids")
    source.seek(source.size() - 24 - 24 * n_blocks - 16 * n_documents)
    doc_ids, lengths = np.frombuffer(source.read(16 * n_documents), "<i8").reshape(2, -1).tolist()
    blocks = np.frombuffer(source.read(24 * n_blocks), "<u8").reshape(-1, 3).tolist()
    source.seek(0)

    def decoded() -> Iterator[np.ndarray]:
        for n_ids, n_words, n_escaped in blocks:
            words = np.frombuffer(source.read(8 * n_words), "<u8")
            yield decode_block(words, np.frombuffer(source.read(4 * n_escaped), "<u4"), n_ids)

    stream, block, at = decoded(), np.empty(0, "<u4"), 0
    for doc_id, length in zip(doc_ids, lengths):
        parts, left = [], length
        while left:
            if at == len(block):
                block, at = next(stream), 0
            parts.append(block[at : at + left].tobytes())
            at, left = at + len(parts[-1]) // 4, left - len(parts[-1]) // 4
        yield None if doc_id == NO_ID else doc_id, length, parts


def write_id_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, text_col: str = "text") -> DataFrame:
    """Writes all documents in ascending id order, each ended by ``end_id``; returns the table of the files.

    Rows of ``part`` (the files' order), ``path``, ``documents`` and ``ids``.
    Null ids come first, null texts are empty, repeated rows are all written.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        path = f"{folder}/ids-{part:06d}.s8b"
        end = np.array([end_id], "<u4").tobytes()
        with new_file(path) as out:
            writer, ids = Writer(out), 0
            for batch in batches:
                texts = encoder(tokenizer_file).encode_all(text.as_py() for text in batch.column(1))
                for doc_id, coded in zip(batch.column(0).to_pylist(), texts):
                    writer.add(doc_id, coded + end)
                    ids += len(coded) // 4 + 1
            writer.close()
        yield pa.RecordBatch.from_pydict(
            {"part": [part], "path": [path], "documents": [len(writer.documents)], "ids": [ids]}
        )

    ordered = docs.selectExpr("cast(doc_id as bigint) doc_id", f"`{text_col}` text").repartitionByRange("doc_id")
    files = ordered.sortWithinPartitions("doc_id", "text").mapInArrow(write, "part bigint, path string, documents bigint, ids bigint")
    return written(files, "id-files")


def read_id_files(files: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.

    The checksum runs over the decoded ids as little-endian unsigned 32-bit numbers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.where("documents > 0").withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start, rows = row["start"], []
                with opened(row["path"]) as source:
                    for doc_id, length, parts in read_ids(source):
                        crc = 0
                        for part in parts:
                            crc = zlib.crc32(part, crc)
                        rows.append((doc_id, start, length, crc))
                        start += length
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    return one_each(placed.select("path", "start")).mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def round_trip(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Writes the documents to a new folder on shared storage and reads them back."""
    folder = fresh_folder(docs.sparkSession, "token-ids")
    return read_id_files(write_id_files(docs, folder, tokenizer_file, end_id))
