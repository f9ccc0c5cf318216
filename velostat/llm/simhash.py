"""Finds near-duplicate documents by SimHash fingerprints.

Fingerprints are cut into bit blocks; two within the radius agree in at least
two blocks and so meet in the table of that pair of blocks.  There they are
compared bit-sliced: plane k holds bit k of 64 fingerprints in one word, and
carry-save counters add up 64 distances at once until all exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.llm.components import connected_components
from velostat.llm.long_texts import overlapping_parts
from velostat.llm.texts import written

BITS = 64
SEED = 42
TILE = 20_000  # fingerprints of one bucket that are compared in one go
CHUNK = 200_000  # fingerprints in memory at a time, unless a bucket needs more


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the text's word shingles, A-Z in lower case; 0 for a text without words."""
    ones, n = np.zeros(BITS, np.int64), 0
    for _, part in overlapping_parts((text or "").encode(), shingle - 1):
        hashes = shingle_hashes(part.lower().split(), shingle)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def shingle_hashes(words: list[bytes], shingle: int) -> np.ndarray:
    """A hash of each run of ``shingle`` words, or of all words if they are fewer."""
    from xxhash import xxh64_intdigest

    if not words:
        return np.empty(0, "<u8")
    ends = np.cumsum([len(w) + 1 for w in words])
    joined, last = b" ".join(words), max(0, len(words) - shingle)
    starts = [0, *ends[:last].tolist()]
    stops = (ends[-1 - last :] - 1).tolist()
    return np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, stops)], "<u8")


def fingerprints(docs: DataFrame, shingle: int, text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit number) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.selectExpr("cast(doc_id as bigint) doc_id", f"`{text_col}`").mapInArrow(hashed, "doc_id bigint, fingerprint bigint")


def block_masks(radius: int) -> list[int]:
    """Masks of every pair out of ``radius`` + 2 bit blocks."""
    edges = np.linspace(0, BITS, radius + 3).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row k: bit k of all values, 64 to a word, with one empty word at the end."""
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    padded = np.zeros((BITS, (len(values) // 64 + 2) * 64), np.uint8)
    padded[:, : len(values)] = bits.T
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")


def shifted(planes: np.ndarray, by: int) -> np.ndarray:
    """The planes moved down by so many values."""
    words, bits = divmod(by, 64)
    moved = np.zeros_like(planes)
    kept = planes.shape[-1] - words
    if kept > 0:
        moved[..., :kept] = planes[..., words:] >> np.uint64(bits)
        if bits:
            moved[..., : kept - 1] |= planes[..., words + 1 :] << np.uint64(64 - bits)
    return moved


def close_pairs(planes: np.ndarray, lag: int, wanted: np.ndarray, radius: int) -> np.ndarray:
    """Positions i among ``wanted`` whose value differs from that at i + ``lag`` in at most ``radius`` bits.

    The counters start so high that they overflow just above the radius.
    """
    digits = max(1, radius.bit_length())
    spare = (1 << digits) - 1 - radius
    full = np.uint64(2**64 - 1)
    counters = [np.full(planes.shape[1], full if spare >> d & 1 else np.uint64(0)) for d in range(digits)]
    near = wanted.copy()
    for k in range(BITS):
        carry = planes[k] ^ shifted(planes[k], lag)
        for d in range(digits):
            counters[d], carry = counters[d] ^ carry, counters[d] & carry
        near &= ~carry
        if k % 8 == 7 and not near.any():
            return np.empty(0, np.int64)
    return np.flatnonzero(np.unpackbits(near.view(np.uint8), bitorder="little"))


def linked(values: np.ndarray, buckets: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A forest that joins all values of a bucket that chains of close pairs connect.

    ``buckets`` is sorted.  Buckets of about one size are compared together,
    each value with the next, the next but one, and so on.
    """
    root = np.arange(len(values))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    _, first, sizes = np.unique(buckets, return_index=True, return_counts=True)
    for scale in range(1, int(sizes.max(initial=1)).bit_length() + 1):
        own = (sizes >> scale) == 1
        if not own.any():
            continue
        rows = np.concatenate([np.arange(a, a + n) for a, n in zip(first[own], sizes[own])])
        planes, bucket = bit_planes(values[rows]), buckets[rows]
        for lag in range(1, int(sizes[own].max())):
            same = np.zeros(planes.shape[1] * 64, np.uint8)
            same[: len(rows) - lag] = bucket[lag:] == bucket[:-lag]
            at = close_pairs(planes, lag, np.packbits(same, bitorder="little").view("<u8"), radius)
            a, b = rows[at], rows[at + lag]
            apart = root[a] != root[b]
            for i, j in zip(a[apart].tolist(), b[apart].tolist()):
                i, j = find(i), find(j)
                root[max(i, j)] = min(i, j)
            while apart.any() and (root[rows] != root[root[rows]]).any():
                root[rows] = root[root[rows]]
    joined = np.flatnonzero(root != np.arange(len(root)))
    return joined, root[joined]


def close_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Edges between distinct fingerprints that connect all those within ``radius`` bits of each other.

    A bucket of over ``TILE`` fingerprints is dealt into shares, and every two
    shares are compared in a task of their own.
    """
    masks = F.array(*[F.lit(m - (1 << BITS) if m >> (BITS - 1) else m) for m in block_masks(radius)])
    keyed = written(
        distinct.select("fingerprint", F.posexplode(masks).alias("table", "mask")).select(
            "fingerprint", F.xxhash64("table", F.col("mask").bitwiseAND(F.col("fingerprint"))).alias("bucket")
        ),
        "fingerprint-buckets",
    )
    large = keyed.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > TILE)
    shares = F.coalesce(F.ceil(F.col("n") / TILE), F.lit(1)).cast("int")
    share = F.pmod(F.xxhash64("fingerprint"), F.col("shares")).cast("int")
    tiles = (
        keyed.join(large, "bucket", "left")
        .withColumn("shares", shares)
        .withColumn("share", share)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        .select("fingerprint", F.xxhash64("bucket", F.least("share", "other"), F.greatest("share", "other")).alias("tile"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edges(tile: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
            a, b = linked(value.view(np.uint64), tile, radius)
            return pa.RecordBatch.from_arrays([pa.array(value[a]), pa.array(value[b])], ["a", "b"])

        tile = value = np.empty(0, np.int64)
        for batch in batches:
            tile = np.concatenate([tile, batch.column(0).to_numpy()])
            value = np.concatenate([value, batch.column(1).to_numpy()])
            if len(tile) >= CHUNK and tile[0] != tile[-1]:
                whole = np.searchsorted(tile, tile[-1])
                yield edges(tile[:whole], value[:whole])
                tile, value = tile[whole:], value[whole:]
        if len(tile):
            yield edges(tile, value)

    sorted_tiles = tiles.select("tile", "fingerprint").repartition("tile").sortWithinPartitions("tile", "fingerprint")
    return sorted_tiles.mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id that links of at most ``radius`` bits reach.

    One row per row of ``docs``.  Texts without words have fingerprint 0 and are
    linked like any other.  A null id counts as no id: such a row gets its
    component, which is null if none of its rows has an id.
    """
    each = written(fingerprints(docs, shingle, text_col), "fingerprints")
    distinct = written(each.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    roots = connected_components(close_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    classes = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = classes.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return each.join(classes.join(least, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )
