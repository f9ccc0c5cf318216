"""Finds passages that several documents share, with a sparse suffix array.

Of all suffixes of all texts only those are kept that start at a minimiser: the
word whose following words hash lowest within a stretch.  Equal passages choose
equal starts.  The kept suffixes are sorted by their first words over the whole
cluster, so those that begin alike are neighbours.  Between neighbours the match
is extended to the left and right: each suffix carries hashes of the passages of
full length around its start, and those found in two documents are repeats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostat.llm.long_texts import overlapping_parts
from velostat.llm.texts import written

STRETCH = 20  # words of which one starts a suffix
MINIMISER = 5  # words that are hashed to choose it
BATCH_BYTES = 1 << 21
LONG_WORD = re.compile(rb"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]{%d,}" % BATCH_BYTES)
CHUNK = 200_000  # suffixes in memory at a time, unless equal ones need more
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F  # odd, so they have inverses modulo 2**64


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads each number's information over all of its bits."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def stretch_hashes(values: np.ndarray, first: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """A hash of each stretch first..end of ``values``, from differences of running sums."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(base, len(values)), dtype=np.uint64)])
    back = powers(pow(base, -1, 1 << 64), len(values) + 1)
    return mixed((sums[end] - sums[first]) * back[first])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and how many words each text has."""
    joined = b" " + b" ".join(texts) + b" "
    data = np.frombuffer(joined, np.uint8)
    white = (data == 32) | ((data >= 9) & (data <= 13))
    turns = np.flatnonzero(white[1:] != white[:-1]) + 1
    first, end = turns[::2], turns[1::2]
    borders = np.cumsum([1, *[len(t) + 1 for t in texts]])
    hashes = stretch_hashes(data.astype(np.uint64) + np.uint64(1), first, end, BYTE_BASE)
    return hashes, np.diff(np.searchsorted(first, borders))


def lowest_of_next(values: np.ndarray, n: int) -> np.ndarray:
    """For each position the first position of the lowest value among the next ``n``."""
    best, span = np.arange(len(values)), 1
    while span < n:
        step = min(span, n - span)
        later = best[step:]
        now = best[: len(later)]
        best = np.where(values[later] < values[now], later, now)
        span += step
    return best


def sparse_suffixes(doc_ids: list[int], firsts: list[int], texts: list[bytes], min_words: int) -> pa.RecordBatch | None:
    """The kept suffixes of some texts, each with the hashes of the passages that chose its start.

    The words of each text are numbered from its ``firsts``.
    """
    words, counts = word_hashes(texts)
    if len(words) < min_words:
        return None
    ends = np.cumsum(counts)
    owner = np.repeat(np.arange(len(texts)), counts)
    passages = np.arange(len(words) - min_words + 1)
    grams = np.arange(len(words) - MINIMISER + 1)
    lowest = lowest_of_next(stretch_hashes(words, grams, grams + MINIMISER, WORD_BASE), STRETCH)
    passages = passages[passages + min_words <= ends[owner[passages]]]
    if not len(passages):
        return None
    starts = lowest[passages]
    cuts = np.flatnonzero(np.concatenate([[True], starts[1:] != starts[:-1]]))
    starts, chosen = starts[cuts], passages[cuts]
    prefix = stretch_hashes(words, starts, starts + min_words - STRETCH + 1, WORD_BASE)
    around = stretch_hashes(words, passages, passages + min_words, WORD_BASE).astype("<u8")
    borders = (8 * np.append(cuts, len(passages))).astype(np.int32)
    text = owner[chosen]
    columns = [
        pa.array(prefix.view(np.int64)),
        pa.array(np.array(doc_ids, np.int64)[text]),
        pa.array(chosen - (ends - counts)[text] + np.array(firsts, np.int64)[text]),
        pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(borders), pa.py_buffer(around)]),
    ]
    return pa.RecordBatch.from_arrays(columns, ["prefix", "doc_id", "first_word", "passages"])


def short_words(text: bytes) -> bytes:
    """The text with a checksum in place of each word that would fill a batch by itself."""
    if len(text) < BATCH_BYTES:
        return text
    return LONG_WORD.sub(lambda word: blake2b(word[0]).hexdigest().encode(), text)


def kept_suffixes(docs: DataFrame, min_words: int, text_col: str) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, firsts, texts, size = [], [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for first, part in overlapping_parts(short_words(text.as_py().encode()), min_words - 1):
                    ids.append(doc_id)
                    firsts.append(first)
                    texts.append(part)
                    size += len(part)
                    if size > BATCH_BYTES:
                        yield sparse_suffixes(ids, firsts, texts, min_words)
                        ids, firsts, texts, size = [], [], [], 0
            yield sparse_suffixes(ids, firsts, texts, min_words)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return filter(None, scan(batches))

    given = docs.selectExpr("cast(doc_id as bigint) doc_id", f"`{text_col}` text").where("doc_id is not null and text is not null")
    return given.mapInArrow(found, "prefix bigint, doc_id bigint, first_word bigint, passages binary")


def repeats(prefix, doc_id, first_word, passages: pa.Array, open_prefixes: list[int], min_words: int) -> pa.RecordBatch:
    """Words of the suffixes' passages that a second document holds.

    ``prefix`` is sorted.  Suffixes with an open prefix may have neighbours in
    another task: their passages not yet found twice are returned one by one,
    and one of each that was, for a last comparison.
    """
    offsets = np.frombuffer(passages.buffers()[1], np.int32)[passages.offset : passages.offset + len(passages) + 1] // 8
    hashes = np.frombuffer(passages.buffers()[2] or b"", "<u8")[offsets[0] : offsets[-1]]
    sizes = np.diff(offsets)
    run = np.cumsum(np.concatenate([[0], prefix[1:] != prefix[:-1]]))
    is_open = np.isin(prefix, open_prefixes)
    alone = (np.bincount(run)[run] == 1) & ~is_open
    row = np.repeat(np.arange(len(prefix)), sizes)
    at = np.arange(len(row)) - np.repeat(offsets[:-1] - offsets[0], sizes)
    kept = ~alone[row]
    row, at, passage = row[kept], at[kept], hashes[kept]
    order = np.lexsort([doc_id[row], passage])
    row, at, passage = row[order], at[order], passage[order]
    new = np.concatenate([[True], passage[1:] != passage[:-1]])[: len(row)]
    group = np.cumsum(new) - 1
    last = np.concatenate([np.flatnonzero(new)[1:], [len(row)]])[: len(np.flatnonzero(new))] - 1
    twice = (doc_id[row[new]] != doc_id[row[last]])[group]
    first = first_word[row] + at

    spans = np.lexsort([first[twice], row[twice]])
    owner, start = row[twice][spans], first[twice][spans]
    head = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]])[: len(owner)])
    tail = np.append(head[1:], len(owner))[: len(head)] - 1
    rest = is_open[row] & (~twice | new)
    columns = {
        "doc_id": np.concatenate([doc_id[owner[head]], doc_id[row[rest]]]),
        "first_word": np.concatenate([start[head], first[rest]]),
        "end_word": np.concatenate([start[tail], first[rest]]) + min_words,
        "prefix": np.concatenate([np.zeros(len(head), np.int64), prefix[row[rest]]]),
        "passage": np.concatenate([np.zeros(len(head), np.int64), passage[rest].view(np.int64)]),
        "repeated": np.concatenate([np.ones(len(head), bool), twice[rest]]),
        "open": np.concatenate([np.zeros(len(head), bool), np.ones(int(rest.sum()), bool)]),
    }
    return pa.RecordBatch.from_pydict(columns)


def compared_neighbours(suffixes: DataFrame, min_words: int) -> DataFrame:
    """Sorts the suffixes over the cluster and compares those that begin alike.

    A prefix of many documents spreads over several tasks; what its ends leave
    open is decided from one row per task and passage.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: pa.Table | None = None
        first = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            waiting = pa.concat_tables([waiting, table]) if waiting else table
            prefix = waiting["prefix"].to_numpy()
            first = prefix[0] if first is None else first
            whole = int(np.searchsorted(prefix, prefix[-1]))
            if whole >= CHUNK:
                yield judged(waiting.slice(0, whole), [first])
                waiting = waiting.slice(whole)
        if waiting:
            yield judged(waiting, [first, waiting["prefix"][-1].as_py()])

    def judged(table: pa.Table, open_prefixes: list[int]) -> pa.RecordBatch:
        numbers = [table[c].to_numpy() for c in ("prefix", "doc_id", "first_word")]
        return repeats(*numbers, table["passages"].combine_chunks(), open_prefixes, min_words)

    in_order = suffixes.repartitionByRange("prefix", "doc_id").sortWithinPartitions("prefix", "doc_id", "first_word")
    schema = "doc_id bigint, first_word bigint, end_word bigint, prefix bigint, passage bigint, repeated boolean, open boolean"
    found = written(in_order.mapInArrow(compare, schema), "repeated-passages")
    same = Window.partitionBy("prefix", "passage")
    left_open = found.where("open").withColumn("elsewhere", F.min("doc_id").over(same) != F.max("doc_id").over(same))
    return (
        found.where("not open")
        .unionByName(left_open.where("elsewhere and not repeated").drop("elsewhere"))
        .select("doc_id", "first_word", "end_word")
    )


def repeated_passages(docs: DataFrame, min_words: int = 50, text_col: str = "text") -> DataFrame:
    """Passages of at least ``min_words`` words that another document holds too: ``doc_id``, ``first_word``, ``n_words``.

    Words are runs without white space, counted from 0; overlapping repeats of a
    document are one passage.  All occurrences are returned.  Repeats within one
    document, and texts that are null, have no id or are shorter, don't count.
    ``min_words`` is 25 at least.
    """
    if min_words < STRETCH + MINIMISER:
        raise ValueError(f"passages need {STRETCH + MINIMISER} words at least")
    spans = compared_neighbours(kept_suffixes(docs, min_words, text_col), min_words)
    before = Window.partitionBy("doc_id").orderBy("first_word", "end_word").rowsBetween(Window.unboundedPreceding, -1)
    order = Window.partitionBy("doc_id").orderBy("first_word", "end_word")
    starts = F.coalesce(F.col("first_word") > F.max("end_word").over(before), F.lit(True)).cast("int")
    merged = spans.withColumn("starts", starts).withColumn("passage", F.sum("starts").over(order))
    return merged.groupBy("doc_id", "passage").agg(
        F.min("first_word").alias("first_word"), (F.max("end_word") - F.min("first_word")).alias("n_words")
    ).drop("passage")
