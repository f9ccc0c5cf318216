"""Packs pieces of documents into as few fixed-length training sequences as best-fit finds.

The plan is made over the number of pieces of each length, not over the pieces:
a table as long as a sequence, whatever the corpus.  Each piece then takes the
slot planned for its rank among the pieces of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostat.llm.texts import written

GROUP_PIECES = 50_000  # pieces of one length that are ranked in one go


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Best fit over lengths from long to short.

    Each row (length, first rank, first sequence, offset) gives the pieces of
    that length from that rank on to one sequence after another, up to the next
    row of the length.
    """
    slots: list[tuple[int, int, int, int]] = []
    runs: dict[int, list[tuple[int, int]]] = {}  # free ids: runs of sequences (first, how many)
    rooms: list[int] = []  # the keys of runs, sorted
    opened = 0

    def add(room: int, first: int, many: int) -> None:
        if room and room not in runs:
            insort(rooms, room)
            runs[room] = []
        if room:
            runs[room].append((first, many))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                more = -(-left // (capacity // length))
                add(capacity, opened, more)
                opened += more
                continue
            room = rooms[at]
            first, many = runs[room].pop()
            if not runs[room]:
                del runs[room], rooms[at]
            taken = min(many, left)
            slots.append((length, rank, first, capacity - room))
            if taken < many:
                add(room, first + taken, many - taken)
            add(room - length, first, taken)
            rank, left = rank + taken, left - taken
    return slots


def ranked(pieces: DataFrame, key: list[str | Column]) -> DataFrame:
    """Adds ``rank``, from 0 within each length.  Pieces of a frequent length are ranked in many groups."""
    groups = max(1, pieces.count() // GROUP_PIECES)
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64(*key), F.lit(groups)))
    sizes = grouped.groupBy("length", "group").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_rank"))
    inside = Window.partitionBy("length", "group").orderBy(*key)
    return (
        grouped.withColumn("inside", F.row_number().over(inside) - 1)
        .join(starts, ["length", "group"])
        .withColumn("rank", F.col("first_rank") + F.col("inside"))
        .drop("group", "inside", "first_rank")
    )


def pack(pieces: DataFrame, capacity: int, key: list[str | Column]) -> DataFrame:
    """All rows and columns of ``pieces`` with ``sequence_id`` and ``offset``.

    ``length`` must lie between 1 and ``capacity``; ``key`` names the columns
    that tell the pieces apart.  Equal rows take different slots.  The slots of
    a sequence follow each other without gaps from offset 0.
    """
    stored = written(pieces, "pieces")
    counts = {r["length"]: r["n"] for r in stored.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"piece lengths {min(counts)} to {max(counts)} don't fit into sequences of {capacity}")
    plan = np.array(sorted(plan_slots(counts, capacity)), dtype=np.int64).reshape(-1, 4)
    starts = plan[:, 0] << 44 | plan[:, 1]

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            length, rank = (frame[c].to_numpy(np.int64) for c in ("length", "rank"))
            slot = np.searchsorted(starts, length << 44 | rank, side="right") - 1
            sequence = plan[slot, 2] + rank - plan[slot, 1]
            yield frame.drop(columns="rank").assign(sequence_id=sequence, offset=plan[slot, 3])

    with_rank = ranked(stored, key).select(*stored.columns, "rank")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema)
    return with_rank.mapInPandas(place, f"{fields}, sequence_id bigint, offset bigint")
