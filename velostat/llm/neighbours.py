"""Approximate nearest neighbours by cross-polytope hashing.

A vector is turned by a pseudo-rotation, three rounds of random signs and a
Hadamard transform, and falls into the bucket of the signed axis it lies
closest to.  Several tables use different signs.  A query looks into the buckets
of its closest axes in every table, and all vectors found there are ranked by
their exact inner product.  A query that finds too few there is compared with
all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostat.llm.texts import written

ROUNDS = 3
TILE = 20_000  # vectors or queries of a bucket that are compared in one go
BLOCK = 8_000  # vectors that are compared in one go without buckets


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of each row, scaled to keep lengths."""
    n, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(n, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, size)
        half *= 2
    return rows / np.sqrt(size)


def signed_axes(vectors: np.ndarray, table: int) -> np.ndarray:
    """How far each turned vector reaches along every axis, then along every reversed axis."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    turned = np.zeros((len(vectors), size))
    turned[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (ROUNDS, size))
    for flips in signs:
        turned = hadamard(turned * flips)
    return np.concatenate([turned, -turned], 1)


def usable(vector: Column, size: Column | int) -> Column:
    """Whether the vector has the table's length, finite components only, and one that isn't zero."""
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vector.isNotNull() & (F.size(vector) == size) & ~bad & F.exists(vector, lambda v: v != 0)


def hashed(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    """A row for each bucket that a vector lies in, and for each that a query looks into."""

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            values = batch.column(2).flatten().to_numpy().reshape(len(ids), -1)
            for table in range(tables):
                reach = signed_axes(values, table)
                axes = np.argsort(-reach, 1, kind="stable")
                found = [(np.arange(len(ids)), axes[:, 0], False)]
                found += [(np.flatnonzero(asks), axes[asks, p], True) for p in range(min(probes, reach.shape[1]))]
                for rows, axis, ask in found:
                    columns = [table * reach.shape[1] + axis, np.full(len(rows), ask), ids[rows]]
                    yield pa.RecordBatch.from_arrays(
                        [*map(pa.array, columns), batch.column(2).take(pa.array(rows))], ["bucket", "ask", "id", "vector"]
                    )

    return vectors.mapInArrow(buckets, "bucket bigint, ask boolean, id bigint, vector array<double>")


def tiled(entries: DataFrame) -> DataFrame:
    """Adds ``tile``: buckets with many vectors or queries are dealt into shares that meet in pairs."""
    counts = entries.groupBy("bucket").agg(F.count_if(~F.col("ask")).alias("vectors"), F.count_if("ask").alias("asks"))
    shares = counts.select(
        "bucket",
        F.greatest(F.ceil(F.col("vectors") / TILE), F.lit(1)).cast("int").alias("vector_shares"),
        F.greatest(F.ceil(F.col("asks") / TILE), F.lit(1)).cast("int").alias("ask_shares"),
    )
    return dealt(entries.join(shares, "bucket"))


def dealt(entries: DataFrame) -> DataFrame:
    """Deals each bucket into its ``vector_shares`` and ``ask_shares``, with a tile for every pair of them."""
    own = F.when(F.col("ask"), F.col("ask_shares")).otherwise(F.col("vector_shares"))
    others = F.when(F.col("ask"), F.col("vector_shares")).otherwise(F.col("ask_shares"))
    return (
        entries.withColumn("share", F.pmod(F.xxhash64("id"), own).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), others - 1)))
        .withColumn("ask_share", F.when(F.col("ask"), F.col("share")).otherwise(F.col("other")))
        .withColumn("vector_share", F.when(F.col("ask"), F.col("other")).otherwise(F.col("share")))
        .select("bucket", "ask_share", "vector_share", "ask", "id", "vector")
    )


def nearest_in_tile(tile: pa.Table, k: int) -> pa.Table:
    """The ``k`` ids of a tile with the largest inner product for each of its queries, ties to smaller ids.

    Products are added up component by component, so equal vectors score equal.
    An id with several vectors counts once, by the best of them.
    """
    ask = tile["ask"].to_numpy(zero_copy_only=False)
    ids = tile["id"].to_numpy()
    found = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
    if ask.any() and not ask.all():
        values = tile["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        order = np.argsort(ids[~ask], kind="stable")
        own, vectors = ids[~ask][order], np.ascontiguousarray(values[~ask][order].T)
        step = max(1, 4_000_000 // len(own))
        own, first = np.unique(own, return_index=True)
        queries, asked = ids[ask], values[ask]
        for at in range(0, len(queries), step):
            part, rows = queries[at : at + step], asked[at : at + step]
            score = np.zeros((len(part), vectors.shape[1]))
            for d, component in enumerate(vectors):
                score += rows[:, d, None] * component
            if len(own) < vectors.shape[1]:
                score = np.maximum.reduceat(score, first, 1)
            score[part[:, None] == own] = -np.inf
            best = np.argsort(-score, 1, kind="stable")[:, :k]
            reached = np.take_along_axis(score, best, 1)
            real = reached > -np.inf
            parts = [np.broadcast_to(part[:, None], best.shape)[real], own[best][real], reached[real]]
            found = [np.concatenate(pair) for pair in zip(found, parts)]
    return pa.table(found, ["query_id", "vec_id", "score"])


def compared(tiles: DataFrame, k: int) -> DataFrame:
    """The nearest of each tile: ``query_id``, ``vec_id`` and ``score``."""
    return tiles.groupBy("bucket", "ask_share", "vector_share").applyInArrow(
        lambda tile: nearest_in_tile(tile, k), "query_id bigint, vec_id bigint, score double"
    )


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of all that was found for a query, each id once."""
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = once.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")


def against_all(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """Tiles in which each of the queries meets every vector."""
    both = vectors.withColumn("ask", F.lit(False)).unionByName(queries.withColumn("ask", F.lit(True)))
    shares = {
        "bucket": F.lit(0).cast("bigint"),
        "vector_shares": F.lit(-(-vectors.count() // BLOCK)),
        "ask_shares": F.lit(max(1, -(-queries.count() // TILE))),
    }
    return dealt(both.withColumns(shares))


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    tables: int = 4,
    probes: int = 32,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Per query its ``k`` nearest found: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product.

    A query has fewer only if the table holds fewer other ids.  Ties go to the
    smaller id.  A query doesn't find rows with its own id, and rows that repeat
    an id are one candidate.  Rows without an id, and vectors that are null,
    zero, of another length than most, or hold null or non-finite components
    take no part.
    """
    length = vectors.agg(F.mode(F.size(F.col(vector_col))).alias("n")).first()["n"]
    given = vectors.select(
        F.col(id_col).cast("bigint").alias("id"), is_query.alias("ask"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    sound = given.where(F.col("id").isNotNull() & usable(F.col("vector"), F.lit(length)))
    once = sound.groupBy("id", "vector").agg(F.coalesce(F.bool_or("ask"), F.lit(False)).alias("ask"))
    distinct = written(once.select("id", "ask", "vector"), "distinct-vectors")
    entries = written(hashed(distinct, tables, probes), "vector-buckets")
    near = written(ranked(compared(tiled(entries), k), k), "near-vectors")
    wanted = min(k, distinct.select("id").distinct().count() - 1)
    served = near.where(F.col("rank") == wanted).select(F.col("query_id").alias("id"))
    short = written(distinct.where("ask").join(served, "id", "left_anti").select(*distinct.columns), "short-queries")
    if wanted < 1 or short.isEmpty():
        return near
    return ranked(near.drop("rank").unionByName(compared(against_all(distinct, short), k)), k)
