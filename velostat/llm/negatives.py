"""Hard negatives for contrastive training: vectors of another label that score almost like a positive.

Anchors are multiplied with all vectors in tiles of whole numbers, by Strassen's
seven products of quarters.  Each tile keeps the best few for an anchor, and the
tiles' lists are merged.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostat.llm.texts import written

SCALE = 256  # steps that a component of 1 is divided into
TILE = 16_384  # anchors, and vectors, that meet in one task
SCORES = 1 << 22  # products of a tile that are in memory at a time
LEAF = 32  # matrices with a side of this length are multiplied directly
LONGEST = 2.0**56  # squared length from which a hundred times a product may not fit in 64 bits


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two matrices of 64-bit integers; odd sides are padded with zeros."""
    (n, inner), m = a.shape, b.shape[1]
    if min(n, inner, m) <= LEAF:
        return a @ b
    if n % 2 or inner % 2:
        a = np.pad(a, ((0, n % 2), (0, inner % 2)))
    if inner % 2 or m % 2:
        b = np.pad(b.T, ((0, m % 2), (0, inner % 2))).T
    top, left, half = a.shape[0] // 2, b.shape[1] // 2, a.shape[1] // 2
    a11, a12, a21, a22 = a[:top, :half], a[:top, half:], a[top:, :half], a[top:, half:]
    b11, b12, b21, b22 = b[:half, :left], b[:half, left:], b[half:, :left], b[half:, left:]
    whole = np.zeros((2 * top, 2 * left), np.int64)
    c11, c12, c21, c22 = whole[:top, :left], whole[:top, left:], whole[top:, :left], whole[top:, left:]
    for product, added, taken in (
        (lambda: strassen(a11 + a22, b11 + b22), (c11, c22), ()),
        (lambda: strassen(a21 + a22, b11), (c21,), (c22,)),
        (lambda: strassen(a11, b12 - b22), (c12, c22), ()),
        (lambda: strassen(a22, b21 - b11), (c11, c21), ()),
        (lambda: strassen(a11 + a12, b22), (c12,), (c11,)),
        (lambda: strassen(a21 - a11, b11 + b12), (c22,), ()),
        (lambda: strassen(a12 - a22, b21 + b22), (c11,), ()),
    ):
        part = product()
        for quarter in added:
            quarter += part
        for quarter in taken:
            quarter -= part
    return whole[:n, :m]


def highest(scores: np.ndarray, places: np.ndarray, n: int) -> np.ndarray:
    """Those ``n`` of the ascending ``places`` whose scores are highest, best first, ties to smaller places."""
    if len(places) > n:
        own = scores[places]
        least = np.partition(own, -n)[-n]
        above = places[own > least]
        places = np.concatenate([above, places[own == least][: n - len(above)]])
    return places[np.lexsort([places, -scores[places]])]


def whole_vectors(vectors: DataFrame, is_anchor: Column, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """``id``, ``label``, ``vector`` in whole steps and ``anchor`` of the rows that take part, one for each id."""
    length = vectors.agg(F.mode(F.size(F.col(vector_col))).alias("n")).first()["n"]
    given = vectors.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(label_col).cast("bigint").alias("label"),
        F.col(vector_col).cast("array<double>").alias("given"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    )
    odd = F.exists("given", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    sound = given.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("given") == F.lit(length)) & ~odd)
    steps = sound.withColumn("vector", F.transform("given", lambda v: F.floor(v * SCALE)))
    squared = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v.cast("double") * v)
    short = steps.where(squared < LONGEST)
    return short.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")


def met(anchors: DataFrame, vectors: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``compare`` applied to tiles in which every anchor meets all vectors of its ``bucket`` once.

    Both tables have the same columns.  Large buckets are dealt into shares, with
    a tile for each pair of a share of anchors and one of vectors.
    """
    both = vectors.withColumn("asks", F.lit(False)).unionByName(anchors.withColumn("asks", F.lit(True)))
    sizes = both.groupBy("bucket").agg(F.count_if(~F.col("asks")).alias("vectors"), F.count_if("asks").alias("anchors"))
    shares = [F.ceil(F.col(side) / TILE).cast("int").alias(f"{side}_shares") for side in ("vectors", "anchors")]
    dealt = both.join(sizes.where("vectors > 0 and anchors > 0").select("bucket", *shares), "bucket")
    own, others = (F.when(F.col("asks") == asks, F.col("anchors_shares")).otherwise(F.col("vectors_shares")) for asks in (True, False))
    share, other = F.pmod(F.xxhash64("id"), own), F.explode(F.sequence(F.lit(0), others - 1))
    placed = dealt.withColumn("share", share.cast("int")).withColumn("other", other)
    tile = [F.when(F.col("asks"), F.col(a)).otherwise(F.col(b)).alias(c) for a, b, c in (("share", "other", "anchor_share"), ("other", "share", "vector_share"))]

    def compared(rows: pa.Table) -> pa.Table:
        asks = rows["asks"].to_numpy()
        return compare(rows.filter(pa.array(asks)), rows.filter(pa.array(~asks)).sort_by("id"))

    return placed.select("*", *tile).groupBy("bucket", "anchor_share", "vector_share").applyInArrow(compared, schema)


def tile_scores(anchors: pa.Table, vectors: pa.Table):
    """The place of each anchor with its products with all vectors."""
    left, right = (t["vector"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1) for t in (anchors, vectors))
    step = max(1, SCORES // max(1, len(right)))
    for at in range(0, len(left) if len(right) else 0, step):
        yield from enumerate(strassen(left[at : at + step], right.T), at)


def best_positives(vectors: DataFrame, n: int) -> DataFrame:
    """The ``n`` vectors of an anchor's own label that score highest: ``id`` and ``positives``, pairs of id and score."""

    def compare(anchors: pa.Table, others: pa.Table) -> pa.Table:
        own, ids = anchors["id"].to_numpy(), others["id"].to_numpy()
        found = [np.empty((0, 3), np.int64)]
        for i, scores in tile_scores(anchors, others):
            best = highest(scores, np.flatnonzero(ids != own[i]), n)
            found.append(np.stack([np.full(len(best), own[i]), ids[best], scores[best]], 1))
        return pa.table(list(np.concatenate(found).T), ["id", "positive_id", "score"])

    by_label = vectors.select(F.col("label").alias("bucket"), "id", "vector", "anchor")
    tiles = met(by_label.where("anchor"), by_label, compare, "id bigint, positive_id bigint, score bigint")
    order = Window.partitionBy("id").orderBy(F.desc("score"), "positive_id")
    best = tiles.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return best.groupBy("id").agg(F.collect_list(F.struct("positive_id", "score")).alias("positives"))


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """For each anchor and each of its best positives, the highest-scoring vectors of another label within a window.

    Components are rounded down to steps of 1/256, so scores, the inner products,
    are exact whole numbers.  The window reaches from the first to the second
    ``percent`` of the positive's score.  Ties go to smaller ids.  Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows without id or label take no part, nor do vectors that are null, of
    another length than most, hold null or non-finite components, or are a
    million long or more.  Of rows with one id, the one with the smallest label,
    then vector, counts.
    """
    low, high = percent
    given = written(whole_vectors(vectors, is_anchor, id_col, label_col, vector_col), "whole-vectors")
    positives = written(best_positives(given, n_positives), "positives")

    def compare(anchors: pa.Table, others: pa.Table) -> pa.Table:
        own, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        ids, other_labels, wanted = others["id"].to_numpy(), others["label"].to_numpy(), anchors["positives"]
        found = [np.empty((0, 5), np.int64)]
        for i, scores in tile_scores(anchors, others):
            hundredfold = np.where(other_labels == labels[i], np.iinfo(np.int64).min, 100 * scores)
            for positive in wanted[i].as_py():
                score = positive["score"]
                within = np.flatnonzero((hundredfold >= low * score) & (hundredfold <= high * score))
                best = highest(scores, within, n_negatives)
                given = np.broadcast_to([own[i], positive["positive_id"], score], (len(best), 3))
                found.append(np.column_stack([given, ids[best], scores[best]]))
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        return pa.table(list(np.concatenate(found).T), names)

    everything = given.select(F.lit(0).alias("bucket"), "id", "label", "vector")
    anchors = everything.join(positives, "id")
    none = F.lit(None).cast(positives.schema["positives"].dataType).alias("positives")
    schema = "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"
    tiles = met(anchors, everything.select("*", none), compare, schema)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    best = tiles.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n_negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
