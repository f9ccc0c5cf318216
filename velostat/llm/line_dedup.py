"""Removes lines that many documents share, such as menus, footers and licence lines.

Each line is reduced to a 128-bit hash.  The hashes are range-partitioned and
sorted by document and position, so the first occurrence of a line in each
document streams by without another shuffle, and a line found in a third of all
documents spreads over several tasks.  The decision comes back as a run-length
coded bitmap of the kept lines; texts are not moved until it is applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostat.llm.texts import lines, lower_ascii, packed, stripped, unpacked, written

KEY = ["hash_a", "hash_b"]
DOC = ["doc_id", "version"]


def line_key(line: Column) -> Column:
    """What makes two lines the same: the line without white space at its ends, A-Z in lower case."""
    return lower_ascii(stripped(line))


def version_of(text: Column) -> Column:
    """A hash of the text, which tells rows with one id and different texts apart."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def line_hashes(docs: DataFrame, text_col: str = "text", min_length: int = 1) -> DataFrame:
    """One row per line whose key has at least ``min_length`` code points: document, position, hash."""
    text = F.col(text_col)
    keys = F.transform(lines(text), line_key)
    every = docs.select("doc_id", version_of(text).alias("version"), F.posexplode(keys).alias("position", "key"))
    return every.where(F.length("key") >= min_length).select(
        *DOC, "position", F.xxhash64("key").alias("hash_a"), F.xxhash64(F.lit(1), "key").alias("hash_b")
    )


def shared_lines(hashes: DataFrame, min_documents: int) -> DataFrame:
    """Hashes of the lines that at least ``min_documents`` documents hold, with that number."""
    in_order = hashes.repartitionByRange(*KEY, *DOC).sortWithinPartitions(*KEY, *DOC, "position")
    order = Window.partitionBy(*KEY, *DOC).orderBy("position")
    first = in_order.withColumn("occurrence", F.row_number().over(order)).where("occurrence = 1")
    return first.groupBy(*KEY).agg(F.count("*").alias("documents")).where(F.col("documents") >= min_documents)


def kept_runs(dropped: Column, n_lines: Column) -> Column:
    """Run-length coded bitmap of the kept lines: (first, length) between the sorted ``dropped`` positions."""
    ends = F.concat(dropped, F.array(n_lines))
    return F.filter(
        F.transform(
            ends,
            lambda end, i: F.struct(
                F.when(i == 0, 0).otherwise(F.get(ends, i - 1) + 1).alias("first"),
                F.when(i == 0, end).otherwise(end - F.get(ends, i - 1) - 1).alias("length"),
            ),
        ),
        lambda run: run["length"] > 0,
    )


def dropped_lines(docs: DataFrame, min_documents: int = 10, min_length: int = 1, text_col: str = "text") -> DataFrame:
    """Per document that loses lines: ``doc_id``, ``version`` and the sorted positions of the lost lines.

    Rows that repeat a document are one document.  Rows with one id and
    different texts are different documents.  A null id is an id like any other.
    """
    hashes = written(line_hashes(docs, text_col, min_length), "line-hashes")
    shared = written(shared_lines(hashes, min_documents), "shared-lines")
    return (
        hashes.join(shared, KEY, "left_semi")
        .groupBy(*DOC)
        .agg(F.sort_array(F.collect_set("position")).alias("dropped"))
    )


def drop_shared_lines(docs: DataFrame, min_documents: int = 10, min_length: int = 1, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with the shared lines cut from the text.

    Adds ``n_lines`` (before), ``n_dropped`` and ``kept_lines``, the run-length
    coded bitmap.  Every occurrence of a shared line goes, in every document.
    The other lines stay as they are, joined by line feeds.  A document may end
    up empty; a null text becomes an empty one.
    """
    lost = dropped_lines(docs, min_documents, min_length, text_col)
    lost = lost.select(F.col("doc_id").alias("lost_id"), F.col("version").alias("lost_version"), "dropped")
    text = F.col(text_col)
    rows = packed(docs, id=F.col("doc_id"), version=version_of(text), text=F.coalesce(text, F.lit("")))
    match = F.col("id").eqNullSafe(F.col("lost_id")) & (F.col("version") == F.col("lost_version"))
    found = (
        rows.join(lost.hint("shuffle_hash"), match, "left")
        .withColumn("all_lines", lines(F.col("text")))
        .withColumn("none", F.array().cast("array<int>"))
        .withColumn("runs", kept_runs(F.coalesce("dropped", "none"), F.size("all_lines")))
    )
    left = F.array_join(F.flatten(F.transform("runs", lambda r: F.slice("all_lines", r["first"] + 1, r["length"]))), "\n")
    results = {
        text_col: F.when(F.col("dropped").isNull(), F.col("text")).otherwise(left),
        "n_lines": F.size("all_lines").cast("long"),
        "n_dropped": F.size(F.coalesce("dropped", "none")).cast("long"),
        "kept_lines": F.col("runs"),
    }
    return unpacked(found, docs.columns, results)
