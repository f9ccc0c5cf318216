"""Finds phrases whose words occur together far more often than apart.

Every word of a text starts a suffix, cut after a few words.  The suffixes are
dealt into groups by the words they begin with, so that each group fits in
memory: a word that is frequent by itself is told apart by its next word, and
then by the one after it.  Each group is a subtree of the tree of all suffixes.
It is built on its own, and the totals of its leaves give the counts of all
phrases in it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostat.llm.texts import written

BREAKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", b"\n" * 10)
PART = 200_000  # words of a text that are looked at in one go
KEPT = 1_000_000  # counts that a task gathers before it passes them on
GROUP_WORDS = 1_000_000  # words of the texts whose suffixes make up a group
MOST_FREQUENT_WORDS = 500_000  # words known to every task; groups grow instead if this isn't enough


def in_parts(piece: bytes) -> Iterator[list[bytes]]:
    """The words of a stretch of text, some at a time."""
    while piece:
        words = piece.split(None, PART)
        piece = words.pop() if len(words) > PART else b""
        yield words


def counted_words(docs: DataFrame) -> DataFrame:
    """How often each language has each word: ``lang``, ``phrase`` and ``times``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for words in in_parts(text.as_py().lower().translate(BREAKS)):
                    counts[lang].update(words)
                    if sum(map(len, counts.values())) > KEPT:
                        yield from rows(counts)
                        counts.clear()
        yield from rows(counts)

    def rows(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, own in counts.items():
            columns = [pa.array([lang] * len(own)), pa.array(list(own), pa.binary()).cast(pa.string()), pa.array(own.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "times"])

    partial = docs.mapInArrow(count, "lang string, phrase string, times bigint")
    return partial.groupBy("lang", "phrase").agg(F.sum("times").alias("times"))


def grouped_suffixes(docs: DataFrame, frequent: dict[str, set[bytes]], groups: int, depth: int) -> DataFrame:
    """The suffixes of two to ``depth`` words by ``group`` and ``lang``, each task's counted together.

    ``suffixes`` holds them line by line, ``times`` their counts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = counts[lang]
                for piece in text.as_py().lower().translate(BREAKS).split(b"\n"):
                    words: list[bytes] = []
                    for part in in_parts(piece):
                        words = words[1 - depth :] + part
                        own.update(map(b" ".join, zip(*(words[i:] for i in range(depth)))))
                        if len(own) > KEPT:
                            yield rows(lang, own)
                            own.clear()
                    for n in range(2, min(depth, len(words) + 1)):
                        own[b" ".join(words[-n:])] += 1
                if sum(map(len, counts.values())) > KEPT:
                    yield from (rows(*each) for each in counts.items())
                    counts.clear()
        yield from (rows(*each) for each in counts.items())

    def rows(lang: str, counts: Counter) -> pa.RecordBatch:
        common = frequent.get(lang, set())
        seed = crc32(lang.encode())
        group_of_word: dict[bytes, int] = {}
        dealt: dict[int, list[bytes]] = defaultdict(list)
        for suffix in counts:
            first = suffix[: suffix.index(b" ")]
            group = group_of_word.get(first)
            if group is None:
                start = first
                if first in common:
                    words = suffix.split(b" ")
                    n = next((i for i, word in enumerate(words, 1) if word not in common), len(words))
                    start = b" ".join(words[:n])
                group = crc32(start, seed) % groups
                if first not in common:
                    group_of_word[first] = group
            dealt[group].append(suffix)
        columns = [
            pa.array(list(dealt), pa.int64()),
            pa.array([lang] * len(dealt), pa.string()),
            pa.array([b"\n".join(own) for own in dealt.values()], pa.binary()),
            pa.array([np.array([counts[s] for s in own], "<i8").tobytes() for own in dealt.values()], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["group", "lang", "suffixes", "times"])

    return docs.mapInArrow(count, "group bigint, lang string, suffixes binary, times binary")


def subtree_counts(suffixes: pa.Array, times: np.ndarray, frequent: pa.Array, depth: int, min_count: int) -> Iterator[pa.Table]:
    """``phrase`` and ``times`` of the subtree's nodes, level by level, from the totals of its leaves.

    Phrases that occur less than ``min_count`` times are left out, unless other
    groups may hold more of them: those of frequent words alone.
    """
    leaves = pa.table({"phrase": suffixes, "times": times}).group_by("phrase").aggregate([("times", "sum")])
    words = pc.split_pattern(leaves["phrase"].combine_chunks(), " ")
    length = pc.list_value_length(words)
    for n in range(2, depth + 1):
        long_enough = pc.greater_equal(length, n)
        start = pc.list_slice(words.filter(long_enough), 0, n)
        shared = pa.scalar(n < depth)
        for i in range(n):
            shared = pc.and_(shared, pc.is_in(pc.list_element(start, i), frequent))
        level = pa.table({"phrase": pc.binary_join(start, " "), "times": leaves["times_sum"].filter(long_enough), "shared": shared})
        nodes = level.group_by("phrase").aggregate([("times", "sum"), ("shared", "any")])
        kept = nodes.filter(pc.or_(nodes["shared_any"], pc.greater_equal(nodes["times_sum"], min_count)))
        yield pa.table({"phrase": kept["phrase"], "times": kept["times_sum"]})


def counted_phrases(docs: DataFrame, words: DataFrame, depth: int, min_count: int) -> DataFrame:
    """The phrases of two to ``depth`` words that occur ``min_count`` times or more, with their counts."""
    total = words.agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]
    group_words = max(GROUP_WORDS, total // MOST_FREQUENT_WORDS)
    frequent: dict[str, set[bytes]] = defaultdict(set)
    for lang, word in words.where(F.col("times") > group_words).select("lang", F.col("phrase").cast("binary")).toLocalIterator():
        frequent[lang].add(bytes(word))

    def grow(group: pa.Table) -> pa.Table:
        found = []
        for lang in group["lang"].unique():
            own = group.filter(pc.equal(group["lang"], lang))
            lines = b"\n".join(own["suffixes"].to_pylist()).split(b"\n")
            times = np.frombuffer(b"".join(own["times"].to_pylist()), "<i8")
            common = pa.array(frequent.get(lang.as_py(), ()), pa.binary()).cast(pa.string())
            for nodes in subtree_counts(pa.array(lines, pa.binary()).cast(pa.string()), times, common, depth, min_count):
                found.append(nodes.add_column(0, "lang", pa.array([lang.as_py()] * nodes.num_rows, pa.string())))
        return pa.concat_tables(found)

    suffixes = grouped_suffixes(docs, frequent, 1 + total // group_words, depth)
    nodes = suffixes.groupBy("group").applyInArrow(grow, "lang string, phrase string, times bigint")
    return nodes.groupBy("lang", "phrase").agg(F.sum("times").alias("times")).where(F.col("times") >= min_count)


def collocations(
    docs: DataFrame,
    n: int = 2000,
    max_words: int = 3,
    min_count: int = 10,
    covered_percent: int = 50,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``n`` phrases of each language that hold together best: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts where it falls apart
    most easily, and ``n`` all words of the language.  The score is a million
    times a * a / (l * r), rounded down.  Phrases of two to ``max_words`` words
    count from ``min_count`` occurrences; punctuation and line ends separate
    them, and A-Z are lower-cased.  A phrase is left out if a longer one takes up
    ``covered_percent`` or more of its occurrences.  Ties go to the more frequent
    phrase, then to the first by bytes.  A null language is ``und``; null and
    empty texts have no words.
    """
    given = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text")).where("text is not null")
    words = written(counted_words(given), "word-counts")
    phrases = written(counted_phrases(given, words, max_words, min_count), "phrase-counts")
    counts = words.where(F.col("times") >= min_count).unionByName(phrases)

    parts = F.split("phrase", " ")
    n_words = F.size(parts)
    cuts = phrases.select("lang", "phrase", F.col("times").alias("a"), parts.alias("words"), F.explode(F.sequence(F.lit(1), n_words - 1)).alias("cut"))
    sides = cuts.select(
        "lang", "phrase", "a", "cut",
        F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("right"),
    )
    for side, name in (("left", "l"), ("right", "r")):
        sides = sides.join(counts.select("lang", F.col("phrase").alias(side), F.col("times").alias(name)), ["lang", side])
    exact = "cast(a as decimal(16, 0))"
    score = F.expr(f"(1000000 * {exact} * {exact}) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    weakest = sides.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))

    # The longest phrases around one are never more frequent than those one word longer than it.
    ends = F.array(F.slice(parts, F.lit(1), n_words - 1), F.slice(parts, F.lit(2), n_words - 1))
    longer = phrases.where(n_words > 2).select("lang", F.explode(ends).alias("inner"), "times")
    around = longer.groupBy("lang", F.array_join("inner", " ").alias("phrase")).agg(F.max("times").alias("longer"))
    free = F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True))
    kept = weakest.join(around, ["lang", "phrase"], "left").where(free).select("lang", "phrase", "a", "weakest.*")

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    totals = words.groupBy("lang").agg(F.sum("times").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
