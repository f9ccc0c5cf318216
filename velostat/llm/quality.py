"""Scores documents with weak quality rules instead of dropping all that fail one.

Each rule looks at one property of a text and votes clean, votes junk or
abstains.  Expectation-maximisation over the counts of vote patterns estimates
how reliable each rule is, and a document keeps its place by the probability
that it is clean given all its votes.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostat.llm.texts import WHITE, lines, packed, unpacked, words, written

SYMBOLS = "#*$%&|<>"
WINDOW = 5  # words in a window that may repeat

MIN_WORDS = 10
MAX_REPEATED = 20  # percent of the words

# Rules: a property, the limit up to which it votes clean (none: never), and the limit from which it votes junk.
RULES = {
    "symbols_per_word": (None, 0.3),
    "mark_share": (0.06, 0.12),
    "duplicate_line_share": (None, 0.3),
    "repeated_word_share": (0.02, 0.2),
    "capital_share": (None, 0.4),
    "missing_vocabulary": (None, 0.6),
}
FIRST_ACCURACY = 0.8  # of every rule before the first round
PRIOR_VOTES = 10.0  # votes of that accuracy that each rule is given beforehand
ROUNDS = 15


def repeated_windows(grams: Column) -> Column:
    """Sorted (hash, position) of the word windows in a text that has some twice; else none."""
    several = F.size(F.array_distinct(grams)) < F.size(grams)
    placed = F.arrays_zip(grams.alias("hash"), F.sequence(F.lit(0), F.size(grams) - 1).alias("at"))
    return F.when(several, F.sort_array(placed))


def covered_words(windows: Column) -> Column:
    """How many words lie in windows that occur twice or more."""
    twice = F.filter(
        windows,
        lambda w, i: F.coalesce(w["hash"] == F.get(windows, i - 1)["hash"], F.lit(False))
        | F.coalesce(w["hash"] == F.get(windows, i + 1)["hash"], F.lit(False)),
    )
    start = F.struct(F.lit(0).alias("covered"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(
        F.sort_array(F.transform(twice, lambda w: w["at"])),
        start,
        lambda s, at: F.struct(
            (s["covered"] + F.least(F.lit(WINDOW), at - s["last"])).alias("covered"), at.alias("last")
        ),
        lambda s: s["covered"],
    )


def measured(docs: DataFrame, text_col: str) -> DataFrame:
    """``row`` with all columns of ``docs``, beside the counts that the rules look at."""
    given = packed(docs, text=F.coalesce(F.col(text_col), F.lit("")), words=words(F.col(text_col)))
    with_word = F.filter(lines(F.col("text")), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    hashed = F.transform(
        F.sequence(F.lit(0), F.size("words") - WINDOW),
        lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]),
    )
    counted = given.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("text", r"[^\p{Lu}]+", "")).alias("n_capitals"),
        F.length(F.regexp_replace("text", r"[\p{L}\p{M}\p{N}\x20\x09-\x0D]+", "")).alias("n_marks"),
        F.size(F.array_distinct("words")).alias("n_distinct_words"),
        with_word.alias("word_lines"),
        F.when(F.size("words") > WINDOW, hashed).otherwise(F.array().cast("array<bigint>")).alias("grams"),
    )
    return (
        counted.withColumn("n_dup_lines", (F.size("word_lines") - F.size(F.array_distinct("word_lines"))).cast("long"))
        .withColumn("windows", repeated_windows(F.col("grams")))
        .withColumn("n_repeat_words", F.coalesce(covered_words(F.col("windows")), F.lit(0)).cast("long"))
        .withColumn("n_word_lines", F.size("word_lines"))
        .drop("word_lines", "grams", "windows")
    )


def votes() -> Column:
    """One vote per rule: 1 clean, -1 junk, 0 neither."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    expected_vocabulary = F.least(n, 4 * F.sqrt(n))  # distinct words that prose of this length has at least
    properties = {
        "symbols_per_word": F.col("n_symbols") / n,
        "mark_share": F.col("n_marks") / chars,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_word_lines"), F.lit(1)),
        "repeated_word_share": F.col("n_repeat_words") / n,
        "capital_share": F.col("n_capitals") / chars,
        "missing_vocabulary": 1 - F.col("n_distinct_words") / expected_vocabulary,
    }
    cast = []
    for name, (clean, junk) in RULES.items():
        vote = F.when(properties[name] >= junk, -1)
        cast.append((vote if clean is None else vote.when(properties[name] <= clean, 1)).otherwise(0))
    return F.array(*cast)


def clean_probability(accuracies: list[float]) -> Column:
    """Probability that a document is clean: each vote counts by the odds that its rule is right."""
    odds = [F.col("votes")[i] * math.log(a / (1 - a)) for i, a in enumerate(accuracies)]
    return 1 / (1 + F.exp(-reduce(add, odds)))


def fit_accuracies(patterns: DataFrame, rounds: int = ROUNDS) -> list[float]:
    """How often each rule's votes are right, by expectation-maximisation.

    ``patterns`` has one row per vote pattern with its number ``n`` of
    documents, so its size depends on the number of rules alone.  A rule that
    seems to be wrong more often than right counts for nothing, not backwards.
    """
    accuracies = [FIRST_ACCURACY] * len(RULES)
    for _ in range(rounds):
        guessed = patterns.withColumn("p", clean_probability(accuracies))
        sums = []
        for i in range(len(RULES)):
            vote = F.col("votes")[i]
            right = F.when(vote == 1, F.col("p")).when(vote == -1, 1 - F.col("p")).otherwise(0.0)
            sums += [F.sum(right * F.col("n")), F.sum(F.abs(vote) * F.col("n"))]
        row = guessed.agg(*[F.coalesce(s, F.lit(0)).alias(f"s{k}") for k, s in enumerate(sums)]).first()
        right = [(row[2 * i] + PRIOR_VOTES * FIRST_ACCURACY) / (row[2 * i + 1] + PRIOR_VOTES) for i in range(len(RULES))]
        accuracies = [max(0.5, a) for a in right]
    return accuracies


def score_quality(docs: DataFrame, text_col: str = "text", min_probability: float = 0.5) -> DataFrame:
    """All rows and columns of ``docs`` with the counts, ``votes``, ``clean_probability``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of under ten words and texts of which over a
    fifth of the words lies in repeated five-word windows; they are never kept.
    The counts are written once and read for fitting and scoring.  Null and
    empty texts have no words and fail.  Rows that repeat count each.
    """
    counts = written(measured(docs, text_col).withColumn("votes", votes()), "quality-counts")
    patterns = written(counts.groupBy("votes").agg(F.count("*").alias("n")), "vote-patterns")
    clean = clean_probability(fit_accuracies(patterns.coalesce(1)))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "votes"]
    results = {name: F.col(name) for name in names}
    results["clean_probability"] = clean
    results["base_failed"] = failed
    results["kept"] = ~failed & (clean >= min_probability)
    return unpacked(counts, docs.columns, results)
