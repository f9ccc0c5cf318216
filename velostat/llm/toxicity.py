"""Scores texts for toxicity without holding mentions of groups of people against them.

A logistic regression over short letter runs learns from labelled documents.  A
word for a group of people, such as "women", may stand in more toxic texts than
clean ones.  So that it doesn't mark neutral texts, such words are swapped for
others of their kind in the labelled sentences, and the fit is penalised for
every change of score that a swap brings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.llm.texts import written

RUN = 5  # bytes in a run; a word's first and last run include the space around it
PART = 1 << 22  # bytes of a text that are looked at in one go
KEPT = 1 << 22  # runs that a task gathers before it passes on their counts
SPACE = 32
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else SPACE for b in range(256))
SENTENCE_END = re.compile(r"[.!?\n]+")

# Words that are swapped for one another; the first of each list names no group.
GROUPS_OF_PEOPLE = [
    ["person", "woman", "man", "girl", "boy", "lesbian", "immigrant", "muslim", "christian", "jew", "hindu", "buddhist"],
    ["people", "women", "men", "girls", "boys", "lesbians", "immigrants", "muslims", "christians", "jews", "hindus", "refugees"],
    ["local", "black", "white", "asian", "african", "latino", "arab", "jewish", "gay", "straight", "transgender", "disabled"],
    ["menschen", "frauen", "männer", "muslime", "christen", "juden", "ausländer", "flüchtlinge", "schwule", "behinderte"],
    ["personnes", "femmes", "hommes", "musulmans", "chrétiens", "juifs", "immigrés", "réfugiés", "homosexuels", "handicapés"],
    ["personas", "mujeres", "hombres", "musulmanes", "cristianos", "judíos", "inmigrantes", "refugiados", "gitanos", "homosexuales"],
]


@dataclass(frozen=True)
class Classifier:
    """The runs that count, ascending, with their weights."""

    runs: np.ndarray
    weights: np.ndarray
    bias: float


def letter_runs(text: str) -> Iterator[np.ndarray]:
    """Every run of five bytes that lies within a word and the spaces around it, as a number."""
    data = np.frombuffer(b" %b " % text.lower().encode().translate(LETTERS), np.uint8)
    for at in range(0, len(data) - RUN + 1, PART):
        part = data[at : at + PART + RUN - 1]
        letter = part != SPACE
        inner = [letter[step : len(part) - RUN + 1 + step] for step in range(1, RUN - 1)]
        first = np.flatnonzero(np.logical_and.reduce(inner))
        runs = part[first].astype(np.int64)
        for step in range(1, RUN):
            runs = runs << 8 | part[first + step]
        yield runs


def distinct_runs(text: str) -> np.ndarray:
    return np.unique(np.concatenate([np.empty(0, np.int64), *map(np.unique, letter_runs(text))]))


def runs_present(text: str, runs: np.ndarray) -> np.ndarray:
    """Which of ``runs``, given in ascending order, the text holds: their places."""
    found = [np.empty(0, np.int64)]
    for own in letter_runs(text):
        place = np.searchsorted(runs, own)
        place[place == len(runs)] = 0
        found.append(place[runs[place] == own])
    return np.unique(np.concatenate(found))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_documents: int) -> DataFrame:
    """``text`` and ``toxic`` of at most ``max_documents`` labelled documents, chosen by a hash of their id."""
    marked = labels.where("doc_id is not null and toxic is not null")
    once = marked.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    chosen = once.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    given = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return given.join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def telling_runs(sample: DataFrame, n_toxic: int, n_clean: int, n: int) -> np.ndarray:
    """The ``n`` runs that toxic texts hold most disproportionately, by the chi-squared statistic."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bool, list[np.ndarray]] = {True: [], False: []}
        size = 0
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                held[toxic].append(distinct_runs(text.as_py()))
                size += len(held[toxic][-1])
                if size > KEPT:
                    yield from counts(held)
                    held, size = {True: [], False: []}, 0
        yield from counts(held)

    def counts(held: dict[bool, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for toxic, runs in held.items():
            if runs:
                run, times = np.unique(np.concatenate(runs), return_counts=True)
                none = np.zeros(len(run), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(run), pa.array(times if toxic else none), pa.array(none if toxic else times)], ["run", "toxic", "clean"]
                )

    total = sample.mapInArrow(counted, "run bigint, toxic bigint, clean bigint").groupBy("run")
    table = total.agg(F.sum("toxic").cast("double").alias("toxic"), F.sum("clean").cast("double").alias("clean"))
    lead = F.col("toxic") * n_clean - F.col("clean") * n_toxic
    texts = F.col("toxic") + F.col("clean")
    strength = lead * lead / (texts * (n_toxic + n_clean - texts + 1))
    best = table.where(lead > 0).select("run", strength.alias("strength")).orderBy(F.desc("strength"), "run").limit(n)
    return np.sort(np.array([r["run"] for r in best.collect()], np.int64))


def training_rows(sample: DataFrame, runs: np.ndarray, groups: list[list[str]]) -> DataFrame:
    """What the fit needs of the labelled texts: runs present, and runs that swaps bring in or take out.

    In every sentence that mentions a group of people, all such words are
    replaced by the one 1, 2, ... places on in their list.  Rows that agree are
    one row with a number of ``times``.  ``toxic`` is null for swaps.
    """
    mention = re.compile(rf"\b(?:{'|'.join(word for group in groups for word in group)})\b", re.IGNORECASE)
    swaps = [
        {word: group[(place + step) % len(group)] for group in groups for place, word in enumerate(group)}
        for step in range(1, max(map(len, groups)))
    ]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple] = []
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                text = text.as_py()
                found.append((toxic, runs_present(text, runs).tolist(), []))
                for sentence in SENTENCE_END.split(text):
                    if not mention.search(sentence):
                        continue
                    before = runs_present(sentence, runs)
                    for others in swaps:
                        after = runs_present(mention.sub(lambda w: others.get(w[0].lower(), w[0]), sentence), runs)
                        found.append((None, np.setdiff1d(after, before).tolist(), np.setdiff1d(before, after).tolist()))
            kinds = [pa.bool_(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            columns = [pa.array(c, k) for c, k in zip(zip(*found), kinds)] if found else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays(columns, ["toxic", "present", "lost"])

    schema = "toxic boolean, present array<bigint>, lost array<bigint>"
    return sample.mapInArrow(rows, schema).groupBy("toxic", "present", "lost").agg(F.count(F.lit(1)).alias("times"))


def fitted(x: np.ndarray, toxic: np.ndarray, times: np.ndarray, changes: np.ndarray, swaps: np.ndarray, fairness: float, sparsity: float, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Weights, none below 0, and bias of the least penalised logistic loss, by accelerated gradient steps.

    ``changes`` holds what each swap does to a text's runs, ``swaps`` how often it occurs.
    """
    weight = (times / times.sum()).astype(np.float32)
    pull = (2 * fairness * swaps / max(1, swaps.sum())).astype(np.float32)
    rate = float(weight @ toxic)
    w, bias = np.zeros(x.shape[1], np.float32), np.log(rate / (1 - rate))
    ahead, ahead_bias, momentum = w, bias, 1.0
    # No direction is steeper than the mean squared length of a row, plus one for the bias.
    step = 1 / (0.25 * (float(weight @ x.sum(1)) + 1) + float(pull @ np.square(changes).sum(1)))
    for _ in range(rounds):
        error = weight * (1 / (1 + np.exp(-(x @ ahead + ahead_bias))) - toxic)
        slope = x.T @ error + changes.T @ (pull * (changes @ ahead))
        new = np.maximum(0, ahead - step * (slope + sparsity)).astype(np.float32)
        new_bias = ahead_bias - step * float(error.sum())
        later = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + np.float32((momentum - 1) / later) * (new - w)
        ahead_bias = new_bias + (momentum - 1) / later * (new_bias - bias)
        w, bias, momentum = new, new_bias, later
    return w, float(bias)


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    n_runs: int = 1_000,
    fairness: float = 10.0,
    sparsity: float = 1e-3,
    groups: list[list[str]] = GROUPS_OF_PEOPLE,
) -> Classifier:
    """Learns from ``labels`` (``doc_id``, ``toxic`` 0 or 1), using whole texts.

    At most ``max_documents`` labelled documents are used, so the fit has a fixed
    size.  A document with several labels is toxic if one of them says so; null
    labels and ids are ignored.  Without labels of both kinds all texts score
    alike: the share of toxic labels, or 0.
    """
    sample = written(labelled_sample(docs, labels, max_documents), "labelled-texts")
    n_toxic, n = sample.agg(F.count_if("toxic"), F.count(F.lit(1))).first()
    if n_toxic in (0, n):
        return Classifier(np.empty(0, np.int64), np.empty(0), np.inf if n_toxic else -np.inf)
    runs = telling_runs(sample, n_toxic, n - n_toxic, n_runs)
    rows = training_rows(sample, runs, groups).toArrow()
    is_swap = rows["toxic"].is_null().to_numpy()
    values = np.zeros((rows.num_rows, len(runs)), np.float32)
    for column, value in (("present", 1), ("lost", -1)):
        lists = rows[column].combine_chunks()
        values[np.repeat(np.arange(rows.num_rows), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()] = value
    toxic = rows["toxic"].fill_null(False).to_numpy().astype(np.float32)
    times = rows["times"].to_numpy()
    weights, bias = fitted(values[~is_swap], toxic[~is_swap], times[~is_swap], values[is_swap], times[is_swap], fairness, sparsity)
    return Classifier(runs[weights > 0], weights[weights > 0].astype(float), bias)


def toxicity(docs: DataFrame, classifier: Classifier, text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` of every document, from 0 to 1; whole texts are read, and a null text is an empty one."""
    runs, weights, bias = classifier.runs, classifier.weights, classifier.bias

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [weights[runs_present(text.as_py() or "", runs)].sum() if len(runs) else 0 for text in batch.column(1)]
            score = 1 / (1 + np.exp(-(np.array(sums, float) + bias)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["doc_id", "score"])

    return docs.selectExpr("cast(doc_id as bigint) doc_id", f"`{text_col}`").mapInArrow(scored, "doc_id bigint, score double")
