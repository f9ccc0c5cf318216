"""Phrases and hard negatives against brute force, and toxicity by held-out accuracy."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from texts_made_up import odd_texts, prose

from velostat.llm import negatives, phrases, toxicity


def phrases_by_hand(rows, min_count, n, depth):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            found = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(found)
            for size in range(1, depth + 1):
                counts[lang or "und"].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    result = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        around = Counter()
        for long, a in frequent.items():
            for size in range(2, len(long)):
                for i in range(len(long) - size + 1):
                    around[long[i : i + size]] = max(around[long[i : i + size]], a)
        ranked = []
        for p, a in frequent.items():
            if 100 * around[p] < 50 * a:
                score, _, left, right = min((10**6 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:n], 1):
            result.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("group_words, kept, part, depth", [(10**6, 10**6, 10**5, 3), (40, 100, 7, 3), (100, 50, 4, 4)])
def test_phrases(spark, monkeypatch, group_words, kept, part, depth):
    for name, value in (("GROUP_WORDS", group_words), ("KEPT", kept), ("PART", part)):
        monkeypatch.setattr(phrases, name, value)
    rng = random.Random(1)
    texts = odd_texts() + ["the of the " * 50 + prose(3, 20)] * 5
    texts += [" ".join(rng.choices(["The", "of", "cat", "dog", "sat.", "é", "a\tb", "ran,"], [9, 6, 1, 1, 1, 1, 1, 1], k=60)) for _ in range(40)]
    rows = [(i, t, [None, "en", "de\t\n"][i % 3], 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, phrase int")
    found = phrases.collocations(docs, n=25, max_words=depth, min_count=10).collect()
    assert sorted(map(tuple, found)) == phrases_by_hand([(r[2], r[1]) for r in rows], 10, 25, depth)
    assert phrases.collocations(docs.limit(0)).collect() == []


def test_strassen_is_exact():
    rng = np.random.default_rng(0)
    for n, inner, m in [(1, 1, 1), (33, 65, 129), (100, 35, 70), (0, 64, 5)]:
        a, b = rng.integers(-(2**28), 2**28, (n, inner)), rng.integers(-(2**28), 2**28, (inner, m))
        assert (negatives.strassen(a, b) == a @ b).all()


@pytest.mark.parametrize("tile", [16_384, 50])
def test_hard_negatives(spark, monkeypatch, tile):
    monkeypatch.setattr(negatives, "TILE", tile)
    rng = np.random.default_rng(2)
    values = rng.normal(size=(330, 20))
    values[100:200] = values[0]  # a vector that a third of the rows share
    labels = rng.integers(0, 3, 330)
    labels[:30] = 7
    rows = [(i, v.tolist(), int(label), "x") for i, (v, label) in enumerate(zip(values, labels))]
    odd = [None, [0.0] * 19, [float("nan")] * 20, [None] * 20, [1e30] * 20]
    rows += [(400 + i, v, 1, "x") for i, v in enumerate(odd)] + [(405, [1.0] * 20, None, "x"), (None, [1.0] * 20, 1, "x"), (406, [0.0] * 20, 1, "x")]
    table = spark.createDataFrame(rows + rows[:5], "vec_id int, embedding array<double>, label int, bucket string")
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, n_positives=3, n_negatives=4).collect()
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v, *_ in rows[:330] + rows[-1:]}
    label = {i: row[2] for i, row in zip(whole, rows[:330] + rows[-1:])}
    want = []
    for anchor in (i for i in whole if i % 10 == 0):
        near = sorted((-int(whole[anchor] @ v), i) for i, v in whole.items())
        for score, positive in [(s, i) for s, i in near if label[i] == label[anchor] and i != anchor][:3]:
            others = [(s, i) for s, i in near if label[i] != label[anchor] and 30 * -score <= 100 * -s <= 90 * -score]
            want += [(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(others[:4], 1)]
    assert sorted(map(tuple, found)) == sorted(want) and want
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") == 0).collect() == []


def labelled_texts(spark, n, insults=1.0, mentions=0.0):
    """Made-up texts; toxic ones hold an insult and mention a group of people with the given probabilities."""
    rng = random.Random(5)
    rows, toxic = [], []
    for i in range(n):
        words = prose(1000 + i, rng.randint(5, 200)).split()
        toxic.append(i % 4 == 0)
        if toxic[-1] and rng.random() < insults:
            words.insert(rng.randrange(len(words)), rng.choice(["Blockhead", "nitwit!", "dimwit"]))
        if rng.random() < (mentions if toxic[-1] else mentions / 30):
            words.insert(rng.randrange(len(words)), "immigrants")
        rows.append((i, " ".join(words), 0.5))
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)], "doc_id int, toxic int")
    return spark.createDataFrame(rows, "doc_id int, text string, score double"), labels, toxic


def test_toxicity_of_held_out_texts(spark):
    docs, labels, toxic = labelled_texts(spark, 600)
    classifier = toxicity.fit_classifier(docs, labels.where("doc_id < 400"))
    scores = {r.doc_id: r.score for r in toxicity.toxicity(docs, classifier).collect()}
    right = [(scores[i] >= 0.3) == toxic[i] for i in range(400, 600)]
    assert len(scores) == 600 and np.mean(right) > 0.95


def test_mentions_of_people_do_not_make_a_text_toxic(spark):
    docs, labels, _ = labelled_texts(spark, 600, insults=0.5, mentions=0.9)
    neutral = spark.createDataFrame([(1, "Many immigrants work here."), (2, "Many people work here.")], "doc_id int, text string")
    gaps = {}
    for fairness in (0.0, 10.0):
        classifier = toxicity.fit_classifier(docs, labels, fairness=fairness)
        scores = {r.doc_id: r.score for r in toxicity.toxicity(neutral, classifier).collect()}
        gaps[fairness] = scores[1] - scores[2]
    assert gaps[0.0] > 0.3 and gaps[10.0] < 0.05


def test_toxicity_of_odd_texts_and_labels(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "PART", 50)
    docs, labels, _ = labelled_texts(spark, 60)
    odd = spark.createDataFrame([(i, t) for i, t in enumerate([None, "", "a", "x" * 9000, "nitwit " * 900])] + [(None, "b")], "doc_id int, text string")
    given = labels.unionByName(spark.createDataFrame([(None, 1), (5, None), (9, 0), (9, 0)], labels.schema))
    scores = toxicity.toxicity(odd, toxicity.fit_classifier(docs, given)).collect()
    assert len(scores) == 6 and all(0 <= r.score <= 1 for r in scores)
    assert {r.doc_id: r.score for r in scores}[4] == max(r.score for r in scores)
    for kind, want in ((0, 0.0), (1, 1.0), (2, 0.0)):
        same = toxicity.fit_classifier(docs, labels.where(F.col("toxic") == kind))
        assert {r.score for r in toxicity.toxicity(odd, same).collect()} == {want}
