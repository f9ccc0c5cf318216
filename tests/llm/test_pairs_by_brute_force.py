"""Operators on pairs of documents or vectors against a comparison of all pairs."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from texts_made_up import documents, odd_texts, prose, words

from velostat.llm import components, neighbours, simhash, suffixes


def groups_by_hand(values, close):
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if close(values[i], values[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def fingerprint_by_hand(text):
    found = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words(text)]
    shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_near_duplicates(spark):
    base = words(prose(5, 400))
    texts = odd_texts() + [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in range(0, 400, 20)]
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [fingerprint_by_hand(t) for t in texts]
    assert [rows[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    assert [rows[i].component_id for i in range(len(texts))] == groups_by_hand(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    assert simhash.near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("radius", [0, 1, 3, 6])
def test_bit_sliced_links(spark, monkeypatch, radius):
    monkeypatch.setattr(simhash, "TILE", 40)
    rng = random.Random(radius)
    values = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(240):  # chains of close values, so some buckets are large
        values.append(values[rng.randrange(60, len(values)) if len(values) > 60 else 0] ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, radius + 2))}))
    values = sorted(set(values))
    signed = [(v - 2**64 if v >> 63 else v,) for v in values]
    links = simhash.close_links(spark.createDataFrame(signed, "fingerprint bigint"), radius).collect()
    place = {s[0]: i for i, s in enumerate(signed)}
    linked = {(place[r.a], place[r.b]) for r in links} | {(place[r.b], place[r.a]) for r in links}
    got = groups_by_hand(range(len(values)), lambda i, j: (i, j) in linked)
    assert got == groups_by_hand(values, lambda a, b: (a ^ b).bit_count() <= radius)


def test_components_of_long_chains_and_stars(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 160)] + [(200, 200), (300, 301), (301, 300)]
    rng.shuffle(edges)
    rows = components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    want = {i: 1 for i in range(2, 61)} | {i: 100 for i in range(101, 160)} | {301: 300}
    assert {r.node: r.root for r in rows} == want and len(rows) == len(want)


def passages_by_hand(texts, n):
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        found = words(text)
        for k in range(len(found) - n + 1):
            holders[tuple(found[k : k + n])].add(i)
    spans = []
    for i, text in enumerate(texts):
        found, end = words(text), -1
        for k in range(len(found) - n + 1):
            if len(holders[tuple(found[k : k + n])]) > 1:
                if k > end:
                    spans.append([i, k, 0])
                end = k + n
                spans[-1][2] = end - spans[-1][1]
    return sorted(map(tuple, spans))


@pytest.mark.parametrize("chunk", [5, 200_000])
def test_repeated_passages(spark, monkeypatch, chunk):
    monkeypatch.setattr(suffixes, "CHUNK", chunk)
    shared, edge = prose(1, 50), prose(2, 49)
    texts = odd_texts() + [f"{prose(300 + i, 10 + i)} {shared} {edge}!{i} {prose(400 + i, 70)}" for i in range(30)]
    texts += [" ".join(words(shared)[15:]) + " " + prose(500 + i, 80) for i in range(5)] + [prose(600, 60) * 2]
    rows = suffixes.repeated_passages(documents(spark, texts), min_words=50).collect()
    assert sorted((r.doc_id, r.first_word, r.n_words) for r in rows) == passages_by_hand(texts, 50)
    assert suffixes.repeated_passages(documents(spark, [None, "", "short"])).collect() == []


def test_passages_that_begin_alike_are_told_apart_by_their_whole_hash():
    same_start = np.array([7, 7], np.int64), np.array([1, 2], np.int64), np.array([0, 0], np.int64)
    for other, found in [(5, 2), (5 + 2**32, 0), (6, 0)]:
        passages = pa.array([np.array([h], "<u8").tobytes() for h in (5, other)], pa.binary())
        assert suffixes.repeats(*same_start, passages, [], min_words=50).num_rows == found


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE", 100)
    monkeypatch.setattr(neighbours, "BLOCK", 100)
    rng = np.random.default_rng(0)
    good = rng.normal(size=(600, 24))
    good[200:400] = good[0]  # a vector that a third of the rows share
    rows = [(i, v.tolist(), 7) for i, v in enumerate(good)]
    rows += [(600, None, 7), (620, [0.0] * 24, 7), (640, [float("nan")] + [1.0] * 23, 7), (660, [None] + [1.0] * 23, 7), (680, [1.0], 7), (None, [1.0] * 24, 7)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, bucket int")
    found = neighbours.nearest_neighbours(table, table["vec_id"] % 20 == 0, k=20, tables=6, probes=24).collect()
    hits = defaultdict(list)
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        hits[r.query_id].append((r.vec_id, r.score))
    assert sorted(hits) == list(range(0, 600, 20))
    share = []
    for q, near in hits.items():
        exact = [(-sum(a * b for a, b in zip(good[q], v)), i) for i, v in enumerate(good) if i != q]
        want = [i for _, i in sorted(exact)[:20]]
        share.append(len({i for i, _ in near} & set(want)) / 20)
        assert [(-s, i) for i, s in near] == sorted((-s, i) for i, s in near)
        assert all(s == pytest.approx(-dict((i, e) for e, i in exact)[i]) for i, s in near)
    assert np.mean(share) >= 0.9
    assert [i for i, _ in hits[0]] == list(range(200, 220))
    assert neighbours.nearest_neighbours(table.limit(0), table["vec_id"] == 0).collect() == []


def neighbours_found(spark, ids, vectors, is_query):
    table = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)], "vec_id bigint, embedding array<double>")
    hits = defaultdict(list)
    for r in sorted(neighbours.nearest_neighbours(table, is_query).collect(), key=lambda r: (r.query_id, r.rank)):
        hits[r.query_id].append(r.vec_id)
    return hits


@pytest.mark.parametrize("block", [7, 8_000])
def test_queries_whose_buckets_hold_too_few(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK", block)
    few = np.random.default_rng(1).normal(size=(15, 64))
    hits = neighbours_found(spark, range(15), few, F.col("vec_id") < 5)
    assert {q: sorted(near) for q, near in hits.items()} == {q: [i for i in range(15) if i != q] for q in range(5)}
    crowd = np.random.default_rng(2).normal(size=(300, 64)) / 100 + np.eye(64)[0]
    crowd[0] = -np.eye(64)[0]
    hits = neighbours_found(spark, range(300), crowd, F.col("vec_id") == 0)
    assert hits[0] == (1 + np.argsort(-(crowd[1:] @ crowd[0]))[:20]).tolist()


@pytest.mark.parametrize("spread", [0, 0.001])
def test_an_id_with_many_rows_takes_one_place(spark, spread):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(100, 64)) / 50 + np.eye(64)[0]
    vectors[1:41] = 2 * np.eye(64)[0] + spread * rng.normal(size=(40, 64))
    ids = [0] + [1] * 40 + list(range(41, 100))
    hits = neighbours_found(spark, ids, vectors, F.col("vec_id") == 0)
    assert hits[0] == [1] + (41 + np.argsort(-(vectors[41:] @ vectors[0]))[:19]).tolist()


@pytest.mark.parametrize("groups", [12, 50, 250])
def test_recall_with_default_settings(spark, groups):
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.normal(size=(groups, 64)), 40, 0) + 0.5 * rng.normal(size=(groups * 40, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = neighbours_found(spark, range(len(vectors)), vectors, F.col("vec_id") % 20 == 0)
    score = vectors[::20] @ vectors.T
    score[np.arange(len(score)), np.arange(len(score)) * 20] = -np.inf
    best = np.argsort(-score, 1)[:, :20]
    share = np.mean([len(set(hits[20 * i]) & set(want)) / 20 for i, want in enumerate(best.tolist())])
    assert share >= 0.9
