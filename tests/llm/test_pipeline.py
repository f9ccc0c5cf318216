"""The stages in a row, on documents with repeated ids, nulls and copies."""

from collections import defaultdict

import corpus_pipeline
from pyspark.sql import functions as F
from texts_made_up import odd_texts, prose

from velostat.llm.texts import written

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def through(spark, docs):
    seen = [docs]
    for _, stage in corpus_pipeline.STAGES:
        seen.append(stage(spark, seen[-1], "unused").persist())
    return seen


def test_every_decision_takes_effect(spark):
    junk = " ".join(f"{w}###" for w in prose(1, 60).split())
    texts = [*[f"{prose(i, 80)}\nshared menu" for i in range(10, 40)], prose(10, 300), prose(10, 300), junk, *odd_texts()]
    rows = [(i, t, None, "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, prose(3, 50), "en", "a", 1), rows[0]], SCHEMA)
    given, clean, cut, distinct, mixed, packed = through(spark, docs)
    for kept in (clean, cut, distinct, mixed):
        assert kept.columns == docs.columns and kept.dtypes == docs.dtypes
    ids = {r.doc_id for r in clean.collect()}
    assert {None, *range(32)} <= ids and 32 not in ids
    assert cut.count() == clean.count()
    assert all("shared menu" not in r.text and r.n_chars == len(r.text) for r in cut.collect())
    assert {30, 31} & {r.doc_id for r in distinct.collect()} == {30}
    assert set(range(10)) <= {r.doc_id for r in distinct.collect()}
    times = defaultdict(int)
    for r in mixed.collect():
        times[r.doc_id] += 1
    assert max(times[i] for i in range(1, 40)) <= 3
    filled = defaultdict(int)
    for r in packed.collect():
        filled[r.sequence_id] += r.length
    assert filled and max(filled.values()) <= 2048


def test_documents_with_missing_or_repeated_ids(spark):
    near = prose(1, 300)
    rows = [(None, prose(i, 60)) for i in range(100, 110)]
    rows += [(1, near), (2, near + " end"), (2, prose(2, 90)), (3, prose(3, 90)), (3, prose(3, 90)), (None, near)]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], SCHEMA)
    clean = corpus_pipeline.keep_clean_documents(spark, docs, "unused")
    assert clean.count() == len(rows)
    one_each = corpus_pipeline.keep_one_of_each_group(spark, clean, "unused")
    want = [*rows[:11], rows[12], rows[13]]
    assert sorted((r.doc_id or 0, r.text) for r in one_each.collect()) == sorted((i or 0, t) for i, t in want)
    mixed = corpus_pipeline.mix_by_source(spark, one_each, "unused")
    assert sorted((r.doc_id or 0, r.text) for r in mixed.collect()) == sorted((i or 0, t) for i, t in want)
    packed = corpus_pipeline.pack_sequences(spark, mixed, "unused")
    assert packed.where("piece = 0").count() == len(want)


def test_sources_stay_even_from_the_mix_to_the_sequences(spark):
    rows = [(i, prose(i, 250 if i % 2 else 1000), "en", "ab"[i % 2], 1) for i in range(240)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5, "doc_id")
    mixed = written(corpus_pipeline.mix_by_source(spark, docs, "unused"), "mixed")
    in_order = corpus_pipeline.mix_by_source(spark, docs, "unused").select("source", F.size(F.split("text", " ")).alias("n")).collect()
    packed = corpus_pipeline.pack_sequences(spark, mixed, "unused").orderBy("sequence_id", "offset").collect()
    for stream in ([(r.source, r.n) for r in in_order], [("ab"[r.doc_id % 2], r.length) for r in packed]):
        total = sum(n for _, n in stream)
        share = sum(n for s, n in stream if s == "b") / total
        eighths = defaultdict(lambda: defaultdict(int))
        passed = 0
        for source, n in stream:
            eighths[8 * passed // total][source] += n
            passed += n
        assert len(eighths) == 8 and 0.15 < share < 0.9
        assert all(abs(e["b"] / (e["a"] + e["b"]) - share) < 0.08 for e in eighths.values()), (share, eighths)


def test_no_documents(spark):
    assert through(spark, spark.createDataFrame([], SCHEMA))[-1].count() == 0
