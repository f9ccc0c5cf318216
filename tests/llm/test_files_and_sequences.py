"""Archives, token files, packed sequences and mixes: exact round trips and the rules they promise."""

import gzip
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from texts_made_up import documents, odd_texts, words

from velostat.llm import id_files, mixing, packing, tokens, warc
from velostat.llm.files import new_file


def tokenizer(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    return path, lambda text: plain.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name, monkeypatch):
    monkeypatch.setattr(tokens, "TOGETHER", 400)
    path, whole = tokenizer(name)
    odd = ["a  b\n\n  c \n", "don't  'S\t\tx  y z", "\x1c a\x1cb !\x1f!", "é ́x", "<|endoftext|> a<|endoftext|>", "  ", "Σας ΣΑΣ ΑΣ"]
    texts = (odd_texts() + odd) * 2
    coded = list(tokens.Encoder(path, remembered=50).encode_all(texts))
    assert len(coded) == len(texts)
    for text, ids in zip(texts, coded):
        assert np.frombuffer(ids, "<u4").tolist() == whole(text), repr(text)[:80]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_go_straight_to_the_merges(name):
    path, whole = tokenizer(name)
    letters = [c for c in map(chr, range(0x250)) if re.fullmatch(f"[{tokens.LETTERS}]", c)]
    text = " ".join(f"A{c}b{c} {c}" for c in letters)
    encoder = tokens.Encoder(path)
    encoder.tokenizer = None  # the slow way is closed
    assert np.frombuffer(next(iter(encoder.encode_all([text]))), "<u4").tolist() == whole(text)


def test_remembered_pieces_are_bounded_within_a_text():
    path, whole = tokenizer("word_bpe_49k.json")
    encoder = tokens.Encoder(path, remembered=50)
    text = " ".join(f"{a}{b}" for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz")
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole(text)
    assert len(encoder.pieces) <= 50 and len(encoder.pieces.older) <= 50


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_256), st.integers(0, 2**32 - 1)), max_size=400))
def test_packed_ids_come_back(values):
    ids = np.array(values, "<u4")
    packed, escaped = id_files.encode_block(ids)
    assert id_files.decode_block(packed, escaped, len(ids)).tolist() == values
    assert len(packed) <= len(ids) // 4 + 1


def test_token_files_round_trip(spark):
    path, whole = tokenizer("byte_bpe_50k.json")
    texts = odd_texts()
    rows = sorted(id_files.round_trip(documents(spark, texts), path, end_id=2).collect(), key=lambda r: r.start)
    start = 0
    for i, row in enumerate(rows):
        ids = np.array([*whole(texts[i]), 2], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert len(rows) == len(texts)
    assert id_files.round_trip(documents(spark, []), path, end_id=2).collect() == []


def test_documents_longer_than_a_block(tmp_path):
    ids = [np.arange(n, dtype="<u4") % 40_000 for n in (5, id_files.BLOCK_IDS * 2 + 3, 0, 1)]
    with new_file(f"{tmp_path}/ids") as out:
        writer = id_files.Writer(out)
        for i, each in enumerate(ids):
            writer.add(i or None, each.tobytes())
        writer.close()
    with id_files.opened(f"{tmp_path}/ids") as source:
        back = [(doc_id, n, b"".join(parts)) for doc_id, n, parts in id_files.read_ids(source)]
    assert back == [(i or None, len(each), each.tobytes()) for i, each in enumerate(ids)]


@settings(max_examples=80, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 30), max_size=20))
def test_plan_fills_every_slot_once(counts):
    slots = packing.plan_slots(counts, 64)
    used = defaultdict(list)
    for length, many in counts.items():
        own = sorted(s for s in slots if s[0] == length)
        for (_, rank, first, offset), end in zip(own, [s[1] for s in own[1:]] + [many]):
            for k in range(end - rank):
                used[first + k].append((offset, length))
    for pieces in used.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    assert sum(map(len, used.values())) == sum(counts.values())
    # Best fit never leaves two sequences half empty.
    assert sum(2 * sum(n for _, n in p) <= 64 for p in used.values()) <= 1


def test_packed_documents(spark):
    path, whole = tokenizer("word_bpe_49k.json")
    texts = odd_texts()
    pieces = tokens.token_pieces(documents(spark, texts), path, 0, 128)
    rows = packing.pack(pieces, 128, ["doc_id", "piece"]).collect()
    filled, found = defaultdict(list), defaultdict(bytes)
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert row.start == len(found[row.doc_id]) // 4 and row.length * 4 == len(row.ids)
        found[row.doc_id] += row.ids
        filled[row.sequence_id].append((row.offset, row.length))
    assert {i: [*whole(t), 0] for i, t in enumerate(texts)} == {i: np.frombuffer(b, "<u4").tolist() for i, b in found.items()}
    for pieces in filled.values():
        assert [o for o, _ in sorted(pieces)] == [sum(n for _, n in sorted(pieces)[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 128


def test_mix_meets_targets(spark):
    texts = [t for t in odd_texts() for _ in range(2)]
    sizes = mixing.document_sizes(documents(spark, texts))
    weights = mixing.cyclic_weights(sizes)
    stream = mixing.mix_sources(sizes, weights, block_words=64)
    rows = {r.doc_id: r for r in mixing.document_shares(sizes, weights, stream).collect()}
    own = defaultdict(int)
    for i, text in enumerate(texts):
        assert rows[i].size == len(words(text)) and 0 <= rows[i].taken <= 3 * rows[i].size
        own[rows[i].source] += rows[i].size
    by_weight = {s: 1 + k % 3 for k, s in enumerate(["a", "b", "ü", None])}
    target, full = {}, set()
    while True:  # share, fix what is above its cap, share the rest again
        rest = sum(own.values()) - sum(3 * own[s] for s in full)
        weight = sum(w for s, w in by_weight.items() if s not in full)
        target = {s: 3 * own[s] if s in full else rest * w / weight for s, w in by_weight.items()}
        above = {s for s in target if s not in full and target[s] > 3 * own[s]}
        if not above:
            break
        full |= above
    taken = defaultdict(int)
    for r in rows.values():
        assert (r.source_size, r.target) == (own[r.source], pytest.approx(target[r.source]))
        taken[r.source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    again = mixing.mix_sources(sizes, weights, block_words=64)
    assert sorted(stream.collect()) == sorted(again.collect())


def test_mix_keeps_documents_that_look_alike(spark):
    rows = [(None, f"{i} two three", "a") for i in range(30)] + [(1, "same text", "b")] * 20 + [(2, "other text", "b")]
    sizes = mixing.document_sizes(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    weights = mixing.cyclic_weights(sizes)
    found = mixing.document_shares(sizes, weights, mixing.mix_sources(sizes, weights, block_words=16)).collect()
    assert sorted((r.doc_id or 0, r.size) for r in found) == [(0, 3)] * 30 + [(1, 2)] * 20 + [(2, 2)]
    assert {(r.source, r.source_size, r.target) for r in found} == {("a", 90, 44), ("b", 42, 88)}
    assert [sum(r.taken for r in found if r.source == s) for s in "ab"] == [44, 88]


def test_whole_documents_pass_over_one_that_does_not_fit(spark):
    long, short, other = 10_000, 20, 100
    rows = [(0, "a", long, 0)] + [(i, "a", short, 0) for i in range(1, 101)] + [(i, "b", other, 0) for i in range(200, 240)]
    sizes = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint, copy int")
    weights = spark.createDataFrame([("a", 12_000, 1.0), ("b", 4_000, 3.0)], "source string, source_size bigint, weight double")
    for seed in range(3):  # the long document comes at different places
        times = Counter(r.doc_id for r in mixing.whole_documents(sizes, weights, seed=seed).collect())
        assert times[0] == 0
        assert abs(sum(short * times[i] for i in range(1, 101)) - 4_000) <= short
        assert all(times[i] == 3 for i in range(200, 240))


def test_every_stretch_of_the_mix_holds_all_sources(spark):
    texts = [f"{i} " + "word " * 99 for i in range(400)]
    sizes = mixing.document_sizes(documents(spark, texts))
    rows = mixing.mix_sources(sizes, mixing.cyclic_weights(sizes), block_words=100).collect()
    order = [r.source for r in sorted(rows, key=lambda r: (r.slot, r.block_at))]
    whole = {s: order.count(s) / len(order) for s in set(order)}
    half = order[: len(order) // 2]
    assert all(abs(half.count(s) / len(half) - share) < 0.05 for s, share in whole.items())


def pages(spark, bodies):
    urls = ["http://a.example/x y\n", None, "http://b.example/é"]
    rows = [(i, urls[i % 3], body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def test_pages_round_trip(spark):
    big, other = "<p>é</p>\r\n\r\n" * 100, "x" * 1000
    bodies = [big, None, "", "WARC/1.1\r\n\r\n", big, other, "x" * 999, "x" * 999, big, other, "y" * 3_000_000]
    rows = {r.page_id: r for r in warc.archived(pages(spark, bodies)).collect()}
    assert len(rows) == len(bodies)
    for i, body in enumerate(bodies):
        data = (body or "").encode()
        last = max(k for k, b in enumerate(bodies) if (b or "") == (body or ""))
        original = None if len(data) < 1000 or last == i else last
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (rows[i].record_type, rows[i].refers_to) == ("revisit" if original else "response", original)
        assert rows[i].html == (None if original else body or "")


def test_cut_archives_are_refused(tmp_path):
    fields = {"page_id": 1, "url": None, "html": "a" * 500, "digest": "", "bytes": 500, "original": None}
    packed = gzip.compress(warc.record(fields, "2020-01-01T00:00:00Z") * 3)
    for name, data in {"whole": packed, "cut": packed[:-20], "members": packed + packed}.items():
        with open(tmp_path / name, "wb") as out:
            out.write(data)
    members = {}
    for name in ("whole", "members"):
        with open(tmp_path / name, "rb") as source, open(tmp_path / f"{name}-new", "wb") as out:
            members[name] = list(warc.split_members(source, name, out))
    assert (len(members["whole"]), len(members["members"])) == (3, 6)
    with open(tmp_path / "members-new", "rb") as source:
        assert all(warc.read_member(source, *m)[1].endswith(b"a" * 500) for m in members["members"])
    with open(tmp_path / "cut", "rb") as source, open(tmp_path / "cut-new", "wb") as out, pytest.raises(EOFError, match="cut"):
        list(warc.split_members(source, "cut", out))
