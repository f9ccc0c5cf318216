"""Long texts, taken in parts, give what they give as a whole.  All texts here are made up."""

import random

import pytest
from test_pairs_by_brute_force import fingerprint_by_hand, passages_by_hand
from texts_made_up import documents, odd_texts

from velostat.llm import long_texts, simhash, suffixes


def spaced(seed: int, n: int) -> str:
    """Words of 1 to 60 letters with now and then a long gap or word."""
    rng = random.Random(seed)
    gaps = [" ", " ", "\n", "\t \r", " " * 300]
    return "".join(rng.choice("abcXÄ") * rng.choice([1, 2, 9, 60]) + str(rng.randrange(50)) + rng.choice(gaps) for _ in range(n))


@pytest.mark.parametrize("overlap", [0, 2, 7])
def test_every_run_of_words_lies_in_one_part(monkeypatch, overlap):
    monkeypatch.setattr(long_texts, "PART_BYTES", 100)
    for text in [*odd_texts()[:40], *(spaced(i, n) for i, n in enumerate([1, 3, 8, 200, 400])), " " * 1000, "w" * 1000 + " a" + " " * 500]:
        data = (text or "").encode()
        words, runs = data.split(), []
        parts = list(long_texts.overlapping_parts(data, overlap))
        for first, part in parts:
            own = part.split()
            assert words[first : first + len(own)] == own
            runs += range(first, first + len(own) - overlap)
        assert runs == list(range(len(words) - overlap))
        assert len(words) > overlap or parts == [(0, data)]


def test_fingerprints_of_parts(monkeypatch):
    texts = [spaced(i, n) for i, n in enumerate([1, 2, 3, 4, 300])] + ["a " + "b" * 500 + " c", None, " " * 500]
    for size in (1, 100, 1 << 21):
        monkeypatch.setattr(long_texts, "PART_BYTES", size)
        assert [simhash.fingerprint(t, 3) for t in texts] == [fingerprint_by_hand(t) for t in texts]


def test_passages_across_parts(spark):
    """Two texts of several parts share passages that lie on either side of a cut and over it."""
    rng = random.Random(5)
    long = [f"{rng.getrandbits(64):064d}" for _ in range(80_000)]
    cut = long_texts.PART_BYTES // 65
    other = [f"{rng.getrandbits(64):064d}" for _ in range(70_000)]
    for place, start, n in [(100, cut - 30, 60), (40_000, cut - 49, 50), (50_000, cut + 1, 49), (cut - 20, 70_000, 5000)]:
        other[place : place + n] = long[start : start + n]
    huge = "x" * (3 << 20)
    texts = [" ".join(long), " ".join(other), " ".join([huge, *long[:60]]), " ".join(["new", huge, *long[:55]])]
    got = suffixes.repeated_passages(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.first_word, r.n_words) for r in got) == passages_by_hand(texts, 50)
