"""Texts made up for the tests of the text operators, odd ones included."""

import random
import re

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()
SCHEMA = "doc_id bigint, text string, source string, row string, version string, n_lines int, size int"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    made = ["".join(rng.sample("abcdeéfghiñjklmnoprstuvz", rng.randint(2, 8))) for _ in range(n)]
    return " ".join(w if i % 11 else w + ".\n" for i, w in enumerate(made, 1))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, repeated, mixed white space, capitals, long words, and lines that many texts share."""
    shared = "  Read OUR terms É \t"
    texts = [None, "", " \t\n ", "one", "One\x0btwo\x0cthree\r\nfour", "x" * 5000, "a\x00b \x1c c d e", "\n\n\n"]
    texts += ["same same same same same same same same"] * 2
    texts += [f"{prose(i, 30)}\n{shared}\n{shared.strip().lower() if i % 2 else shared}" for i in range(12)]
    texts += [prose(100, 3000), prose(100, 3000), prose(100, 2999) + " end"]
    texts += [prose(7, 60) + " " + prose(200 + i, 40) for i in range(3)]
    return texts


def documents(spark, texts=None):
    """The texts with ids and sources, beside columns whose names the operators use themselves."""
    texts = odd_texts() if texts is None else texts
    rows = [(i, t, [None, "a", "b", "ü"][i % 4], "kept", "kept", 7, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
