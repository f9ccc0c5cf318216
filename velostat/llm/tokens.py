"""Token ids of texts from a public tokenizer file, as little-endian unsigned 32-bit numbers.

Neither vocabulary lets a token reach over the start of a run of white space, or
from a letter to a punctuation mark, so a text is split there and a piece is
encoded when it is first met.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# White space as Unicode and the vocabularies' own patterns define it.
SPACE = r"\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Some letters and marks between which both vocabularies always cut; an apostrophe starts a token with what follows it.
# The capital I with a dot is not among the letters, as its small form is a letter and a mark.
LETTERS, MARKS = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u024f", r"!-/:-@\[-`{-~"
PIECE = re.compile(f"[{SPACE}]*+(?:[{LETTERS}]++(?![^{SPACE}{MARKS}])|[^{SPACE}]++)|[{SPACE}]++")
GAP = re.compile(f"(?<=[^{SPACE}])[{SPACE}]")
# Words that a vocabulary takes as one unit, and what it does to them first: nothing, or drop white space and capitals.
WORDS = [(re.compile(f" ?[{LETTERS}]+"), str), (re.compile(f"[{SPACE}]*[{LETTERS}]+"), lambda word: word.lstrip().lower())]
REMEMBERED = 750_000  # pieces in a generation; those not met for a whole generation are forgotten
REMEMBERED_WHEN_PACKING = 300_000  # the same beside other work that needs the worker's memory
LONGEST_REMEMBERED = 40  # characters
TOGETHER = 1 << 21  # characters of a long text that are split in one go
OUTPUT_BYTES = 1 << 23


class Pieces(dict):
    """The ids of pieces; looking up a new one encodes it."""

    def __init__(self, encode: Callable[[str], bytes], remembered: int):
        self.encode, self.remembered = encode, remembered
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = self.encode(piece)
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= self.remembered:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids


def letters_for_bytes() -> dict[int, str]:
    """The letters that stand for the UTF-8 bytes of spaces and letters in vocabularies of bytes."""
    from tokenizers.pre_tokenizers import ByteLevel

    show = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    return {byte: letter for c in map(chr, range(0x20, 0x250)) for byte, letter in zip(c.encode(), show(c)[0][0])}


class Encoder:
    """Encodes texts with a tokenizer file; special tokens in a text are ordinary text."""

    def __init__(self, path: str, remembered: int = REMEMBERED):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.merges = self.tokenizer.model
        self.letters = letters_for_bytes()
        self.word, self.prepare = self.word_rule()
        self.pieces = Pieces(self.encode_piece, remembered)

    def word_rule(self) -> tuple[re.Pattern, Callable[[str], str]]:
        """The one of ``WORDS`` that this tokenizer follows, found by trying; no words if it follows none."""
        word, normalizer = " \xc9a", self.tokenizer.normalizer
        normal = normalizer.normalize_str(word) if normalizer else word
        units = [unit for unit, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
        return next((rule for rule in WORDS if units == [self.in_letters(rule[1](word))]), (re.compile("(?!)"), str))

    def in_letters(self, word: str) -> str:
        return word.encode().decode("latin-1").translate(self.letters)

    def encode_piece(self, piece: str) -> bytes:
        if self.word.fullmatch(piece):  # straight to the merges, without the tokenizer's own patterns
            ids = [token.id for token in self.merges.tokenize(self.in_letters(self.prepare(piece)))]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; null is an empty text."""
        text, at, ids = text or "", 0, []
        while at < len(text):
            gap = GAP.search(text, at + TOGETHER)
            end = gap.start() if gap else len(text)
            ids.append(b"".join(map(self.pieces.__getitem__, PIECE.findall(text, at, end))))
            at = end
        return b"".join(ids)

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text."""
        return map(self.encode, texts)


@lru_cache(maxsize=1)
def encoder(path: str, remembered: int = REMEMBERED) -> Encoder:
    """One encoder for all tasks of a worker process, so that it keeps what it has learnt."""
    return Encoder(path, remembered)


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, max_tokens: int, text_col: str = "text") -> DataFrame:
    """The documents' ids, each document ended by ``end_id`` and cut into pieces of at most ``max_tokens``.

    Rows of ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before
    the piece), ``length`` and ``ids``.  A null text is an empty one: one piece
    with the end id alone.
    """
    end = np.array([end_id], "<u4").tobytes()
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer_file, REMEMBERED_WHEN_PACKING)
        for batch in batches:
            rows: list[tuple] = []
            size = 0
            texts = own.encode_all(text.as_py() for text in batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), texts):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                    part = ids[at : at + 4 * max_tokens]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part))
                    size += len(part)
                if size >= OUTPUT_BYTES:
                    yield table(rows)
                    rows, size = [], 0
            if rows:
                yield table(rows)

    return docs.selectExpr("cast(doc_id as bigint) doc_id", f"`{text_col}`").mapInArrow(encode, schema)
