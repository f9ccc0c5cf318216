"""Works through long texts in parts, so that a task's memory doesn't grow with its longest text."""

from __future__ import annotations

import re
from collections.abc import Iterator

PART_BYTES = 1 << 21
WHITE = re.compile(rb"[\x20\x09-\x0D]")


def overlapping_parts(text: bytes, overlap: int) -> Iterator[tuple[int, bytes]]:
    """The text in parts of about ``PART_BYTES``, each with the number of its first word, from 0.

    Parts are cut between words and begin with the last ``overlap`` words of the
    part before.  So every run of ``overlap`` + 1 words lies in exactly one part.
    A text with fewer words is one part, and so is an empty one.
    """
    start, first, cut = 0, 0, WHITE.search(text, PART_BYTES)
    while cut:
        words = text[start : cut.start()].rsplit(None, overlap)
        if len(words) > overlap:
            yield first, text[start : cut.start()]
            start += len(words[0])
            first += len(words[0].split())
        cut = WHITE.search(text, cut.start() + PART_BYTES)
    if not start or len(text[start:].split(None, overlap)) > overlap:
        yield first, text[start:]
