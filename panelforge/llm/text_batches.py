"""Arrow text columns as flat arrays.

Python stages of this package receive Arrow record batches. These helpers cut
a batch into parts of bounded size and find places where a text may be split
without changing how a tokenizer splits it, so memory stays bounded whatever
the length of a single text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITESPACE = np.zeros(256, bool)
WHITESPACE[[9, 10, 11, 12, 13, 32]] = True
LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = True
# First bytes of UTF-8 characters that may be white space beyond ASCII.
_MAYBE_SPACE = np.zeros(256, bool)
_MAYBE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True
_MAYBE_SPACE |= WHITESPACE
_MAYBE_SPACE[28:32] = True


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and the start of each text in it
    (with the end of the last). NULL counts as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or starts[0] == starts[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[starts[0] : starts[-1]]
    return data, starts - starts[0]


def by_bytes(column: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes of text each; a longer text is a
    range of its own."""
    _, starts = flat_bytes(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(starts, starts[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last
        first = last


def safe_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Positions where the texts may be cut without changing their tokens,
    text starts included.

    Holds for tokenizers that first split text into runs of letters, digits
    or other characters, each with at most one leading space: a cut lies
    before the last white space of a run, or where ASCII letters end."""
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        ascii_next = data[1:] < 128
        cut[1:-1] = LETTER[data[:-1]] & ~LETTER[data[1:]] & ascii_next
        cut[:-2] |= WHITESPACE[data[:-1]] & ~_MAYBE_SPACE[data[1:]]
    cut[starts] = True
    cut[-1] = False
    return np.flatnonzero(cut)


def slices(data: np.ndarray, cuts: np.ndarray) -> pa.DictionaryArray:
    """The strings between consecutive cuts, dictionary-encoded."""
    ends = np.append(cuts, len(data)).astype(np.int64)
    array = pa.Array.from_buffers(pa.large_binary(), len(cuts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    return array.dictionary_encode()
