"""Word shingles of texts as numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from panelforge.llm.text_batches import WHITESPACE, by_bytes, flat_bytes

SHINGLE_WORDS = 5


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, one text after the other and ascending
    within each, as 64-bit hashes, and where each text begins (with the end).

    Words lie between ASCII white space and A-Z count as lower case. A text with
    fewer words is one shingle; one without words has none."""
    data, starts = flat_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    space = WHITESPACE[data]
    first = ~space
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    first[1:] &= space[:-1] | edge[1:-1]
    begin = np.flatnonzero(first)
    if not len(begin):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    # Each byte weighs by its place in the word; white space weighs nothing.
    small = data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))
    place = np.arange(begin[0], len(data)) - np.repeat(begin, np.diff(np.append(begin, len(data))))
    power = np.cumprod(np.full(int(place.max()) + 1, 0x9E3779B97F4A7C15, np.uint64))
    value = np.zeros(len(data), np.uint64)
    value[begin[0] :] = (small[begin[0] :].astype(np.uint64) + np.uint64(1)) * power[place]
    value[space] = 0
    word = mix(np.add.reduceat(value, begin))
    edge = np.searchsorted(begin, starts)
    count = np.diff(edge)
    row = np.repeat(np.arange(len(texts)), count)
    state, left = np.zeros(len(word), np.uint64), np.repeat(edge[1:], count) - np.arange(len(word))
    for i in range(words):
        ahead = np.zeros(len(word), np.uint64)
        ahead[: len(word) - i] = word[i:]
        state = mix(state * np.uint64(3) + np.where(left > i, ahead, np.uint64(0)) + np.uint64(i))
    keep = (left >= words) | ((np.arange(len(word)) == edge[row]) & (count[row] < words))
    row, state = row[keep], state[keep]
    order = np.lexsort((state, row))
    row, state = row[order], state[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (state[1:] != state[:-1])
    row, state = row[new], state[new]
    return state, np.searchsorted(row, np.arange(len(texts) + 1))


def shingle_sets_of_many(texts: pa.Array, part_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``shingle_sets``, a part of the texts after the other, so that little
    more than the sets is held at once."""
    found = [shingle_sets(texts.slice(first, last - first)) for first, last in by_bytes(texts, part_bytes)]
    hashes = np.concatenate([h for h, _ in found]) if found else np.zeros(0, np.uint64)
    return hashes, np.concatenate([[0], np.cumsum(np.concatenate([np.diff(e) for _, e in found] or [[]]))]).astype(np.int64)
