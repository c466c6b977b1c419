"""Removing byte passages that an earlier document holds already.

Every string of ``LENGTH`` bytes is filed under the smallest hash of the shorter
strings inside it, so equal strings are filed together wherever they stand.
Neighbouring strings mostly share that hash and travel as one run. Runs that
equal one of an earlier document repeat it as a whole. Where runs under one hash
differ, their strings are filed again under longer inner strings, which few other
texts share, and what still differs is compared string by string. Nothing is
grouped by document pairs, and no task holds more than sorted rows passing by."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.shingles import mix
from panelforge.llm.text_batches import by_bytes, flat_bytes
from panelforge.session import ship_package
from panelforge.sources.storage import fresh_folder

LENGTH = 50
# Lengths of the inner strings of the first and second filing.
INNER, LONGER_INNER = 16, 33
PART_BYTES = 2 << 20
BASE, OTHER_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


@lru_cache(4)
def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2 ** 64."""
    return tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, b, np.uint64)])) for b in (base, pow(base, -1, 1 << 64)))


class Strings:
    """Hashes of any strings inside some texts."""

    def __init__(self, data: np.ndarray, base: int = BASE) -> None:
        up, self.down = _powers(base, 1 << max(21, int(len(data)).bit_length()))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)])])

    def hashes(self, start, length) -> np.ndarray:
        return mix((self.sums[start + length] - self.sums[start]) * self.down[start])


def runs(texts: pa.Array, inner: int = INNER, chosen: pa.Array | None = None) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings filed under one hash: row of the text, first
    byte, number of strings, the hash, and a hash of the bytes they cover. All
    strings of the texts are filed, or those in each text's list of ``chosen``
    runs."""
    data, starts = flat_bytes(texts)
    if chosen is None:
        row, first = np.arange(len(texts)), np.zeros(len(texts), np.int64)
        count = np.maximum(np.diff(starts) - LENGTH + 1, 0)
    else:
        row = np.repeat(np.arange(len(texts)), np.diff(chosen.offsets.to_numpy()))
        first, count = (chosen.flatten().field(i).to_numpy() for i in (0, 1))
        order = np.lexsort([first, row])
        row, first, count = row[order], first[order], count[order]
    at = np.arange(count.sum()) + np.repeat(starts[row] + first - np.cumsum(count) + count, count)
    if not len(at):
        return tuple(np.zeros(0, np.int64) for _ in range(3)) + tuple(np.zeros(0, np.uint64) for _ in range(2))
    strings = Strings(data)
    least = strings.hashes(np.arange(len(data) - inner + 1), inner)
    width, wanted = 1, LENGTH - inner + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    key, row = least[at], np.repeat(row, count)
    new = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (row[1:] != row[:-1]) | (np.diff(at) != 1)]))
    n = np.diff(np.append(new, len(at)))
    first = at[new]
    return row[new], first - starts[row[new]], n, key[new], strings.hashes(first, n + LENGTH - 1)


RUNS = "key long, cover long, id long, first long, n long"


def _filer(inner: int):
    """Texts (``id``, ``text`` and perhaps ``runs``) to their runs."""

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in by_bytes(batch.column(1), PART_BYTES):
                part = batch.slice(begin, end - begin)
                row, first, n, key, cover = runs(part.column(1), inner, *part.columns[2:])
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(cover.view(np.int64)), part.column(0).take(pa.array(row)), pa.array(first), pa.array(n)], ["key", "cover", "id", "first", "n"])

    return filed


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs ordered by key, cover and id to those that repeat an earlier
    document (``open`` false) and those that may do so in part (true)."""
    kept = None  # rows of the last key, of which more may follow
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([kept, rows]) if kept is not None else rows
        key = rows.column(0).to_numpy()
        last = int(np.flatnonzero(key != key[-1])[-1]) + 1 if len(key) and key[0] != key[-1] else 0
        kept = rows.slice(last)
        if last:
            yield _told(rows.slice(0, last))
    if kept is not None and len(kept):
        yield _told(kept)


def _told(rows: pa.Table) -> pa.RecordBatch:
    key, cover, ids = (rows.column(i).to_numpy() for i in range(3))
    new_key = np.concatenate([[True], key[1:] != key[:-1]])
    new_cover = new_key | np.concatenate([[True], cover[1:] != cover[:-1]])
    of_key, of_cover = np.cumsum(new_key) - 1, np.cumsum(new_cover) - 1
    at = np.flatnonzero(new_key)
    shared = np.minimum.reduceat(ids, at) < np.maximum.reduceat(ids, at)
    covers = np.add.reduceat(new_cover.astype(np.int64), at)
    repeats = ids > ids[new_cover][of_cover]
    chosen = np.flatnonzero(repeats | (shared & (covers > 1))[of_key])
    return pa.RecordBatch.from_arrays([pa.array(ids[chosen]), rows.column(3).combine_chunks().take(pa.array(chosen)), rows.column(4).combine_chunks().take(pa.array(chosen)), pa.array(~repeats[chosen])], ["id", "first", "n", "open"])


def _single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strings of a document's open runs, each by itself, told apart by two
    hashes."""
    for batch in batches:
        for i in range(len(batch)):
            data, _ = flat_bytes(batch.column(1).slice(i, 1))
            first, n = (np.array([f[k] for f in batch.column(2)[i].as_py()], np.int64) for k in ("first", "n"))
            at = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
            one, two = (pa.array(Strings(data, base).hashes(at, LENGTH).view(np.int64)) for base in (BASE, OTHER_BASE))
            yield pa.RecordBatch.from_arrays([one, two, pa.array(np.full(len(at), batch.column(0)[i].as_py())), pa.array(at)], ["string", "other", "id", "first"])


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of strings ordered by their hashes and id, those that an earlier document
    holds."""
    string, earliest = (None, None), None
    for batch in batches:
        if not len(batch):
            continue
        one, two, ids = (batch.column(i).to_numpy() for i in range(3))
        new = np.concatenate([[(one[0], two[0]) != string], (one[1:] != one[:-1]) | (two[1:] != two[:-1])])
        first = np.append(earliest or 0, ids[new])[np.cumsum(new)]
        string, earliest = (one[-1], two[-1]), first[-1]
        late = np.flatnonzero(ids > first)
        yield pa.RecordBatch.from_arrays([pa.array(ids[late]), batch.column(3).take(pa.array(late)), pa.array(np.ones(len(late), np.int64))], ["id", "first", "n"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents without the bytes that their repeated strings cover."""
    for batch in batches:
        result = []
        for i in range(len(batch)):
            data, _ = flat_bytes(batch.column(1).slice(i, 1))
            depth = np.zeros(len(data) + 1, np.int64)
            for run in batch.column(2)[i].as_py() or []:
                depth[min(run["first"], len(data))] += 1
                depth[min(run["first"] + run["n"] + LENGTH - 1, len(data))] -= 1
            gone = np.cumsum(depth[:-1]) > 0
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            result.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
        columns = list(zip(*result)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, ``n_bytes`` of the text in UTF-8, ``n_removed``,
    ``n_spans`` (removed passages) and ``kept``, the remaining bytes.

    A byte goes if a string of 50 bytes around it also starts in a document with
    a smaller id. NULL counts as an empty text. Rows without an id are left out;
    rows that share an id are no copies of each other, and what repeats in one of
    them is removed from all at the same place."""
    ship_package(docs.sparkSession)
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def judged(filed: DataFrame) -> DataFrame:
        folder = fresh_folder(docs.sparkSession, "repeated-runs")
        ordered = filed.repartition("key").sortWithinPartitions("key", "cover", "id")
        ordered.mapInArrow(_compare, "id long, first long, n long, open boolean").write.parquet(folder)
        return docs.sparkSession.read.parquet(folder)

    def with_runs(found: DataFrame, how: str = "inner") -> DataFrame:
        by_text = found.groupBy("id").agg(F.collect_list(F.struct("first", "n")).alias("runs"))
        return texts.join(by_text, "id", how).select("id", "text", "runs")

    found = judged(texts.mapInArrow(_filer(INNER), RUNS))
    closer = judged(with_runs(found.where("open")).mapInArrow(_filer(LONGER_INNER), RUNS))
    single = with_runs(closer.where("open")).mapInArrow(_single, "string long, other long, id long, first long")
    met = single.repartition("string").sortWithinPartitions("string", "other", "id")
    again = met.mapInArrow(_later, "id long, first long, n long")
    gone = found.union(closer).where("not open").select("id", "first", "n").union(again)
    cut = with_runs(gone, "left")
    return cut.mapInArrow(_cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)
