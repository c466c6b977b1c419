"""Token ids in compressed files.

Documents are ordered by id, encoded, and stored in segments of whole
documents. The ids of a segment are cut into blocks that are coded apart: each
starts anew, has a checksum and can be read alone. An arithmetic coder gives
every id its share of a mixture of three predictions: how often the id occurs in
the segment (order 0), and the ids that last followed the one (order 1) and the
two ids before it (order 2). The weights follow how often each was right so far.

All blocks of a segment are coded side by side, one id of each at a time, in
NumPy arrays. A segment is a row of a Parquet table, so any store that Spark
reaches can hold the files."""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.llm.text_batches import by_bytes, flat_bytes, safe_starts, slices
from panelforge.session import ship_package

BLOCK_IDS = 1024
SEGMENT_IDS = 1 << 20
PART_BYTES = 4 << 20
CACHED_PIECES = 600_000
# Order-0 counts are scaled to about this sum; a prediction weighs up to 8 times it.
COUNT_SUM = 1 << 20
TABLE_BITS = 11
WORD = np.uint64(32)
LOW_WORD = np.uint64(0xFFFFFFFF)

_ENCODERS: dict[str, Encoder] = {}


class Encoder:
    """A tokenizer with a cache of the ids of pieces seen so far."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.begins = array("I"), array("q", [0])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text; NULL has none. A text that may hold a special token
        is encoded whole."""
        data, starts = flat_bytes(texts)
        if not len(data):
            return [np.zeros(0, np.uint32)] * len(texts)
        cuts = safe_starts(data, starts)
        pieces = slices(data, cuts)
        names = pieces.dictionary.to_pylist()
        if len(self.known) > CACHED_PIECES:
            self.forget()
        new = [x for x in names if x not in self.known]
        for at in range(0, len(new), 20_000):
            part = new[at : at + 20_000]
            for name, found in zip(part, self.tokenizer.encode_batch_fast([x.decode() for x in part], add_special_tokens=False)):
                self.known[name] = len(self.known)
                self.ids.extend(found.ids)
                self.begins.append(len(self.ids))
        number = np.fromiter(map(self.known.__getitem__, names), np.int64, len(names))[pieces.indices.to_numpy()]
        begins = np.frombuffer(self.begins, np.int64)
        sizes = np.diff(begins)[number]
        place = np.concatenate([[0], np.cumsum(sizes)])
        ids = np.frombuffer(self.ids, np.uint32)[np.arange(place[-1]) + np.repeat(begins[number] - place[:-1], sizes)]
        edge = place[np.searchsorted(cuts, starts)]
        result = [ids[a:b] for a, b in zip(edge[:-1], edge[1:])]
        for content in self.special:
            for i in np.flatnonzero(pc.match_substring(texts, content).fill_null(False).to_numpy(zero_copy_only=False)):
                result[i] = np.array(self.tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False).ids, np.uint32)
        return result


class Mixture:
    """Predictions for the next id of every block of a segment, as intervals of
    whole numbers. Ids are given by their number in the segment's table."""

    def __init__(self, counts: np.ndarray, blocks: int) -> None:
        self.counts = counts.astype(np.int64)
        self.below = np.concatenate([[0], np.cumsum(self.counts)])
        self.sum = int(self.below[-1])
        self.row = np.arange(blocks) << TABLE_BITS
        self.last = [np.full(blocks << TABLE_BITS, -1, np.int32) for _ in (1, 2)]
        self.right = [np.ones(blocks, np.int64) for _ in (1, 2)]
        self.wrong = [np.full(blocks, 2, np.int64) for _ in (1, 2)]
        self.before = [np.zeros(blocks, np.int64) for _ in (1, 2)]

    def predict(self) -> None:
        a, b = self.before
        mask = (1 << TABLE_BITS) - 1
        self.slots = [self.row + (a * 0x9E37 >> 3 & mask), self.row + ((a * 0x9E3779B1 + b * 0x85EBCA6B) >> 9 & mask)]
        self.guess = [t[s] for t, s in zip(self.last, self.slots)]
        self.mass = [np.where(g < 0, 0, self.sum * np.minimum(r, 8 * w) // w) for g, r, w in zip(self.guess, self.right, self.wrong)]
        self.total = self.sum + self.mass[0] + self.mass[1]

    def interval(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the share of each id begins, and its size."""
        low, size = self.below[x], self.counts[x]
        for guess, mass in zip(self.guess, self.mass):
            low = low + mass * (guess < x)
            size = size + mass * (guess == x)
        return low, size

    def find(self, target: np.ndarray) -> np.ndarray:
        """The ids whose shares hold the targets."""
        rest, hit = target, np.full(len(target), -1)
        for guess in self.guess:
            low, size = self.interval(np.maximum(guess, 0))
            hit = np.where((guess >= 0) & (low <= target) & (target < low + size), guess, hit)
        for guess, mass in zip(self.guess, self.mass):
            low, size = self.interval(np.maximum(guess, 0))
            rest = rest - mass * (target >= low + size)
        return np.where(hit >= 0, hit, np.searchsorted(self.below, rest, "right") - 1)

    def learn(self, x: np.ndarray) -> None:
        for i in (0, 1):
            told = self.guess[i] >= 0
            self.right[i] += told & (self.guess[i] == x)
            self.wrong[i] += told & (self.guess[i] != x)
            self.last[i][self.slots[i]] = x
        self.before = [x.astype(np.int64), self.before[0]]


def _renew(low: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which coders must move on by a word, and their widths before that. Where
    the upper word is still open, the width ends at its border."""
    short = width <= LOW_WORD
    open_word = short & ((low ^ (low + width - np.uint64(1))) >> WORD != 0)
    return short, np.where(open_word, (~low + np.uint64(1)) & LOW_WORD, width)


def compress(ids: np.ndarray) -> dict:
    """A segment's ids as its table of ids and counts, and the coded blocks."""
    symbols, x, counts = np.unique(ids, return_inverse=True, return_counts=True)
    counts = np.maximum(1, counts * COUNT_SUM // max(len(ids), COUNT_SUM))
    length = min(BLOCK_IDS, len(ids))
    blocks = -(-len(ids) // length)
    # The last block is filled up with its last id.
    x = np.pad(x, (0, blocks * length - len(x)), "edge").reshape(blocks, length)
    model = Mixture(counts, blocks)
    low, width = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    words, used = np.zeros((blocks, length + 2), np.uint32), np.zeros(blocks, np.int64)
    for step in np.ascontiguousarray(x.T):
        short, width = _renew(low, width)
        at = np.flatnonzero(short)
        words[at, used[at]] = low[at] >> WORD
        used[at] += 1
        low[at] <<= WORD
        width[at] <<= WORD
        model.predict()
        begin, size = model.interval(step)
        unit = width // model.total.astype(np.uint64)
        low += unit * begin.astype(np.uint64)
        width = unit * size.astype(np.uint64)
        model.learn(step)
    for shift in (WORD, np.uint64(0)):
        words[np.arange(blocks), used] = low >> shift & LOW_WORD
        used += 1
    sums = [zlib.crc32(ids[i : i + length].astype("<u4").tobytes()) for i in range(0, len(ids), length)]
    table = zlib.compress(np.stack([np.diff(symbols, prepend=0), counts]).astype("<u4").tobytes())
    return {"n_ids": len(ids), "table": table, "sizes": used.astype("<u4").tobytes(), "sums": np.array(sums, "<u4").tobytes(), "words": words[np.arange(length + 2) < used[:, None]].astype("<u4").tobytes()}


def expand(segment: dict) -> np.ndarray:
    """The ids of a segment. A block that doesn't match its checksum is an error."""
    table = np.frombuffer(zlib.decompress(segment["table"]), "<u4").reshape(2, -1)
    symbols, n = np.cumsum(table[0], dtype=np.uint32), segment["n_ids"]
    sizes, length = np.frombuffer(segment["sizes"], "<u4").astype(np.int64), min(BLOCK_IDS, n)
    blocks = len(sizes)
    words = np.append(np.frombuffer(segment["words"], "<u4"), [0, 0]).astype(np.uint64)
    next_word = np.cumsum(sizes) - sizes
    model = Mixture(table[1], blocks)
    low, width = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    code = words[next_word] << WORD | words[next_word + 1]
    next_word += 2
    out = np.empty((length, blocks), np.int64)
    for i in range(length):
        short, width = _renew(low, width)
        at = np.flatnonzero(short)
        code[at] = code[at] << WORD | words[np.minimum(next_word[at], len(words) - 1)]
        next_word[at] += 1
        low[at] <<= WORD
        width[at] <<= WORD
        model.predict()
        unit = width // model.total.astype(np.uint64)
        # Damaged words may point beyond the last share.
        target = np.minimum((code - low) // unit, (model.total - 1).astype(np.uint64)).astype(np.int64)
        out[i] = model.find(target)
        begin, size = model.interval(out[i])
        low += unit * begin.astype(np.uint64)
        width = unit * size.astype(np.uint64)
        model.learn(out[i])
    ids = symbols[out.T.ravel()[:n]]
    sums = [zlib.crc32(ids[i : i + length].astype("<u4").tobytes()) for i in range(0, n, length)]
    if sums != np.frombuffer(segment["sums"], "<u4").tolist():
        raise ValueError("a block of token ids is damaged")
    return ids


SEGMENT = "shard int, number int, docs array<bigint>, lengths array<bigint>, n_ids bigint, table binary, sizes binary, sums binary, words binary"


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode the whole texts and write their ids to a new folder ``path``, in
    ascending order of document id, ``end_id`` after each document.

    NULL and empty texts have the end id only. Rows without a document id come
    first; repeated ids stay repeated, ordered by text."""
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if definition.value not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[definition.value] = Encoder(definition.value)
        names, parts, waiting, number, shard = [], [], 0, 0, 0

        def segment() -> pa.RecordBatch:
            row = {"shard": shard, "number": number, "docs": names, "lengths": [len(p) for p in parts], **compress(np.concatenate(parts))}
            return pa.RecordBatch.from_pydict({k: pa.array([v], {"shard": pa.int32(), "number": pa.int32(), "docs": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64())}.get(k)) for k, v in row.items()})

        for batch in batches:
            for first, last in by_bytes(batch.column(1), PART_BYTES):
                part = batch.slice(first, last - first)
                shard = part.column(2)[0].as_py()
                for name, ids in zip(part.column(0).to_pylist(), _ENCODERS[definition.value].encode(part.column(1))):
                    names.append(name)
                    parts.append(np.append(ids, np.uint32(end_id)))
                    waiting += len(parts[-1])
                    if waiting >= SEGMENT_IDS:
                        yield segment()
                        names, parts, waiting, number = [], [], 0, number + 1
        if parts:
            yield segment()

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.withColumn("shard", F.spark_partition_id()).mapInArrow(write, SEGMENT).write.parquet(path)


def read_token_files(spark, path: str, body, fields: T.StructType | str) -> DataFrame:
    """Decode the segments below ``path``. ``body(docs, ids, ends)`` gets the
    document ids of a segment, all its token ids and where each document ends,
    and returns columns with a value for each document. The result has
    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and the
    ``fields`` of these columns."""
    ship_package(spark)
    stored = spark.read.schema(SEGMENT).parquet(path)
    # Shards are as many as tasks wrote them; their totals are few.
    totals = stored.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    ahead = totals.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shard_start"))
    within = stored.select("shard", "number", (F.sum("n_ids").over(Window.partitionBy("shard").orderBy("number")) - F.col("n_ids")).alias("segment_start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, ends = expand(row), np.cumsum(row["lengths"])
                own = {"shard": [row["shard"]] * len(ends), "number": [row["number"]] * len(ends), "doc_id": pa.array(row["docs"], pa.int64()), "place": ends - row["lengths"], "n_tokens": row["lengths"]}
                own |= body(row["docs"], ids, ends)
                yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.int32()) if k in ("shard", "number") else v for k, v in own.items()})

    more = T.StructType.fromDDL(fields) if isinstance(fields, str) else fields
    schema = T.StructType([*T.StructType.fromDDL("shard int, number int, doc_id bigint, place bigint, n_tokens bigint").fields, *more.fields])
    found = stored.mapInArrow(read, schema).join(within, ["shard", "number"]).join(ahead, "shard")
    return found.select("doc_id", (F.col("shard_start") + F.col("segment_start") + F.col("place")).alias("start"), "n_tokens", *more.names)


def checksums(docs, ids: np.ndarray, ends: np.ndarray) -> dict:
    """Checksum of each document's ids as little-endian 32-bit numbers."""
    data = memoryview(ids.astype("<u4").tobytes())
    return {"ids_crc32": [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip([0, *ends[:-1]], ends)]}
