"""Encoding texts into the pieces of a SentencePiece model, and back.

The pieces that fit a text form a lattice. A forward pass keeps the best score
up to every position; a backward search from the end uses these scores as an
exact estimate of what is still to come, so it meets the segmentations in order
of their scores (A*). No piece crosses a place whose two characters occur next
to each other in no piece, so a text is cut there, equal parts are solved once,
and the best segmentations of the whole follow from those of the parts.

A byte-pair model merges pieces by rank and doesn't look for the best sum of
scores, so its own segmentation may be none of these. It is given beside them,
by the model's library, which likewise sees each part once."""

from __future__ import annotations

import heapq
import math
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.llm.text_batches import by_bytes, flat_bytes, slices
from panelforge.session import ship_package

PART_BYTES = 1 << 20
CACHED_PARTS = 600_000
SPACE = "▁"
_LATTICES: dict[bytes, Lattice] = {}


class Lattice:
    """Pieces of a model, with the best segmentations of parts seen so far.

    A byte-pair model ranks its pieces instead of giving probabilities; the
    score of a piece is the logarithm of its share under Zipf's law for that
    rank. Characters without a piece are spelled in bytes, at the cost of a
    piece beyond the last rank for each."""

    def __init__(self, model: bytes, n_best: int) -> None:
        import sentencepiece

        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.source, self.n_best = source, n_best
        text: list[bytes] = []
        self.pieces: dict[str, tuple[int, float]] = {}
        self.byte_ids = [0] * 256
        n = source.get_piece_size()
        for i in range(n):
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                text.append(bytes([int(piece[3:5], 16)]))
            elif source.is_control(i) or source.is_unknown(i) or source.is_unused(i):
                text.append(b"")
            else:
                self.pieces[piece.replace(SPACE, " ")] = (i, -math.log(i + 1))
                text.append(piece.replace(SPACE, " ").encode())
        self.spelled = pa.array(text, pa.large_binary())
        self.longest = max(map(len, self.pieces), default=1)
        # Pieces, and with None what longer pieces begin with.
        self.begun: dict[str, tuple[tuple[int], float] | None] = {p[:i]: None for p in self.pieces for i in range(1, len(p))}
        self.begun.update({p: ((i,), score) for p, (i, score) in self.pieces.items()})
        self.byte_score = -math.log(n + 1)
        letters = sorted({c for p in self.pieces for c in p})
        self.letter = np.zeros(0x110000, np.int16)
        self.letter[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.joined = np.zeros((len(letters) + 1, len(letters) + 1), bool)
        for p in self.pieces:
            at = self.letter[[ord(c) for c in p]]
            self.joined[at[:-1], at[1:]] = True
        # A character that joins no other, and how many ids it gives at the start
        # of a text. Behind it, the library treats a part as in the middle of a text.
        apart = ~(self.joined.any(0) | self.joined.any(1))
        self.barrier = next(chr(c) for c in range(1, 0xD800) if apart[self.letter[c]])
        self.skipped = len(source.encode(self.barrier))
        self.forget()

    def forget(self) -> None:
        """Empty the cache: the number of each part seen, and by number its best
        ids, their score, what the second best segmentation costs, and the ids
        that the model's library gives."""
        self.known: dict[bytes, int] = {}
        self.ids, self.begins = array("i"), array("q", [0])
        self.scores, self.losses = array("d"), array("d")
        self.own_ids, self.own_begins = array("i"), array("q", [0])

    def learn(self, parts: list[bytes]) -> np.ndarray:
        """Numbers of the parts in the cache, solving those not seen before."""
        if len(self.known) > CACHED_PARTS:
            self.forget()
        known = self.known
        new = [part.decode() for part in parts if part not in known]
        for part, own in zip(new, self.source.encode([self.barrier + part for part in new], num_threads=1)):
            found = self.best(part)
            known[part.encode()] = len(known)
            self.own_ids.extend(own[self.skipped :])
            self.own_begins.append(len(self.own_ids))
            self.ids.extend(found[0][1])
            self.begins.append(len(self.ids))
            self.scores.append(found[0][0])
            self.losses.append(found[0][0] - found[1][0] if len(found) > 1 else math.inf)
        return np.fromiter(map(known.__getitem__, parts), np.int64, len(parts))

    def best(self, part: str) -> list[tuple[float, tuple[int, ...]]]:
        """Up to ``n_best`` segmentations of a part, best first: (score, ids).
        Equal scores are ordered by where the last pieces begin."""
        size, longest, get = len(part), self.longest, self.begun.get
        ahead = [0.0] + [-math.inf] * size
        arcs: list[list[tuple[int, float, tuple[int, ...]]]] = [[] for _ in range(size + 1)]
        for start in range(size):
            for end in range(start + 1, min(size, start + longest) + 1):
                got = get(part[start:end], 0)
                if not got:
                    if got == 0:
                        break
                    continue
                arcs[end].append((start, got[1], got[0]))
                if ahead[start] + got[1] > ahead[end]:
                    ahead[end] = ahead[start] + got[1]
            if not get(part[start]):
                spelled = tuple(self.byte_ids[b] for b in part[start].encode())
                score = self.byte_score * len(spelled)
                arcs[start + 1].append((start, score, spelled))
                ahead[start + 1] = max(ahead[start + 1], ahead[start] + score)
        # Every estimate is the score of a whole segmentation, so no more of the
        # open ends are kept than segmentations are still wanted.
        found: list[tuple[float, tuple[int, ...]]] = []
        waiting = [(ahead[size], size, 0.0, ())]
        while waiting and len(found) < self.n_best:
            _, at, behind, ids = waiting.pop()
            if at == 0:
                found.append((behind, ids))
                continue
            for start, score, own in arcs[at]:
                score += behind
                waiting.append((ahead[start] + score, start, score, own + ids))
            waiting.sort()
            del waiting[: len(found) - self.n_best]
        return found

    def cuts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """UTF-8 bytes of the texts, where parts begin, and which of these
        begin a text. Every text begins with the space that the model adds."""
        whole = "".join(texts)
        code = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        letter = self.letter[code]
        width = 1 + (code > 0x7F) + (code > 0x7FF).astype(np.int64) + (code > 0xFFFF)
        at = np.cumsum(width) - width
        cut = np.ones(len(code), bool)
        cut[1:] = ~self.joined[letter[:-1], letter[1:]]
        firsts = np.cumsum([0] + [len(t) for t in texts[:-1]])
        cut[firsts] = True
        return np.frombuffer(whole.encode(), np.uint8), at[cut], np.cumsum(cut)[firsts] - 1

    def segment(self, texts: list[str | None]) -> tuple[list[list[tuple[float, np.ndarray]]], pa.ListArray]:
        """Up to ``n_best`` segmentations of each whole text: (score, ids); and
        the ids that the model's library gives it, none for an empty text."""
        data, cuts, firsts = self.cuts([" " + (t or "") for t in texts])
        parts = slices(data, cuts)
        numbers = self.learn(parts.dictionary.to_pylist())
        ids, begins = self.ids, np.frombuffer(self.begins, np.int64)
        sizes = np.diff(begins)[numbers]
        begins = begins[numbers]
        score, loss = (np.frombuffer(x, np.float64)[numbers] for x in (self.scores, self.losses))
        which = parts.indices.to_numpy()
        ends = np.append(firsts[1:], len(which))
        result = []
        for first, last in zip(firsts, ends):
            own = which[first:last]
            lengths = sizes[own]
            place = np.cumsum(lengths) - lengths
            best = np.frombuffer(ids, np.int32)[np.arange(lengths.sum()) + np.repeat(begins[own] - place, lengths)]
            total = float(score[own].sum())
            found = [(total, best)]
            if self.n_best > 1:
                found += self._runners_up(parts.dictionary, own, loss[own], total, best, place, lengths)
            result.append(found)
        begins = np.frombuffer(self.own_begins, np.int64)
        sizes = np.diff(begins)[numbers][which]
        sizes[firsts[[not t for t in texts]]] = 0
        place = np.concatenate([[0], np.cumsum(sizes)])
        own_ids = np.frombuffer(self.own_ids, np.int32)[np.arange(place[-1]) + np.repeat(begins[numbers][which] - place[:-1], sizes)]
        own_lists = pa.ListArray.from_arrays(place[np.append(firsts, len(which))].astype(np.int32), pa.array(own_ids))
        # The library takes this mark for a space, also where a text holds it.
        marked = [i for i, t in enumerate(texts) if t and SPACE in t]
        if marked:
            listed = own_lists.to_pylist()
            for i in marked:
                listed[i] = self.source.encode(texts[i], num_threads=1)
            own_lists = pa.array(listed, own_lists.type)
        return result, own_lists

    def _runners_up(self, names, own, loss, total, best, place, lengths):
        """The next best segmentations of a text. Only the parts whose second
        choice costs least can differ from the best one."""
        few = self.n_best - 1
        open_parts = np.argpartition(loss, few - 1)[:few] if len(loss) > few else np.arange(len(loss))
        changes: list[tuple[float, tuple]] = [(0.0, ())]
        for p in sorted(open_parts[np.isfinite(loss[open_parts])].tolist()):
            choices = self.best(names[int(own[p])].as_py().decode())
            changes = heapq.nsmallest(few + 1, [(c + choices[0][0] - s, done + ((p, ids),) * (j > 0)) for c, done in changes for j, (s, ids) in enumerate(choices)], key=lambda x: x[0])
        runners = []
        for cost, done in changes[1:]:
            built, at = [], 0
            for p, ids in done:
                built += [best[at : place[p]], np.array(ids, np.int32)]
                at = place[p] + lengths[p]
            runners.append((total - cost, np.concatenate([*built, best[at:]])))
        return runners

    def join(self, ids) -> str:
        """The text of a segmentation, without the space the model adds."""
        data, _ = flat_bytes(self.spelled.take(pa.array(ids, pa.int32())))
        return data[1:].tobytes().decode("utf-8", "replace")


def lattice(model: bytes, n_best: int) -> Lattice:
    """This worker's lattice for a model, with its cache."""
    key = model[:64] + len(model).to_bytes(8, "little") + bytes([n_best % 256])
    if key not in _LATTICES:
        _LATTICES.clear()
        _LATTICES[key] = Lattice(model, n_best)
    return _LATTICES[key]


def _model(df: DataFrame, path: str):
    ship_package(df.sparkSession)
    with open(path, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


IDS = T.ArrayType(T.IntegerType())
SEGMENTATIONS = T.ArrayType(T.StructType([T.StructField("score", T.DoubleType()), T.StructField("ids", IDS)]))


def _listed(found: list[list[tuple[float, np.ndarray]]]) -> pa.ListArray:
    """The segmentations of some texts as a column."""
    flat = [x for f in found for x in f]
    ids = pa.ListArray.from_arrays(np.cumsum([0] + [len(i) for _, i in flat]).astype(np.int32), pa.array(np.concatenate([i for _, i in flat])))
    rows = pa.StructArray.from_arrays([pa.array([s for s, _ in flat]), ids], ["score", "ids"])
    return pa.ListArray.from_arrays(np.cumsum([0] + [len(f) for f in found]).astype(np.int32), rows)


def encode_pieces(docs: DataFrame, model_file: str, n_best: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, ``ids`` as the model's library gives them, and
    ``segmentations``, up to ``n_best`` of the whole text, best first, each with
    its score and piece ids. NULL counts as an empty text, which has no ids, and
    the model's leading space as its one segmentation. The library reads a
    literal U+2581 as a space; the segmentations keep it. Repeated rows stay
    repeated; a text with fewer segmentations has them all."""
    model = _model(docs, model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = lattice(model.value, n_best)
        for batch in batches:
            for first, last in by_bytes(batch.column(1), PART_BYTES):
                part = batch.slice(first, last - first)
                found, ids = own.segment(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), ids, _listed(found)], ["id", "ids", "segmentations"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("ids", IDS), T.StructField("segmentations", SEGMENTATIONS)])
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def decode_pieces(encoded: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Per row: its id and the ``text`` that its piece ids spell; NULL ids give
    a NULL text."""
    model = _model(encoded, model_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = lattice(model.value, 1)
        for batch in batches:
            texts = [None if ids is None else own.join(ids) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    schema = T.StructType([T.StructField("id", encoded.schema[id_col].dataType), T.StructField("text", T.StringType())])
    return encoded.select(F.col(id_col), F.col(ids_col)).mapInArrow(decode, schema).withColumnRenamed("id", id_col)


def check_segmentations(docs: DataFrame, model_file: str, n_best: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode, decode and compare in one pass. Per row: its id, ``ids`` and
    ``segmentations`` as ``encode_pieces`` gives them, and ``exact``: whether each
    of them spells the text again."""
    model = _model(docs, model_file)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = lattice(model.value, n_best)
        for batch in batches:
            for first, last in by_bytes(batch.column(1), PART_BYTES):
                part = batch.slice(first, last - first)
                texts = part.column(1).to_pylist()
                found, ids = own.segment(texts)
                exact = [all(own.join(i) == (t or "") for _, i in f) for t, f in zip(texts, found)]
                yield pa.RecordBatch.from_arrays([part.column(0), ids, _listed(found), pa.array(exact, pa.bool_())], ["id", "ids", "segmentations", "exact"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("ids", IDS), T.StructField("segmentations", SEGMENTATIONS), T.StructField("exact", T.BooleanType())])
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(check, schema).withColumnRenamed("id", id_col)
