"""Toxicity scores from character n-grams.

A linear classifier over the counts of hashed character n-grams. A word that a
clean text holds once may fill a toxic one, so an n-gram that occurs c times has
the value log2(1 + c). Each feature is scaled by its naive Bayes log-count ratio,
the log of how much more often labelled toxic texts hold the n-gram than others,
and a logistic regression on the scaled features sets the weights. It is fitted
on a bounded sample of labelled rows, and applied to whole texts everywhere."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.llm.text_batches import by_bytes
from panelforge.session import ship_package
from panelforge.sources.storage import cut_lineage

NGRAMS = (3, 4, 5)
BUCKET_BITS = 20
# Labelled texts used for fitting; more are left out by a hash of their id.
TRAINING_ROWS = 8_000
MAX_FEATURES = 5_000
MIN_TEXTS = 5
SMOOTHING = 4.0
RIDGE = 1.0
STEPS = 200
PART_BYTES = 2 << 20
PIECE_CHARS = 1 << 20


@dataclass
class Model:
    """``slot`` maps a bucket to its feature or -1; ``weights`` holds weight
    times log-count ratio of each feature."""

    slot: np.ndarray
    weights: np.ndarray
    bias: float


def text_pieces(texts: list[str | None]) -> Iterator[tuple[int, str]]:
    """(row, piece): lower-cased texts, long ones in overlapping pieces."""
    for row, text in enumerate(texts):
        text = (text or "").lower()
        for at in range(0, len(text), PIECE_CHARS):
            yield row, text[at : at + PIECE_CHARS + max(NGRAMS) - 1]


def ngram_hits(texts: list[str | None], slot: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, feature) pairs of the texts' n-grams and how often each
    occurs, as three arrays ordered by row. Without ``slot`` the features are the
    buckets themselves."""
    found, times, group, size = [], [], [], 0

    def flush() -> None:
        gap = "\0" * (max(NGRAMS) - 1)  # so that no n-gram holds two texts
        code = np.frombuffer((gap.join(t for _, t in group) + gap).encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum([len(t) + len(gap) for _, t in group])
        # What begins later in a piece is counted in the next one.
        counted = ends - [len(t) + len(gap) for _, t in group] + PIECE_CHARS
        rows = np.array([r for r, _ in group], np.int64)
        state = np.zeros(len(code) - len(gap), np.uint32)
        pairs = []
        for n in range(max(NGRAMS)):
            state = (state + code[n : n + len(state)]) * np.uint32(0x9E3779B1)
            state ^= state >> np.uint32(15)
            if n + 1 in NGRAMS:
                bucket = (state * np.uint32(0x85EBCA77) + np.uint32(n)) >> np.uint32(32 - BUCKET_BITS)
                feature = bucket if slot is None else slot[bucket]
                at = np.flatnonzero(code[: len(state)] != 0) if slot is None else np.flatnonzero(feature >= 0)
                at = at[code[at] != 0]
                piece = np.searchsorted(ends, at, "right")
                own = at < counted[piece]
                pairs.append(rows[piece[own]] << 32 | feature[at[own]].astype(np.int64))
        distinct, count = np.unique(np.concatenate(pairs), return_counts=True)
        found.append(distinct)
        times.append(count)

    for row, piece in text_pieces(texts):
        group.append((row, piece))
        size += len(piece)
        if size >= PIECE_CHARS:
            flush()
            group, size = [], 0
    if group:
        flush()
    pairs, counts = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (found, times))
    if max(map(len, (t or "" for t in texts)), default=0) > PIECE_CHARS // 2:
        # A text in several pieces may repeat features.
        order = np.argsort(pairs, kind="stable")
        pairs, first = np.unique(pairs[order], return_index=True)
        counts = np.add.reduceat(counts[order], first) if len(first) else counts
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def fit(rows: np.ndarray, features: np.ndarray, counts: np.ndarray, toxic: np.ndarray, ratio: np.ndarray) -> tuple[np.ndarray, float]:
    """Weight times log-count ratio of each feature, and the bias, from distinct
    (text, feature) pairs with their counts, the texts' labels and the features'
    ratios."""
    n = len(toxic)
    value = np.log2(1 + counts) * ratio[features]
    weight, bias = np.zeros(len(ratio)), prior(n, int(toxic.sum()))
    mean, square = np.zeros(len(ratio) + 1), np.zeros(len(ratio) + 1)
    for step in range(1, STEPS + 1):
        margin = bias + np.bincount(rows, value * weight[features], minlength=n)
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic
        slope = np.append(np.bincount(features, error[rows] * value, minlength=len(ratio)) + RIDGE * weight, error.sum()) / n
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        move = 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
        weight, bias = weight - move[:-1], float(bias - move[-1])
    return weight * ratio, bias


def prior(n: int, n_toxic: int) -> float:
    """Log odds of the smoothed share of toxic texts."""
    share = (n_toxic + 0.5) / (n + 1)
    return float(np.log(share / (1 - share)))


def _texts_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each label hold each n-gram bucket."""
    held = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in batches:
        for first, last in by_bytes(batch.column(0), PART_BYTES):
            part = batch.slice(first, last - first)
            row, bucket, _ = ngram_hits(part.column(0).to_pylist())
            toxic = part.column(1).to_numpy()[row] == 1
            for label in (0, 1):
                held[label] += np.bincount(bucket[toxic == label], minlength=1 << BUCKET_BITS)
    used = np.flatnonzero(held.sum(0))
    yield pa.RecordBatch.from_pydict({"bucket": used, "texts": held.sum(0)[used], "toxic": held[1][used]})


def choose_features(sample: DataFrame, n: int, n_toxic: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams that tell the labels apart best, and their
    log-count ratios. Counts are added up by bucket, so no task holds the n-grams
    of all texts."""
    held = sample.mapInArrow(_texts_by_bucket, "bucket long, texts long, toxic long").groupBy("bucket").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    # Smoothing follows the classes' sizes, so an unseen n-gram has ratio 0.
    clean = F.col("texts") - F.col("toxic")
    ratio = F.log((F.col("toxic") + SMOOTHING * n_toxic / n) / n_toxic) - F.log((clean + SMOOTHING * (n - n_toxic) / n) / (n - n_toxic))
    strength = F.abs(F.col("ratio")) * F.sqrt("texts")
    best = held.where(F.col("texts") >= MIN_TEXTS).withColumn("ratio", ratio).where("ratio <> 0").orderBy(strength.desc(), "bucket").limit(MAX_FEATURES)
    found = best.select("bucket", "ratio").toPandas()
    return found["bucket"].to_numpy(np.int64), found["ratio"].to_numpy(float)


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id", max_rows: int = TRAINING_ROWS) -> Model:
    """Fit on labelled texts, those of ``max_rows`` ids at most, chosen by a hash
    of the id. Rows with a NULL label are left out; NULL text is empty.

    The sample is stored and read twice: to choose the features, then to take
    only their counts to the task that sets the weights. With one class or no text
    the model scores every text with the smoothed share of toxic ones."""
    spark = labelled.sparkSession
    ship_package(spark)
    known = labelled.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
    ids = known.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(max_rows).withColumnRenamed("id", "chosen")
    sample = cut_lineage(known.join(F.broadcast(ids), F.col("id").eqNullSafe(F.col("chosen")), "left_semi").select("text", "label"))
    n, n_toxic = sample.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    slot = np.full(1 << BUCKET_BITS, -1, np.int32)
    buckets, ratio = choose_features(sample, n, n_toxic) if 0 < n_toxic < n else (np.zeros(0, np.int64), np.zeros(0))
    if not len(buckets):
        return Model(slot, np.zeros(1), prior(n, n_toxic))
    slot[buckets] = np.arange(len(buckets))
    shared = spark.sparkContext.broadcast(slot)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in by_bytes(batch.column(0), PART_BYTES):
                part = batch.slice(first, last - first)
                row, feature, times = ngram_hits(part.column(0).to_pylist(), shared.value)
                edge = np.searchsorted(row, np.arange(len(part) + 1))
                cut = lambda x: [x[a:b].astype(np.int32).tobytes() for a, b in zip(edge[:-1], edge[1:])]
                yield pa.RecordBatch.from_pydict({"features": pa.array(cut(feature), pa.binary()), "counts": pa.array(cut(times), pa.binary()), "label": part.column(1)})

    def fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, counts, labels = [], [], []
        for batch in batches:
            features += batch.column(0).to_pylist()
            counts += batch.column(1).to_pylist()
            labels.append(batch.column(2).to_numpy())
        row = np.repeat(np.arange(len(features)), [len(f) // 4 for f in features])
        weights, bias = fit(row, np.frombuffer(b"".join(features), np.int32), np.frombuffer(b"".join(counts), np.int32), np.concatenate(labels), ratio)
        yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()], "bias": [bias]})

    counted = sample.mapInArrow(count, "features binary, counts binary, label int").repartition(1)
    found = counted.mapInArrow(fit_sample, "weights binary, bias double").first()
    return Model(slot, np.frombuffer(found["weights"], np.float64), found["bias"])


def scores(texts: pa.Array, model: Model) -> np.ndarray:
    """Score of each text, by its n-grams and how often they occur."""
    row, feature, count = ngram_hits(texts.to_pylist(), model.slot)
    margin = model.bias + np.bincount(row, np.log2(1 + count) * model.weights[feature], minlength=len(texts))
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id and ``score`` from 0 to 1, higher where toxic is
    likelier, judged by the whole text. NULL and empty texts get the score of a
    text without known n-grams. Repeated rows stay repeated."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in by_bytes(batch.column(1), PART_BYTES):
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores(part.column(1), shared.value))], ["id", "score"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("score", T.DoubleType())])
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(score, schema).withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, model: Model, limit: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose score is below
    ``limit``. Rows are judged where they are, so nothing is shuffled."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in by_bytes(batch.column(place), PART_BYTES):
                part = batch.slice(first, last - first)
                yield part.filter(pa.array(scores(part.column(place), shared.value) < limit))

    return docs.mapInArrow(keep, docs.schema)
