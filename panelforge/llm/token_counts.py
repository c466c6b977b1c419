"""Counting tokens without keeping them.

Each Arrow batch is taken in parts of similar byte size. A part is cut at
places that no token crosses, equal pieces are encoded once, and only their
lengths are kept, in a bounded cache that later batches of the same Python
worker use again."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.llm.text_batches import by_bytes, flat_bytes, safe_starts, slices
from panelforge.session import ship_package

PART_BYTES = 8 << 20
CACHED_PIECES = 1_000_000
_LENGTHS: dict[str, tuple] = {}


def piece_lengths(definition: str):
    """The tokenizer and this worker's cache of token counts for it."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if definition not in _LENGTHS:
        _LENGTHS.clear()
        _LENGTHS[definition] = (Tokenizer.from_str(definition), {})
    return _LENGTHS[definition]


def text_lengths(texts: pa.Array, definition: str) -> np.ndarray:
    """Tokens of each text; NULL has none. A text that may hold a special
    token is encoded whole, since such a token changes what surrounds it."""
    tokenizer, known = piece_lengths(definition)
    data, starts = flat_bytes(texts)
    counts = np.zeros(len(texts), np.int64)
    if len(data):
        cuts = safe_starts(data, starts)
        pieces = slices(data, cuts)
        names = pieces.dictionary.to_pylist()
        new = [x for x in names if x not in known]
        if len(known) + len(new) > CACHED_PIECES:
            known.clear()
            new = names
        for at in range(0, len(new), 20_000):
            part = new[at : at + 20_000]
            encoded = tokenizer.encode_batch_fast([x.decode() for x in part], add_special_tokens=False)
            known.update(zip(part, map(len, encoded)))
        lengths = np.fromiter(map(known.__getitem__, names), np.int64, len(names))
        total = np.concatenate([[0], np.cumsum(lengths[pieces.indices.to_numpy()])])
        at = np.searchsorted(cuts, starts)
        counts = total[at[1:]] - total[at[:-1]]
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    for content in special:
        for i in np.flatnonzero(pc.match_substring(texts, content).fill_null(False).to_numpy(zero_copy_only=False)):
            counts[i] = len(tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False))
    return counts


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, ``n_bytes`` (UTF-8) and ``n_tokens`` of the text.

    ``tokenizer_file`` is a definition of the tokenizers library, read once on
    the driver. Special tokens written out in a text count as the library
    counts them by default; none are added. Every input row gives one output
    row: repeated rows stay repeated, NULL or empty text counts 0."""
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in by_bytes(batch.column(1), PART_BYTES):
                part = batch.slice(first, last - first)
                size = pc.binary_length(part.column(1)).cast(pa.int64()).fill_null(0)
                counts = pa.array(text_lengths(part.column(1), definition.value))
                yield pa.RecordBatch.from_arrays([part.column(0), size, counts], ["id", "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("id", kind), T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    counted = docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(count, schema)
    return counted.withColumnRenamed("id", id_col)
