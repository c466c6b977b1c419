"""Turning texts into fill-in-the-middle examples.

A text is a sequence of units, here lines. It is cut at two places between
units into prefix, middle and suffix, and these are reordered, so that a model
that reads from left to right learns to write the middle last. One match of a
repeated group over the whole text keeps the end of every repetition: their
number and both cuts are read from it directly. What was drawn for a document
depends on its id and a seed alone, so reruns and other partitionings give the
same examples."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.session import ship_package

LINES = r"[^\n]*\n|[^\n]+"
PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
CUTS = "n bigint, first bigint, second bigint"


def draws(id_col: str, seed: int) -> list[Column]:
    """Four whole numbers below 2 ** 32 for a document."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def _cutter(unit: str):
    """Units of each text, and the ends in characters of as many units as two
    draws select."""

    def cut(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
        import regex

        units = regex.compile(f"({unit})*")
        n, first, second = [], [], []
        for text, *drawn in zip(texts, one.to_pylist(), other.to_pylist()):
            found = units.fullmatch(text.as_py())
            if found is None:
                raise ValueError(f"a text is not a sequence of {unit}")
            ends = found.ends(1)
            a, b = sorted(d % (len(ends) + 1) for d in drawn)
            n.append(len(ends))
            first.append(ends[a - 1] if a else 0)
            second.append(ends[b - 1] if b else 0)
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (n, first, second)], ["n", "first", "second"])

    return F.arrow_udf(cut, CUTS)


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50, unit: str = LINES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, ``n`` units, ``form``, ``prefix_chars``,
    ``middle_chars`` and the example, ``output``.

    About ``percent`` of the texts are reordered. Of these about ``suffix_first``
    percent have the form 'spm' (suffix, prefix, middle), the others 'psm'. The
    rest, empty texts and those that hold one of the marks stay as they are: their
    form is 'plain' and the two lengths are NULL. ``unit`` is a pattern whose
    repetitions make up any text.

    NULL counts as an empty text. Repeated rows give repeated examples; rows
    without an id share their draws. Other columns of ``docs`` are not read, so
    their names can't clash."""
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    given = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.array(*draws(id_col, seed)).alias("drawn"))
    cut = given.withColumn("cut", _cutter(unit)("text", F.col("drawn")[0], F.col("drawn")[1]))
    marked = F.lit(False)
    for mark in MARKS:
        marked |= F.contains("text", F.lit(mark))
    plain = (F.col("text") == "") | marked | (F.col("drawn")[2] % 100 >= percent)
    form = F.when(plain, "plain").when(F.col("drawn")[3] % 100 < suffix_first, "spm").otherwise("psm")
    a, b = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix, middle = F.substr("text", F.lit(1), a), F.substr("text", a + 1, b - a)
    suffix = F.substr("text", b + 1)
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    moved = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        F.col("id").alias(id_col), F.col("cut.n").alias("n"), "form",
        F.when(moved, F.col("cut.first")).alias("prefix_chars"),
        F.when(moved, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        output.alias("output"),
    )


def restore(output: Column, form: Column) -> Column:
    """The text that an example was made of."""
    psm = F.regexp_replace(output, F.lit(f"(?s)^{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)"), F.lit("$1$3$2"))
    spm = F.regexp_replace(output, F.lit(f"(?s)^{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)"), F.lit("$2$3$1"))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
