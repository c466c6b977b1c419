"""Finding benchmark passages in training documents.

A positional inverted index holds where each benchmark word occurs in the
documents. For every window of a benchmark text the two rarest words, by their
counts over all documents, propose places: their position lists, each shifted
by the word's offset in the benchmark text, must meet. The places left are
compared word by word. Everything is made of DataFrame operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.sources.storage import fresh_folder

WINDOW = 13
# A document is contaminated if at least one word in this many was hit.
CONTAMINATED_ONE_IN = 20
BROADCAST_BYTES = 32 << 20
# Words are runs of digits, letters and characters beyond ASCII; this is what
# lies between them.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def written_words(text: Column) -> Column:
    """Words of a text as they are written."""
    return F.array_remove(F.split(text, BETWEEN_WORDS), "")


def words(text: Column) -> Column:
    """Words of a text, with A-Z (and no other letter) in lower case."""
    return written_words(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the
    body uses it."""
    return F.transform(F.array(value), body)[0]


def if_small(table: DataFrame) -> DataFrame:
    """``table``, marked for broadcast if its measured size allows it. A larger
    one is joined by shuffling both sides."""
    size = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(table) if (size or 0) <= BROADCAST_BYTES else table


def benchmark_words(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Distinct benchmark texts that hold a word: ``item_key`` (a checksum of the
    words), ``item_words`` and ``items``, the ids with this text."""
    listed = items.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("item_words"))
    keyed = listed.where(F.size("item_words") > 0).withColumn("item_key", F.md5(F.array_join("item_words", " ").cast("binary")))
    return keyed.groupBy("item_key").agg(F.first("item_words").alias("item_words"), F.collect_set("item").alias("items"))


def _stored(table: DataFrame, name: str) -> DataFrame:
    folder = fresh_folder(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def build_index(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Stored positional index: (``term``, ``doc``, ``pos``) for every
    occurrence in ``docs`` of a word of ``known`` (from ``benchmark_words``).

    Terms are folded to lower case in every alphabet, which only proposes a few
    places more than the exact comparison keeps."""
    spoken = known.select(F.explode("item_words").alias("w")).select(F.lower("w").alias("term")).distinct()
    spread = docs.select(F.col(id_col).alias("doc"), F.posexplode(written_words(F.col(text_col))).alias("pos", "w"))
    return _stored(spread.select(F.lower("w").alias("term"), "doc", "pos").join(if_small(spoken), "term"), "token-postings")


def rarest_terms(index: DataFrame, known: DataFrame, window: int = WINDOW) -> DataFrame:
    """Stored pairs of the two rarest words of each window: ``item_key``, and
    ``a`` and ``b``, each with the word's ``offset`` in the item and its ``term``.
    Both are the same in a window of one word. A word that no document holds is
    the rarest, so its windows propose nothing."""
    counts = index.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    placed = known.select("item_key", F.size("item_words").alias("size"), F.posexplode("item_words").alias("offset", "w"))
    placed = placed.withColumn("term", F.lower("w")).join(counts, "term", "left").fillna(0, "n")
    last = F.greatest(F.col("size") - window, F.lit(0))
    first = F.greatest(F.col("offset") - window + 1, F.lit(0))
    windows = placed.withColumn("start", F.explode(F.sequence(F.least(first, last), F.least(F.col("offset"), last))))
    ranked = windows.groupBy("item_key", "start").agg(F.array_sort(F.collect_list(F.struct("n", "offset", "term"))).alias("by_count"))
    word = lambda i: F.struct(F.col("by_count")[i]["offset"].alias("offset"), F.col("by_count")[i]["term"].alias("term"))
    pairs = ranked.select("item_key", word(0).alias("a"), F.when(F.size("by_count") > 1, word(F.least(F.size("by_count") - 1, F.lit(1)))).otherwise(word(0)).alias("b"))
    return _stored(pairs.distinct(), "rarest-terms")


def phrase_places(index: DataFrame, pairs: DataFrame) -> DataFrame:
    """(``doc``, ``item_key``, ``place``): where an item may lie in a document,
    ``place`` being the position of its first word. Covers every place where a
    whole window of the item occurs. ``pairs`` come from ``rarest_terms``."""
    anchors = pairs.select("item_key", (F.col("a") == F.col("b")).alias("single"), F.explode(F.array("a", "b")).alias("word"))
    anchors = anchors.groupBy("item_key", "word.offset", "word.term").agg(F.max("single").alias("single"))
    shifted = index.join(if_small(anchors), "term").withColumn("place", F.col("pos") - F.col("offset"))
    met = shifted.groupBy("doc", "item_key", "place").agg(F.min("offset").alias("a"), F.max("offset").alias("b"), F.max("single").alias("single"))
    return met.where((F.col("a") < F.col("b")) | F.col("single")).select("doc", "item_key", "place")


def near_matches(index: DataFrame, pairs: DataFrame, distance: int) -> DataFrame:
    """Proximity matches: distinct (``doc``, ``item_key``) where the two rarest
    words of one window occur in any order, at most ``distance`` words further
    apart or closer than in the item. ``pairs`` come from ``rarest_terms``."""
    sides = pairs.where("a != b").select("item_key", F.struct("a.offset", F.col("b.offset").alias("other")).alias("pair"), F.explode(F.array("a", "b")).alias("word"))
    sides = sides.select("item_key", "pair", "word.offset", "word.term")
    # Places within the distance of each other share one of two blocks.
    shifted = index.join(if_small(sides), "term").withColumn("place", F.col("pos") - F.col("offset"))
    block = F.floor(F.col("place") / (distance + 1))
    blocks = shifted.withColumn("block", F.explode(F.array(block, block + 1)))
    order = Window.partitionBy("doc", "item_key", "pair", "block").orderBy("place", "offset")
    before = lambda name: F.lag(name).over(order)
    other = (before("offset") != F.col("offset")) & (before("pos") != F.col("pos")) & (F.col("place") - before("place") <= distance)
    return blocks.withColumn("near", other).where("near").select("doc", "item_key").distinct()


def _hit_positions(text_words: Column, item_words: Column, place: Column, window: int) -> Column:
    """Positions in the document that an item's windows cover at one place."""
    equal = F.transform(item_words, lambda w, i: F.when(F.get(text_words, place + i) == w, "1").otherwise("0"))
    size = F.least(F.size(item_words), F.lit(window))
    starts = F.sequence(F.lit(0), F.size(item_words) - size)
    return let(
        F.array_join(equal, ""),
        lambda mask: F.flatten(
            F.transform(
                F.filter(starts, lambda s: F.substr(mask, s + 1, size) == F.repeat(F.lit("1"), size)),
                lambda s: F.sequence(place + s, place + s + size - 1),
            )
        ),
    )


def benchmark_hits(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside an occurrence of a
    window) and ``hit_items`` (sorted ids, as text, of items that occur).

    A window is ``window`` consecutive words of an item, or a shorter item as a
    whole. NULL and wordless texts have no words and no hits, on either side.
    Each row is judged by its own text, so repeated or NULL ids do no harm;
    items that share an id count as one, and an item without an id is not
    listed. Columns of ``docs`` with these names are replaced."""
    known = _stored(benchmark_words(items, item_id_col, item_text_col), "benchmark-words")
    index = build_index(docs, known, id_col, text_col)
    places = phrase_places(index, rarest_terms(index, known, window))
    # An item's words are sent to a document once, however many places it has.
    by_item = places.groupBy("doc", "item_key").agg(F.collect_list("place").alias("places")).join(if_small(known), "item_key")
    by_doc = by_item.groupBy("doc").agg(F.collect_list(F.struct("items", "item_words", "places")).alias("__places"))
    joined = docs.join(by_doc.withColumnRenamed("doc", "__doc"), F.col(id_col).eqNullSafe(F.col("__doc")), "left")

    def judge(text_words: Column) -> Column:
        hits = F.transform(F.coalesce("__places", F.array()), lambda p: F.struct(p["items"].alias("items"), F.flatten(F.transform(p["places"], lambda at: _hit_positions(text_words, p["item_words"], at, window))).alias("at")))
        return let(
            F.filter(hits, lambda h: F.size(h["at"]) > 0),
            lambda hit: F.struct(
                F.size(text_words).cast("long").alias("n_words"),
                F.size(F.array_distinct(F.flatten(hit["at"]))).cast("long").alias("n_hit"),
                F.array_sort(F.array_distinct(F.flatten(hit["items"]))).alias("hit_items"),
            ),
        )

    no_places = F.struct(
        F.size(written_words(F.coalesce(F.col(text_col), F.lit("")))).cast("long").alias("n_words"),
        F.lit(0).cast("long").alias("n_hit"),
        F.array().cast("array<string>").alias("hit_items"),
    )
    judged = joined.withColumn("__hits", F.when(F.col("__places").isNull(), no_places).otherwise(let(words(F.col(text_col)), judge)))
    return judged.withColumns({c: F.col(f"__hits.{c}") for c in ("n_words", "n_hit", "hit_items")}).drop("__doc", "__places", "__hits")


def contaminated(n_hit: Column, n_words: Column) -> Column:
    return (n_hit > 0) & (CONTAMINATED_ONE_IN * n_hit >= n_words)
