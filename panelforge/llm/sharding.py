"""Dividing a corpus into shards that all hold its mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked. A row's rank
as a fraction of its source's size says where it belongs in the whole: sorting
all rows by it spreads every source evenly, and cutting that order into equal
parts gives shards whose sizes differ by one row at most.

Ranks come from two sorts by range. A sorted table is stored with the partition
and place of each row, and a row's rank is its place plus the rows of the
partitions before it. So no source is gathered in one task, however large."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.sources.storage import fresh_folder

LOCAL_BITS = 33  # of monotonically_increasing_id: the row within its partition


def _stored(df: DataFrame, label: str) -> DataFrame:
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def ordered_places(df: DataFrame, order: list[Column], label: str = "ordered") -> DataFrame:
    """All rows in sorted order with their ``place`` in it, from 0, stored."""
    place = F.monotonically_increasing_id()
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = _stored(ranged.withColumns({"part": F.shiftright(place, LOCAL_BITS), "local": place.bitwiseAND((1 << LOCAL_BITS) - 1)}), label)
    # One row for each partition, so this window is small.
    sizes = ranged.groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
    ahead = sizes.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("ahead"))
    return ranged.join(ahead, "part").withColumn("place", F.col("ahead") + F.col("local")).drop("part", "local", "ahead")


def assign_shards(docs: DataFrame, shards: int, seed: int = 0, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """``row``, all columns of ``docs`` in one struct, with its ``shard`` from 0
    and ``slot``, its place there, gapless from 0.

    Shard sizes differ by one row at most, and each shard holds of every source
    its share of the whole, give or take a row or two. The same rows always get the
    same places, whatever the files and partitions they come from; equal rows
    are interchangeable. NULL sources count as one source, and NULL ids as equal
    ids. An empty table gives an empty result."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    key, source = F.col(f"row.{id_col}"), F.col(f"row.{source_col}")
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    # The hash of the whole row tells rows of one id apart. The last column only
    # divides equal rows among tasks.
    shuffled = rows.select("row", source.alias("source"), F.xxhash64(F.lit(seed), key).alias("draw"), F.xxhash64("row").alias("own"), F.monotonically_increasing_id().alias("copy"))
    ranked = ordered_places(shuffled, [F.col(c) for c in ("source", "draw", "own", "copy")], "shards-by-source")
    size = ranked.groupBy("source").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"))
    share = (F.col("place") - F.col("first") + 0.5) / F.col("rows")
    known = ranked.join(size.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    mixed = ordered_places(known.select("row", "source", share.alias("share")), [F.col("share"), F.col("source")], "shards-mixed")
    total = mixed.agg(F.count(F.lit(1)).alias("total"))
    shard = F.expr(f"place * {shards} div total")
    begin = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    placed = mixed.join(F.broadcast(total)).withColumn("shard", shard)
    return placed.select("row", F.col("shard").cast("int").alias("shard"), (F.col("place") - begin).alias("slot"))


def write_shards(docs: DataFrame, shards: int, path: str, seed: int = 0, id_col: str = "doc_id", source_col: str = "source") -> None:
    """Write ``docs`` to a new folder ``path``, one folder ``shard=N`` for each
    shard, with ``slot`` beside the columns of ``docs``, which may therefore not
    have a column of either name. Within a file, rows are in order of their
    slots."""
    taken = {"shard", "slot"} & {c.lower() for c in docs.columns}
    if taken:
        raise ValueError(f"columns named like those of the shards: {sorted(taken)}")
    placed = assign_shards(docs, shards, seed, id_col, source_col)
    placed.select("shard", "slot", "row.*").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
