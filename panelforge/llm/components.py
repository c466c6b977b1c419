"""Connected components of a stored list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.sources.storage import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """(``id``, ``component``) for every end of ``links`` (``a``, ``b``), the
    component being the smallest id that links reach.

    Every node is tied to its smallest neighbour, first from above, then from
    below, until only stars are left. All steps are aggregations and joins, and
    each round is kept in the shared checkpoint folder."""
    down = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        both = down.union(down.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v")).distinct()
        down = cut_lineage(small)
        after = down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == before:
            return down.select(F.col("u").alias("id"), F.col("v").alias("component")).union(down.select("v", "v").distinct())
        before = after
