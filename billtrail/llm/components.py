"""Connected components of links between documents, over tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billtrail.llm.tables import stored


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link to a root and no root has one itself."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("node"), F.lit(1).alias("links"), F.lit(0).alias("roots")),
        F.struct(F.col("root").alias("node"), F.lit(0).alias("links"), F.lit(1).alias("roots")))).alias("end"))
    return (ends.select("end.*").groupBy("node").agg(F.sum("links").alias("links"), F.max("roots").alias("roots"))
            .where("links + roots > 1").isEmpty())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's smallest member, for every linked node but the roots.

    ``links`` has two columns of ids in either order.  Each turn points first
    a node's larger neighbours and then all its others at the smallest one,
    which keeps components together and about halves the longest way to a root.
    Both steps take minimums before they shuffle, so a node with very many
    links is no single task's work.
    """
    a, b = (F.col(name) for name in links.columns)
    pairs = stored(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                   .distinct(), "links")
    while not _settled(pairs):
        both = pairs.union(pairs.select("root", "node"))
        lowest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
        larger = (both.where("root > node").join(lowest, "node")
                  .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        others = (larger.join(lowest, "node").where("root > low")
                  .select(F.col("root").alias("node"), F.col("low").alias("root")))
        pairs = stored(others.union(lowest).distinct(), "links")
    return pairs
