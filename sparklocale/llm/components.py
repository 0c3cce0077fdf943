"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklocale.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with.

    ``edges`` has two columns ``a`` and ``b`` of ids.  In turns, every node links its
    larger neighbours, then its smaller ones, to the smallest node it sees (Kiveris et
    al., "Connected Components in MapReduce and Beyond", 2014).  Stars around one smallest
    node are left after a number of turns that is logarithmic in practice.  Minima are
    taken before the shuffle, so a node with very many neighbours is no single task.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lower, "a").select("b", "m").union(lower).toDF("a", "b").where("a != b").distinct()
        edges = stored(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        state = now
