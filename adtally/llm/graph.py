"""Connected components of a link table that may hold very large components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.storage import stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """node, component: the smallest node that each linked node reaches.

    Every round hangs the larger neighbours of each node on its smallest neighbour, then the smaller ones, until
    nothing moves.  Only minima are gathered per node, so a node with very many links is no burden for one task; the
    number of rounds grows with the logarithm of the longest path.
    """
    edges = stored(links.select(F.greatest(a, b).alias("v"), F.least(a, b).alias("u")).where("u < v").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("u", "v")).toDF("node", "other")
        low = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("low"))
        large = both.where("other > node").join(low, "node").select(F.col("other").alias("v"), F.col("low").alias("u")).distinct()
        joined = large.join(large.groupBy("v").agg(F.min("u").alias("low")), "v")
        edges = stored(joined.select(F.explode(F.array(F.struct("v", F.col("low").alias("u")), F.struct(F.col("u").alias("v"), F.col("low").alias("u")))).alias("e"))
                       .select("e.v", "e.u").where("u < v").distinct(), "links")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(v, u))"), F.sum(F.col("u").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.toDF("node", "component").union(edges.select("u", "u").distinct())
        before = now
