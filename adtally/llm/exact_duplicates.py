"""Exact duplicates by naming blocks, without relying on a hash.

Every text is cut into blocks of a fixed size and equal blocks get one integer name.  Adjacent names are then paired and
the pairs named in the same way, so the number of names per document halves until one is left.  Two texts have the same
last name exactly if they are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.storage import stored

BLOCK_BYTES = 16_384


def _name(rows: DataFrame, content: list[str]) -> DataFrame:
    """Distinct values of ``content`` with a name of their own: the smallest ``id`` of the rows that hold them."""
    return rows.groupBy(*content).agg(F.min("id").alias("name"))


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Groups of equal texts; null counts as empty.

    Returns one row per row of ``docs`` (columns doc_id and text are read): doc_id, keep_id (largest doc_id of the group;
    null only if all are), group_size, kept (true for one row of each group, also where a doc_id repeats) and
    text_sha256 (of the UTF-8 text, for reference; groups do not depend on it).
    """
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    last = F.greatest(F.floor((F.octet_length("data") - 1) / block_bytes), F.lit(0)).cast("int")
    blocks = (docs.select("doc_id", data.alias("data")).withColumn("last", last)
              .withColumn("row", F.monotonically_increasing_id()).withColumn("sha", F.sha2("data", 256))
              .withColumn("at", F.explode(F.sequence(F.lit(0), "last")))
              .withColumn("block", F.expr(f"substring(data, at * {block_bytes} + 1, {block_bytes})")).drop("data")
              .withColumn("id", F.monotonically_increasing_id()))
    named = stored(blocks.join(_name(blocks, ["block"]), "block").drop("block"), "named-blocks")

    rows = named.where("at = 0").select("row", "doc_id", "sha", "last", "name")
    # A pair takes the id of its left block.  Numbering shuffled rows anew could name two pairs alike when a lost task reruns.
    parts = named.where("last > 0").select("row", "at", "id", "name")
    longest = named.agg(F.max("last")).first()[0] or 0
    for _ in range(longest.bit_length()):
        right = F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1))
        pairs = (parts.groupBy("row", F.expr("at div 2").alias("half"))
                 .agg(F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"), right.alias("right"), F.min("id").alias("id")))
        parts = stored(pairs.join(_name(pairs, ["left", "right"]), ["left", "right"]).select("row", F.col("half").alias("at"), "id", "name"), "named-pairs")
    rows = rows.join(parts.select("row", F.col("name").alias("whole")), "row", "left").withColumn("name", F.coalesce("whole", "name")).drop("whole")

    groups = rows.groupBy("last", "name").agg(F.max(F.struct("doc_id", "row")).alias("top"), F.count("*").alias("group_size"))
    return (rows.join(groups, ["last", "name"])
            .select("doc_id", F.col("top.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("top.row")).alias("kept"),
                    F.col("sha").alias("text_sha256")))
