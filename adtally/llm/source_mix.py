"""Mixing sources to target weights by systematic sampling, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one window partition sorts at most, on average; larger sources are cut into more slices.
SLICE_ROWS = 1_000_000


def word_count(text: str | Column) -> Column:
    """Words between blanks (space, tab, line ends, form feed); null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: list[float], share: float = 1.0, max_repeats: float = 3.0) -> DataFrame:
    """Target size of each source: ``share`` of the whole, dealt by weight, at most ``max_repeats`` times its own size.

    ``sources`` has one row per source (source, source_size).  Sources in code point order, null last, take the weights
    in turn.  What a full source cannot take goes to the others by weight: with sources sorted by the level at which they
    are full, each is full exactly if the level that the earlier ones leave is above its own.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    in_order = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    full = Window.orderBy("full_at", F.asc_nulls_last("source"))
    earlier, later, everything = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    return (sources.withColumn("weight", F.get(cycle, in_order % len(weights)))
            .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("full_at", F.col("most") / F.col("weight"))
            .withColumn("left", F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0)))
            .withColumn("level", F.col("left") / F.sum("weight").over(later))
            .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_size", "target"))


def mix_copies(docs: DataFrame, weights: list[float], share: float = 1.0, max_repeats: float = 3.0, seed: int = 0) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``copies`` (how often the mix takes the row) to ``docs``.

    ``docs`` has doc_id, source and size, and may have more columns.  All rows of a source are expected equally often.
    These expectations are summed along the source in order of size, from one random offset that ``seed`` and source
    decide, and a row is taken once for each whole number that its own share crosses.  The order by size keeps the size
    taken within about one document of the target.  Rows of size 0 count like any other, but of a source
    without any words nothing is taken.  An empty table gives an empty result.
    """
    n = docs.count()
    placed = (docs.withColumn("_class", F.floor(8 * F.log2(1 + F.coalesce("size", F.lit(0)))))
              .withColumn("_slice", F.pmod(F.xxhash64("doc_id"), F.lit(1 + n // SLICE_ROWS))))
    groups = placed.groupBy("source", "_class", "_slice").agg(F.count("*").alias("_n"), F.sum("size").alias("_size"))
    before = Window.partitionBy("source").orderBy("_class", "_slice").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    targets = source_targets(groups.groupBy("source").agg(F.coalesce(F.sum("_size"), F.lit(0)).alias("source_size")), weights, share, max_repeats)
    offset = F.pmod(F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull(), F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    groups = (groups.withColumnsRenamed({"source": "_s", "_class": "_c", "_slice": "_l"}).drop("_size")
              .join(targets, F.col("_s").eqNullSafe(F.col("source"))).drop("source")
              .withColumn("_rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)))
    at = F.col("_before") + F.row_number().over(Window.partitionBy("source", "_class", "_slice").orderBy("size", "doc_id"))
    crossed = F.floor(F.col("_rate") * at + offset) - F.floor(F.col("_rate") * (at - 1) + offset)
    return (placed.join(groups, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_class") == F.col("_c")) & (F.col("_slice") == F.col("_l")))
            .withColumn("copies", crossed).select(*docs.columns, "source_size", "target", "copies"))


def mixed_documents(docs: DataFrame, weights: list[float], share: float = 1.0, max_repeats: float = 3.0, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with their own columns."""
    renamed = docs.select("doc_id", "source", word_count("text").alias("size"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    taken = mix_copies(renamed, weights, share, max_repeats, seed).where("copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("_row.*")
