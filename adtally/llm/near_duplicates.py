"""Near-duplicate documents by min-max hashing.

Each permutation of the shingle hashes gives two signature values, its minimum
and its maximum, so half as many permutations are evaluated as with minima alone.
Bands of signature values name candidate groups.  A group is never expanded into
all its pairs: its members are compared with the group's most central member, and
only members that this leaves in different components are compared further.  Links are
confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.graph import connected_components
from adtally.llm.storage import stored
from adtally.llm.text_bytes import U64, chunks, distinct_per_row, mix, per_row, shingles, words

#: A pair of similarity 0.8 meets in no band with probability (1 - 0.8 ** 6) ** 46, under one in a million.
BANDS = 46
BAND_VALUES = 6


def signatures(docs: DataFrame, shingle_words: int, bands: int = BANDS, band_values: int = BAND_VALUES) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets; null if empty) and one key per band."""
    permutations = -(-bands * band_values // 2)
    factors = np.random.default_rng(7).integers(1, 1 << 63, permutations, dtype=np.uint64) | U64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                values, bounds = distinct_per_row(*shingles(words(chunk), shingle_words))
                signature = np.empty((2 * permutations, chunk.rows), np.uint64)
                for k, factor in enumerate(factors):
                    product = values * factor
                    signature[2 * k] = per_row(np.minimum, product, bounds)
                    signature[2 * k + 1] = per_row(np.maximum, product, bounds)
                keys = np.empty((chunk.rows, bands), np.uint64)
                for band in range(bands):
                    key = np.full(chunk.rows, band + 1, np.uint64)
                    for value in signature[band * band_values: (band + 1) * band_values]:
                        key = mix(key + value)
                    keys[:, band] = key
                counts = np.diff(bounds)
                sums = [per_row(np.add, v, bounds) for v in (values, mix(values))]
                set_keys = [f"{n}-{a:x}-{b:x}" if n else None for n, a, b in zip(counts, *sums)]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(chunk.first, chunk.rows),
                    pa.array(counts, pa.int64()),
                    pa.array(set_keys, pa.string()),
                    pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.view(np.int64).ravel()),
                ], ["doc_id", "n_shingles", "set_key", "bands"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, set_key string, bands array<long>")


def confirm_links(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Pairs (a, b) whose full shingle sets reach 100 * intersection >= percent * union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.zeros(batch.num_rows, bool)
            for left in chunks(batch.column("text_a")):
                one, one_at = distinct_per_row(*shingles(words(left), shingle_words))
                for right in chunks(batch.column("text_b").slice(left.first, left.rows)):
                    two, two_at = distinct_per_row(*shingles(words(right), shingle_words))
                    for k in range(right.rows):
                        i = right.first + k
                        x, y = one[one_at[i]: one_at[i + 1]], two[two_at[k]: two_at[k + 1]]
                        common = len(np.intersect1d(x, y, assume_unique=True))
                        linked[left.first + i] = common and 100 * common >= percent * (len(x) + len(y) - common)
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    texts = docs.where("doc_id is not null").select("doc_id", "text")
    return (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long").distinct())


def rare_shingle_pairs(members: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Pairs (a, b) of ``members`` (class_id, component) in different components that may be similar enough.

    Two sets of the wanted similarity always share one of their rarest shingles: those that remain when as many as the
    intersection needs, less one, are set aside, the most frequent first.  A passage that many otherwise different
    documents quote is never among these, so it makes no pairs.  Found by its rarest common shingle, a pair's intersection
    is no larger than that shingle's position in either order, which rules out most heavily edited copies of one text.
    """

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                values, bounds = distinct_per_row(*shingles(words(chunk), shingle_words))
                sizes = np.diff(bounds)
                columns = [np.repeat(batch.column(c).slice(chunk.first, chunk.rows).to_numpy(), sizes) for c in ("class_id", "component")]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(np.repeat(sizes, sizes)), pa.array(values.view(np.int64))],
                                                 ["class_id", "component", "size", "shingle"])

    texts = members.join(docs.select("text", F.col("doc_id").alias("class_id")), "class_id")
    spelled = stored(texts.select("class_id", "component", "text").mapInArrow(spell, "class_id long, component long, size long, shingle long"), "shingles")
    shared = spelled.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    by_rarity = Window.partitionBy("class_id").orderBy(F.desc("n"), "shingle")
    rare = (spelled.join(shared, "shingle").withColumn("at", F.row_number().over(by_rarity))
            .where(f"at >= ceil({percent} * size / 100)").select("shingle", "class_id", "component", "size", "at"))
    left, right = rare.toDF("shingle", "a", "ca", "size_a", "at_a"), rare.toDF("shingle", "b", "cb", "size_b", "at_b")
    most = "least(at_a, at_b)"
    near = f"a < b and ca != cb and 100 * {most} >= {percent} * (size_a + size_b - {most})"
    return left.join(right, "shingle").where(near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Component of every document in the graph of near-duplicate links.

    Returns one row per row of ``docs`` (columns doc_id and text are read): doc_id, n_shingles, component_id
    (smallest doc_id reachable over links, the document's own included) and kept (doc_id = component_id).
    Null and blank texts have no shingles and link with nothing.  Rows without a doc_id stand alone: their
    component_id is null and they are kept.  Rows that repeat a doc_id are one document for linking.
    """
    signed = stored(signatures(docs, shingle_words), "signatures")
    classes = stored(signed.where("doc_id is not null and set_key is not null")
                     .groupBy("set_key").agg(F.min("doc_id").alias("class_id"), F.min_by("bands", "doc_id").alias("bands")), "classes")
    banded = classes.select("class_id", F.explode("bands").alias("band"))
    groups = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(banded.join(groups, "band"), "groups")
    # The member that shares most bands with others is closest to the text that a group's members were copied from.
    weights = members.groupBy("class_id").agg(F.sum("n").alias("weight"))
    centres = (members.join(weights, "class_id").groupBy("band").agg(F.max(F.struct("weight", "class_id")).alias("top"))
               .select("band", F.col("top.class_id").alias("centre")))
    tested = stored(members.join(centres, "band").where("class_id != centre")
                    .select(F.least("class_id", "centre").alias("a"), F.greatest("class_id", "centre").alias("b")).distinct(), "pairs")
    links = stored(confirm_links(tested, docs, shingle_words, percent), "links")
    components = connected_components(links, "a", "b")

    # Members of groups that still span several components, few beside all documents, are compared in a second way.
    labelled = (members.join(components, members.class_id == components.node, "left")
                .select("band", "class_id", F.coalesce("component", "class_id").alias("component")))
    unsettled = labelled.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("band")
    left_over = stored(labelled.join(unsettled, "band").groupBy("class_id").agg(F.first("component").alias("component")), "left-over")
    rest = stored(rare_shingle_pairs(left_over, docs, shingle_words, percent).join(tested, ["a", "b"], "left_anti"), "pairs")
    if not rest.isEmpty():
        links = links.union(confirm_links(rest, docs, shingle_words, percent))
        components = connected_components(links, "a", "b")

    named = (classes.select("set_key", "class_id").join(components, F.col("class_id") == F.col("node"), "left")
             .select("set_key", F.coalesce("component", "class_id").alias("found")))
    return (signed.join(named, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one document of each near-duplicate group.

    Rows that repeat both doc_id and text stay once; different texts under one doc_id are documents of their own.  Rows
    without a doc_id all stay.
    """
    named, own = docs.where("doc_id is not null"), "document number"
    several = stored(named.groupBy("doc_id").agg(F.min(F.xxhash64("text")).alias("x"), F.max(F.xxhash64("text")).alias("y"))
                     .where("x != y").select("doc_id"), "repeated-ids")
    if several.isEmpty():
        numbered = named.withColumn(own, F.col("doc_id"))
    else:
        # Numbers above all usual ids, so that a document with an id of its own is the one that stays.
        number = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).bitwiseOR(F.lit(1 << 62))
        numbered = (named.join(several.withColumn("several texts", F.lit(True)), "doc_id", "left")
                    .withColumn(own, F.when(F.col("several texts"), number).otherwise(F.col("doc_id"))))
    found = near_duplicates(numbered.select(F.col(own).alias("doc_id"), "text"), shingle_words, percent).where("not kept")
    left = numbered.join(found.select(F.col("doc_id").alias(own)).distinct(), own, "left_anti").dropDuplicates([own])
    return left.select(docs.columns).union(docs.where("doc_id is null"))
