"""Toxic texts by gradient-boosted trees over dense features.

A lexicon of words and word beginnings is learned from labelled texts.  The features are the densities of its entries,
also close to a second-person word, and how the text is written: capitals, marks, symbols and words obfuscated by digits
or symbols.  An isotonic regression turns the trees' output into a probability.  It learns from texts that lexicon and
trees had not seen: the labelled texts are halved, and each half is scored by what the other one taught.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from adtally.llm.storage import stored
from adtally.llm.text_bytes import Chunk, Words, chunks, distinct_per_row, word_hashes, words
from adtally.llm.text_stats import statistics

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = ["you", "your", "you're", "u", "du", "dich", "dir", "dein", "ihr", "euch", "tu", "te", "toi", "ton", "vous", "votre", "tú", "ti", "usted", "vosotros"]
NEAR = 5  # words
BEGINNINGS = (3, 4, 5, 6, 8)  # bytes
LEXICON_SIZE = 2_000
#: Labelled texts of each kind that a sample holds at least, if there are as many.
LEAST_OF_KIND = 2_000


def _terms(chunk: Chunk, found: Words) -> list[np.ndarray]:
    """Hashes of each word and of its beginnings; 0 where a word is too short for one."""
    start, end = found.without_marks(chunk)
    out = [found.span_hash(start, end)]
    for size in BEGINNINGS:
        long = end - start > size
        out.append(np.where(long, found.span_hash(start, np.where(long, start + size, end)) ^ np.uint64(size), np.uint64(0)))
    return out


def learn_lexicon(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted term hashes and weights from ``texts`` (text, toxic): terms whose share of toxic texts stands out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy()
            for chunk in chunks(batch.column("text")):
                found = words(chunk)
                parts = _terms(chunk, found)
                order = np.argsort(np.tile(found.row, len(parts)), kind="stable")
                terms, bounds = distinct_per_row(np.concatenate(parts)[order], found.first * len(parts))
                terms, at = np.unique(terms, return_inverse=True), np.repeat(toxic[chunk.first: chunk.first + chunk.rows], np.diff(bounds))
                terms, place = terms
                yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), *(pa.array(np.bincount(place, at == k, len(terms)).astype(np.int64)) for k in (1, 0))],
                                                 ["term", "toxic", "clean"])

    sizes = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return np.zeros(0, np.uint64), np.zeros(0)
    counts = texts.select("text", "toxic").mapInArrow(count, "term long, toxic long, clean long").where("term != 0").groupBy("term").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c"))
    share = (F.col("t") + F.col("c")) / (toxic + clean)
    stands_out = (F.col("t") / toxic - F.col("c") / clean) / F.sqrt(share * (1.0001 - share) * (1 / toxic + 1 / clean))
    best = (counts.where(F.col("t") >= 3).select("term", stands_out.alias("z"), F.log((F.col("t") + 0.5) / (F.col("c") + 0.5) * (clean / toxic)).alias("weight"))
            .where("z > 3 and weight > 2").orderBy(F.desc("z"), "term").limit(LEXICON_SIZE).toArrow())
    terms, weights = best["term"].to_numpy().view(np.uint64), best["weight"].to_numpy()
    order = np.argsort(terms)
    return terms[order], weights[order]


def features(docs: DataFrame, lexicon: tuple[np.ndarray, np.ndarray], keep: list[str]) -> DataFrame:
    """row (a struct of the columns ``keep`` of ``docs``) and an array of features for each text."""
    terms, weights = lexicon
    people = np.array([h[0] for h in word_hashes(SECOND_PERSON)])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.column("row")
            column = dict(zip([field.name for field in given.type], given.flatten()))
            kept = pa.StructArray.from_arrays([column[c] for c in keep], keep)
            for chunk in chunks(column["text"]):
                found = words(chunk)
                parts = _terms(chunk, found)
                weight = np.zeros(len(found.row))
                for part in parts if len(terms) else []:
                    at = np.minimum(np.searchsorted(terms, part), len(terms) - 1)
                    weight = np.maximum(weight, np.where(terms[at] == part, weights[at], 0))
                addressed = np.concatenate([[0], np.cumsum(np.isin(parts[0], people))])
                place = np.arange(len(found.row))
                near = addressed[np.minimum(place + NEAR + 1, found.first[found.row + 1])] > addressed[np.maximum(place - NEAR, found.first[found.row])]
                total = lambda values: np.bincount(found.row, values, minlength=chunk.rows)
                count = np.maximum(np.diff(found.first), 1)
                top = np.zeros(chunk.rows)
                np.maximum.at(top, found.row, weight)
                hits = [total(weight > 0), total(weight > 4), total(weight), total((weight > 0) & near)]
                table = np.column_stack([*hits, *(h / count for h in hits), top, statistics(chunk, found)[:, 2:]])
                values = pa.ListArray.from_arrays(np.arange(0, table.size + 1, table.shape[1], dtype=np.int32), table.ravel())
                yield pa.RecordBatch.from_arrays([kept.slice(chunk.first, chunk.rows), values], ["row", "features"])

    schema = StructType([StructField("row", StructType([docs.schema[c] for c in keep])), StructField("features", ArrayType(DoubleType()))])
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in dict.fromkeys([*keep, "text"])]).alias("row")).mapInArrow(describe, schema)


def toxicity_scores(docs: DataFrame, labels: DataFrame, train: Column, keep: list[str], sample: int = 20_000) -> DataFrame:
    """Score every text; labels (doc_id, toxic) are learned from the rows of ``docs`` for which ``train`` holds.

    A random sample of about ``sample`` labelled texts is learned from, with more of a rare kind, weighted accordingly.
    Returns row (a struct of the columns ``keep``) and score (0 to 1) for each row of ``docs``.  With fewer than two
    labelled documents of either kind there is nothing to compare and every score is 0.
    """
    known = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).where(train))
    sizes = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    usual = min(1.0, sample / max(1, sum(sizes.values())))
    share = {kind: min(1.0, max(usual, LEAST_OF_KIND / n)) for kind, n in sizes.items()}
    of_kind = lambda values: F.when(F.col("toxic") == 1, F.lit(values.get(1, 1.0))).otherwise(F.lit(values.get(0, 1.0)))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("toxic")), F.lit(1_000_000))
    # At most about sample + 2 * LEAST_OF_KIND ids, so they go to the texts instead of the texts to them.
    drawn = docs.select("doc_id").join(F.broadcast(known.where(draw < of_kind(share) * 1_000_000)), "doc_id").distinct()
    # Halves with equally many ids of each kind.
    half = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id", F.lit("half")), "doc_id")) % 2
    weighted = drawn.select("doc_id", "toxic", of_kind({kind: usual / s for kind, s in share.items()}).alias("weight"), half.alias("half"))
    chosen = stored(docs.select("doc_id", "text").join(F.broadcast(stored(weighted, "labelled-ids")), "doc_id").drop("doc_id"), "labelled-texts")
    if chosen.select("toxic", "half").distinct().count() < 4:
        return docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.lit(0.0).alias("score"))
    in_half = [F.col("half") == 0, F.col("half") == 1]
    # Each half is described by the other's lexicon, and scored by trees that learned from the other.
    described = [features(chosen.where(rows), learn_lexicon(chosen.where(~rows)), ["toxic", "weight", "half"]) for rows in in_half]
    learned = stored(described[0].union(described[1]).select("row.*", array_to_vector("features").alias("features")), "labelled-features")
    grow = GBTClassifier(labelCol="toxic", weightCol="weight", maxIter=12, maxDepth=3, stepSize=0.3, seed=1)
    output = lambda trees, rows: trees.transform(rows).withColumn("output", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")
    unseen = [output(grow.fit(learned.where(~rows)), learned.where(rows)) for rows in in_half]
    curve = IsotonicRegression(labelCol="toxic", weightCol="weight", featuresCol="output", predictionCol="score").fit(stored(unseen[0].union(unseen[1]), "unseen-scores"))
    scored = output(grow.fit(learned), features(docs, learn_lexicon(chosen), keep).select("row", array_to_vector("features").alias("features")))
    return curve.transform(scored).select("row", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def drop_toxic(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``least``, with all their columns; every label is learned from."""
    return toxicity_scores(docs, labels, F.lit(True), docs.columns).where(F.col("score") < least).select("row.*")
