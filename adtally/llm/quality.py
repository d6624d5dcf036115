"""Text quality by a factorisation machine.

Inputs are hashed words, statistics of the text and its recorded length, each statistic as one of a few ranges.  Besides
a weight, every input has a short vector; the product of two vectors weighs the pair.  All pairs together cost linear
time, as half of (the square of the sum less the sum of the squares).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.text_bytes import U64, chunks, words
from adtally.llm.text_stats import STATISTICS, statistics

WORD_BUCKETS = 1024
RANGES = 10
FACTORS = 8


@dataclass
class FactorisationMachine:
    edges: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        sums = x @ self.vectors
        return self.bias + x @ self.weights + ((sums ** 2).sum(1) - (x ** 2) @ (self.vectors ** 2).sum(1)) / 2

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30)))


def _raw(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, statistics (the recorded length last) and word buckets of each chunk of a batch."""
    lengths = batch.column("n_chars").fill_null(0).to_numpy()
    for chunk in chunks(batch.column("text")):
        found = words(chunk)
        bucket = (found.hash % U64(WORD_BUCKETS)).astype(np.int64)
        counts = np.bincount(found.row * WORD_BUCKETS + bucket, minlength=chunk.rows * WORD_BUCKETS).reshape(chunk.rows, -1)
        recorded = np.log1p(np.maximum(lengths[chunk.first: chunk.first + chunk.rows], 0))
        yield chunk.first, np.column_stack([statistics(chunk, found), recorded]), np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))


def _inputs(edges: np.ndarray, stats: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    ranges = [np.eye(RANGES)[np.searchsorted(e, s, "right")] for e, s in zip(edges, stats.T)]
    return np.hstack([hashed, *ranges]).astype(np.float32)


def fit(stats: np.ndarray, hashed: np.ndarray, label: np.ndarray, epochs: int = 30, rate: float = 0.02, decay: float = 1e-4) -> FactorisationMachine:
    """Logistic loss, small batches, steps scaled by past gradients."""
    random = np.random.default_rng(5)
    edges = np.quantile(stats, np.arange(1, RANGES) / RANGES, axis=0).T
    x, y = _inputs(edges, stats, hashed), label.astype(np.float32)
    rate_of_ones = np.clip(y.mean(), 0.01, 0.99)
    state = [np.array([np.log(rate_of_ones / (1 - rate_of_ones))]), np.zeros(x.shape[1]), random.normal(0, 0.02, (x.shape[1], FACTORS))]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in state]
    machine, step = FactorisationMachine(edges, state[0][0], state[1], state[2]), 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(y)), max(1, len(y) // 128)):
            xb = x[rows]
            error = (machine.score(xb) - y[rows]) / len(rows)
            pull = xb.T @ (error[:, None] * (xb @ machine.vectors)) - ((xb ** 2).T @ error)[:, None] * machine.vectors
            step += 1
            for p, (mean, square), gradient in zip(state, moments, (error.sum(keepdims=True), xb.T @ error, pull)):
                gradient = gradient + decay * p
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient ** 2 - square)
                p -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
            machine.bias = state[0][0]
    return machine


def quality_scores(docs: DataFrame, labels: DataFrame, train: Column, sample: int = 10_000) -> DataFrame:
    """Score every text; labels (doc_id, quality) are learned from the rows of ``docs`` for which ``train`` holds.

    Reads doc_id, text and n_chars of ``docs``.  The machine is fitted on a random sample of about ``sample`` labelled
    rows, which bounds what the driver holds.  Returns doc_id and score (0 to 1) for each row; without labels of both
    kinds every score is the share of ones, or 0.5.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality")).where(train)
    part = min(1.0, sample / max(1, known.count()))
    # About ``sample`` ids at most, so they go to the texts instead of the texts to them.
    chosen = F.broadcast(known.where(F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1_000_000)) < part * 1_000_000))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stats, hashed in _raw(batch):
                yield pa.RecordBatch.from_arrays([batch.column("quality").slice(first, len(stats)), pa.array([r.tobytes() for r in stats]),
                                                  pa.array([r.tobytes() for r in hashed.astype(np.float16)])], ["label", "stats", "hashed"])

    rows = (docs.join(chosen, "doc_id").select("text", F.col("n_chars").cast("long"), F.col("quality").cast("int"))
            .mapInArrow(describe, "label int, stats binary, hashed binary").toArrow())
    label = rows["label"].to_numpy()
    machine = None
    if len(set(label)) == 2:
        table = lambda name, kind: np.frombuffer(b"".join(rows[name].to_pylist()), kind).reshape(len(label), -1)
        machine = fit(table("stats", np.float64), table("hashed", np.float16), label)
    constant = float(label.mean()) if len(label) else 0.5

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stats, hashed in _raw(batch):
                scores = machine.score(_inputs(machine.edges, stats, hashed)) if machine else np.full(len(stats), constant)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(stats)), pa.array(scores.astype(np.float64))], ["doc_id", "score"])

    return docs.select("doc_id", "text", F.col("n_chars").cast("long")).mapInArrow(score, "doc_id long, score double")
