"""Language of texts by a string kernel.

Two texts are alike as far as the same short byte strings occur in both (presence only, lengths 1 to 4 blended).  A
few texts serve as landmarks; similarities to them, whitened, stand in for the whole kernel matrix, and one ridge
regression per language is solved on them.  Scoring a batch of texts is two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.text_bytes import _LOWER, U64, Chunk, chunks, mix

BUCKETS = 8192
LENGTHS = (1, 2, 3, 4)
UNDETERMINED = "und"
_IS_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])


def presence(chunk: Chunk) -> np.ndarray:
    """Unit vectors (float32) that mark which hashed byte strings each text holds."""
    data, found = _LOWER[chunk.data].astype(np.uint64), np.zeros((chunk.rows, BUCKETS), bool)
    row = np.repeat(np.arange(chunk.rows), np.diff(chunk.offsets))
    code = np.zeros(len(data), np.uint64)
    for k in range(max(LENGTHS)):
        code = code[: len(data) - k] * U64(256) + data[k:]
        if k + 1 in LENGTHS:
            whole = row[: len(code)] == row[k:]
            found[row[: len(code)][whole], (mix(code[whole] + U64((k + 1) << 40)) % U64(BUCKETS)).astype(np.int64)] = True
        code = code[:-1] if k + 1 < max(LENGTHS) else code
    vectors = found.astype(np.float32)
    return vectors / np.sqrt(np.maximum(vectors.sum(1, keepdims=True), 1))


def has_letter(chunk: Chunk) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    sums = np.concatenate([[0], np.cumsum(_IS_LETTER[chunk.data])])
    out = sums[chunk.offsets[1:]] > sums[chunk.offsets[:-1]]
    for i in np.flatnonzero(~out):
        out[i] = any(map(str.isalpha, bytes(chunk.data[chunk.offsets[i]: chunk.offsets[i + 1]]).decode("utf-8", "replace")))
    return out


def fit(vectors: np.ndarray, labels: np.ndarray, landmarks: int = 256, ridge: float = 1e-2) -> tuple[list[str], np.ndarray]:
    """Languages, and the matrix that turns presence vectors into one margin for each."""
    languages = sorted(set(labels))
    chosen = vectors[np.random.default_rng(3).permutation(len(vectors))[:landmarks]]
    values, axes = np.linalg.eigh(chosen @ chosen.T)
    keep = values > 1e-5 * values.max()
    whiten = axes[:, keep] / np.sqrt(values[keep])
    x = np.hstack([vectors @ chosen.T @ whiten, np.ones((len(vectors), 1), np.float32)])
    y = np.where(labels[:, None] == np.array(languages), 1.0, -1.0)
    share = np.array([1 / (labels == one).sum() for one in labels])[:, None]  # every language weighs the same
    solved = np.linalg.solve(x.T @ (x * share) + ridge * len(languages) / len(x) * np.eye(x.shape[1]), x.T @ (y * share))
    return languages, np.vstack([chosen.T @ (whiten @ solved[:-1]), solved[-1:]]).astype(np.float32)


def languages(docs: DataFrame, train: Column, sample_per_language: int = 600) -> DataFrame:
    """Predict the language of every text from those rows with a ``lang`` for which ``train`` holds.

    About ``sample_per_language`` random texts of each language are learned from, as hashed presence bits of a kilobyte
    each.  Returns doc_id, lang_pred (``und`` if the text is null or has no letter, or if nothing could be learned) and
    score (0 to 1; 0 for ``und``).
    """
    known = docs.where(train & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = F.broadcast(known.groupBy("lang").agg(F.count("*").alias("n")))  # one row per language
    chosen = known.join(sizes, "lang").where(F.pmod(F.xxhash64("doc_id", F.lit("lang")), F.lit(1_000_000)) * F.col("n") < sample_per_language * 1_000_000)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                bits = np.packbits(presence(chunk) > 0, axis=1)
                part = pa.RecordBatch.from_arrays([batch.column("lang").slice(chunk.first, chunk.rows), pa.array([b.tobytes() for b in bits])], ["lang", "bits"])
                yield part.filter(pa.array(has_letter(chunk)))

    rows = chosen.select("text", "lang").mapInArrow(describe, "lang string, bits binary").toArrow()
    names, matrix = [], None
    if len(rows):
        bits = np.unpackbits(np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint8).reshape(len(rows), -1), axis=1).astype(np.float32)
        names, matrix = fit(bits / np.sqrt(np.maximum(bits.sum(1, keepdims=True), 1)), np.array(rows["lang"].to_pylist(), object))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                best, score = np.full(chunk.rows, UNDETERMINED, object), np.zeros(chunk.rows)
                if names:
                    margins, known = presence(chunk) @ matrix[:-1] + matrix[-1], has_letter(chunk)
                    best[known] = np.array(names, object)[margins.argmax(1)][known]
                    score[known] = np.clip((margins.max(1)[known] + 1) / 2, 0, 1)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(chunk.first, chunk.rows), pa.array(best, pa.string()), pa.array(score)],
                                                 ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
