"""Tokenized documents as length-delimited binary records with a separate offset index.

A shard file is a sequence of records.  Each is framed as

    length (8 bytes), masked CRC-32C of these 8 bytes, payload, masked CRC-32C of the payload

in little-endian order; the payload holds the token ids with 2 bytes each, or 4 if the vocabulary needs them.  The index
(Parquet, under ``index``) names file and offset of each document, so readers can fetch records in any shuffled order.
A retried or repeated task writes a file of its own; only files that the committed index names belong to the data set.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.llm.checksums import crc32c, masked
from adtally.llm.text_bytes import CHUNK_BYTES
from adtally.llm.tokens import TextEncoder

FRAME = 16  # bytes of a record besides its payload
_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """One encoder for each worker process and tokenizer, kept with the words it has seen."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def frame(payloads: list[bytes]) -> tuple[bytes, np.ndarray]:
    """Records of the payloads, one after the other, and where each starts."""
    sizes = np.array([len(p) for p in payloads], np.int64)
    lengths = sizes.astype("<u8").view(np.uint8)
    heads = masked(crc32c(lengths, np.arange(0, len(lengths) + 1, 8))).astype("<u4")
    tails = masked(crc32c(np.frombuffer(b"".join(payloads), np.uint8), np.concatenate([[0], np.cumsum(sizes)]))).astype("<u4")
    parts = []
    for i, payload in enumerate(payloads):
        parts += [lengths[8 * i: 8 * i + 8].tobytes(), heads[i].tobytes(), payload, tails[i].tobytes()]
    return b"".join(parts), np.concatenate([[0], np.cumsum(sizes + FRAME)[:-1]])


def write_token_records(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode every text (null: empty), end it with ``end_id`` and write shards in ascending doc_id order.

    ``path`` is a new folder that all executors share; rows without a doc_id come first.  Returns the index, one row per
    row of ``docs``: doc_id, shard, file, offset, n_bytes (of the payload), id_bytes, n_tokens, start (tokens before it).
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, folder = fs.FileSystem.from_uri(path)
        shard = TaskContext.get().partitionId()
        name, coder = f"shard-{shard:06d}-{uuid.uuid4().hex}.rec", encoder(tokenizer)
        end, width = np.array([end_id], coder.dtype).tobytes(), coder.dtype.itemsize
        at = before = 0
        out = None
        try:
            for batch in batches:
                texts, ids = batch.column("text"), batch.column("doc_id")
                sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
                first = 0
                while first < len(texts):
                    to = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + CHUNK_BYTES, "right")))
                    payloads = [p + end for p in coder.encode([t or "" for t in texts.slice(first, to - first).to_pylist()])]
                    data, offsets = frame(payloads)
                    if out is None:
                        store.create_dir(folder)
                        out = store.open_output_stream(f"{folder}/{name}")
                    out.write(data)
                    counts = np.array([len(p) // width for p in payloads])
                    running = before + np.cumsum(counts)
                    n = len(payloads)
                    yield pa.RecordBatch.from_arrays([
                        ids.slice(first, n), pa.array(np.full(n, shard, np.int32)), pa.array([name] * n), pa.array(at + offsets),
                        pa.array(counts * width), pa.array(np.full(n, width, np.int32)), pa.array(counts), pa.array(running - counts),
                    ], ["doc_id", "shard", "file", "offset", "n_bytes", "id_bytes", "n_tokens", "shard_start"])
                    at, before, first = at + len(data), running[-1], to
        finally:
            if out is not None:
                out.close()

    spark = docs.sparkSession
    schema = "doc_id long, shard int, file string, offset long, n_bytes long, id_bytes int, n_tokens long, shard_start long"
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, schema).write.parquet(f"{path}/index")
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The offset index with each document's place in the whole token stream."""
    index = spark.read.parquet(f"{path}/index")
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("n"))  # one row per file
    before = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    return index.join(before, "shard").withColumn("start", F.col("before") + F.col("shard_start")).drop("before", "shard_start")


def read_token_records(index: DataFrame, path: str) -> DataFrame:
    """Fetch the records of ``index``, check both checksums and return doc_id, start, n_tokens and ids.

    ``ids`` is binary: all ids of the document, its end id included, as little-endian unsigned 32-bit integers.
    A record that fails its checksums raises an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, folder = fs.FileSystem.from_uri(path)
        name, source = None, None
        for batch in batches:
            files = batch.column("file").to_pylist()
            offset, size, width = (batch.column(c).to_numpy() for c in ("offset", "n_bytes", "id_bytes"))
            first = 0
            while first < len(files):
                to = first + 1
                while to < len(files) and files[to] == files[first] and offset[to] + size[to] - offset[first] <= 8 * CHUNK_BYTES:
                    to += 1
                if files[first] != name:
                    name, source = files[first], store.open_input_file(f"{folder}/{files[first]}")
                data = np.frombuffer(source.read_at(int(offset[to - 1] + size[to - 1] + FRAME - offset[first]), int(offset[first])), np.uint8)
                at = offset[first:to] - offset[first]
                payloads = [data[a + 12: a + 12 + n] for a, n in zip(at, size[first:to])]
                again, _ = frame([p.tobytes() for p in payloads])
                if b"".join(data[a: a + n + FRAME].tobytes() for a, n in zip(at, size[first:to])) != again:
                    raise ValueError(f"damaged record in {files[first]}")
                ids = [p.view(f"<u{w}").astype("<u4").tobytes() for p, w in zip(payloads, width[first:to])]
                part = batch.slice(first, to - first)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(ids, pa.binary())],
                                                 ["doc_id", "start", "n_tokens", "ids"])
                first = to

    return (index.select("doc_id", "start", "n_tokens", "file", "offset", "n_bytes", "id_bytes")
            .repartition("file").sortWithinPartitions("file", "offset")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))
