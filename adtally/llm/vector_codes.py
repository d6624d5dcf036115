"""Short codes for vectors: each of a few parts of a vector is replaced by the nearest entry of that part's codebook.

Codebooks come from Lloyd's rounds.  The parts of all vectors live in a table dealt out by (position, entry, salt): each
owner holds the parts that one codebook entry stands for, or an equal share of them.  Owners add up their resident parts,
which gives the next entries.  Then only those parts that are nearer to another entry are shuffled to its owners; all
others stay in their bucket.  Sums and distances are integers, so reruns and other partitionings give the same codes.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.storage import stored

#: Parts that one owner holds on average, if all vectors had the same entry.
RESIDENT = 2_000
#: Scaled components are limited to this size, so that squared distances fit 64 bits.
LARGEST = 1 << 27
_EXACT = 1 << 21  # below it, distances are exact in floating point


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry for each row of ``parts``, the lower one on ties, and the squared distance."""
    if max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0)) < _EXACT and parts.shape[1] <= 512:
        x, e = parts.astype(np.float64), entries.astype(np.float64)
        distance = (x * x).sum(1)[:, None] - 2 * (x @ e.T) + (e * e).sum(1)
    else:
        distance = np.column_stack([((parts - entry) ** 2).sum(1) for entry in entries])
    best = distance.argmin(1)
    return best, distance[np.arange(len(parts)), best].astype(np.int64)


def _integers(vectors: pa.Array, scale: int) -> np.ndarray:
    """The scaled vectors of a batch, one in each row; all have the same length."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(values * scale), -LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """The rows whose vector has components, all of them finite numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)


def _train(kept: DataFrame, books: list[np.ndarray], bounds: list[int], scale: int, rounds: int) -> list[np.ndarray]:
    """Codebooks after ``rounds`` rounds of assigning all parts and averaging those of each entry."""
    spark = kept.sparkSession
    owner = ["position", "entry", "salt"]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salts = -(-kept.count() // RESIDENT)
    schema = "position int, entry int, salt int, part array<int>, before int"

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut vectors into parts and send each to the owners of its nearest entry."""
        for batch in batches:
            if batch.num_rows:
                rows, salt = _integers(batch.column("embedding"), scale), batch.column("salt")
                for position, book in enumerate(books):
                    part = rows[:, bounds[position]: bounds[position + 1]]
                    yield _members(position, nearest(part, book)[0], salt, part, None)

    def move(books: list[np.ndarray]):
        def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at, before = batch.column("position").to_numpy(), batch.column("entry")
                lists, salt = batch.column("part"), batch.column("salt")
                for position in np.unique(at):
                    rows = pa.array(np.flatnonzero(at == position))
                    part = lists.take(rows).flatten().to_numpy().reshape(len(rows), -1).astype(np.int64)
                    yield _members(position, nearest(part, books[position])[0], salt.take(rows), part, before.take(rows))
        return again

    def keep(members: DataFrame) -> str:
        name = f"vector_parts_{uuid.uuid4().hex}"
        members.select(*owner, "part").write.bucketBy(buckets, *owner).format("parquet").saveAsTable(name)
        return name

    salted = kept.select("embedding", F.pmod(F.xxhash64("vec_id"), F.lit(salts)).cast("int").alias("salt"))
    members = keep(salted.mapInArrow(place, schema).repartition(buckets, *owner))
    try:
        for last in range(rounds - 1, -1, -1):
            width = max(b - a for a, b in zip(bounds, bounds[1:]))
            totals = lambda given: [F.sum(given(k)).alias(f"s{k}") for k in range(width)]
            owned = spark.table(members).groupBy(*owner).agg(F.count("*").alias("n"), *totals(lambda k: F.get("part", F.lit(k)).cast("long")))
            sums = owned.groupBy("position", "entry").agg(F.sum("n").alias("n"), *totals(lambda k: F.col(f"s{k}"))).collect()
            after = [book.copy() for book in books]
            for r in sums:
                after[r.position][r.entry] = [r[f"s{k}"] // r.n for k in range(after[r.position].shape[1])]
            same = all((a == b).all() for a, b in zip(after, books))
            books = after
            if same or not last:  # entries that stay as they are would do so in all further rounds
                return books
            now = spark.table(members).mapInArrow(move(books), schema)
            moved = now.where("entry != before").repartition(buckets, *owner)
            settled = keep(now.where("entry = before").union(moved))
            spark.sql(f"DROP TABLE {members}")
            members = settled
    finally:
        spark.sql(f"DROP TABLE {members}")
    return books


def _members(position: int, entry: np.ndarray, salt: pa.Array, part: np.ndarray, before: pa.Array | None) -> pa.RecordBatch:
    n, width = part.shape
    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, n * width + 1, width, dtype=np.int32)), pa.array(part.astype(np.int32).ravel()))
    entry = pa.array(entry.astype(np.int32))
    return pa.RecordBatch.from_arrays([pa.array(np.full(n, position, np.int32)), entry, salt, lists, entry if before is None else before],
                                      ["position", "entry", "salt", "part", "before"])


def vector_codes(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> DataFrame:
    """vec_id, label, code, error, label_error and codebooks_sha256 of each row of ``vectors`` (vec_id, embedding, label).

    Components are scaled and rounded down; the ``entries`` smallest vec_ids give the first entries, fewer if there are
    not so many rows.  ``code`` holds two hex digits a part, ``error`` is the squared distance between vector and code, and
    ``label_error`` its sum over the rows with the same label.  Left out are rows whose vector is null, empty, of another
    length than the first one's, or holds a null or a number that is not finite.  Repeated rows count each.  Scaled
    components of more than LARGEST are cut to that size.
    """
    kept = usable(vectors.select("vec_id", "embedding", "label"))
    smallest = lambda n: kept.orderBy(F.asc_nulls_last("vec_id"), "embedding").select("embedding").limit(n).collect()
    length = sum(len(r.embedding) for r in smallest(1))
    kept = kept.where(F.size("embedding") == length)
    first = smallest(entries)
    bounds = [k * length // parts for k in range(parts + 1)]
    start = np.array([r.embedding for r in first], np.float64).reshape(len(first), length)
    start = np.clip(np.floor(start * scale), -LARGEST, LARGEST).astype(np.int64)
    books = [start[:, a:b] for a, b in zip(bounds, bounds[1:])]
    if first:
        books = _train(kept, books, bounds, scale, rounds)
    digest = hashlib.sha256(",".join(str(c) for book in books for c in book.ravel().tolist()).encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _integers(batch.column("embedding"), scale)
                found = [nearest(rows[:, a:b], book) for a, b, book in zip(bounds, bounds[1:], books)]
                codes = np.column_stack([index for index, _ in found]).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes().hex() for c in codes]), pa.array(sum(e for _, e in found))],
                                                 ["vec_id", "label", "code", "error"])

    kinds = dict(vectors.dtypes)
    coded = stored(kept.mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return (coded.join(totals, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "label", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
