"""Codes against the same rounds over one array of all vectors."""

import hashlib
import math
import random

import numpy as np

from adtally.llm import vector_codes as module
from adtally.llm.vector_codes import vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, code string"


def one_array(rows, parts, entries, rounds):
    x = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 4096).astype(np.int64).reshape(len(rows), parts, -1)
    books = np.stack([x[k] for k in range(min(entries, len(rows)))], axis=1)
    distances = lambda: ((x[:, :, None] - books[None]) ** 2).sum(3)
    for _ in range(rounds):
        at = distances().argmin(2)
        for p in range(parts):
            for e in set(at[:, p]):
                books[p, e] = x[at[:, p] == e, p].sum(0) // (at[:, p] == e).sum()
    found = distances()
    error, digest = found.min(2).sum(1), hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    of_label = {}
    for r, e in zip(rows, error):
        of_label[r[2]] = of_label.get(r[2], 0) + int(e)
    return sorted(((r[0], r[2], bytes(a.astype(np.uint8)).hex(), int(e), of_label[r[2]], digest) for r, a, e in zip(rows, found.argmin(2), error)), key=str)


def test_same_codes_as_one_array(spark, monkeypatch):
    monkeypatch.setattr(module, "RESIDENT", 40)  # several owners for each entry
    rng = random.Random(2)
    rows = [(i, [rng.gauss(i % 3, 0.3) for _ in range(8)], rng.choice([1, 2, None])) for i in range(300)]
    rows += [(300 + i, rows[9][1], 1) for i in range(100)]  # a large group of copies
    rows += [(7, rows[7][1], None), (500, [20_000.0] * 8, 3), (None, [0.5] * 8, 3)]
    odd = [(600, None, 1), (601, [], 1), (602, [math.nan] * 8, 1), (603, [math.inf] + [0.0] * 7, 1), (604, [None] + [0.0] * 7, 1), (605, [1.0], 1)]
    vectors = spark.createDataFrame([(*r, "x") for r in [*rows, *odd]], VECTORS).repartition(5)
    first = sorted(rows, key=lambda r: (r[0] is None, r[0]))
    got = vector_codes(vectors, parts=4, entries=5, rounds=4)
    assert sorted((tuple(r) for r in got.collect()), key=str) == one_array(first, 4, 5, 4)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("vector_parts")]


def test_fewer_vectors_than_entries(spark):
    vectors = spark.createDataFrame([(2, [1.0, 2.0], 1, "x"), (1, [1.0, 3.0], 1, "x")], VECTORS)
    assert [(r.vec_id, r.code, r.error) for r in vector_codes(vectors, parts=2).orderBy("vec_id").collect()] == [(1, "0000", 0), (2, "0001", 0)]
    assert vector_codes(vectors.limit(0)).collect() == []


def test_owners_add_up_what_they_hold(spark):
    """Members dealt out by owner are summed without a shuffle of their own."""
    name = "owned_parts_test"
    spark.range(100).selectExpr("int(id % 2) position", "int(id % 3) entry", "0 salt", "id part").write.bucketBy(4, "position", "entry", "salt").mode("overwrite").saveAsTable(name)
    plan = spark.table(name).groupBy("position", "entry", "salt").count()._jdf.queryExecution().executedPlan().toString()
    spark.sql(f"DROP TABLE {name}")
    assert "Exchange" not in plan
