"""Ranked lexical search: the best documents for each of many queries, by rare and frequent terms they share.

Terms are split among the owners of successive stages, rare ones first.  A stage has one owner for each block of documents,
which holds the block's occurrences of the stage's terms.  The queries come to the owners as bundles: for each query
the documents of the block that matter so far, with their scores.  An owner adds what its terms contribute and passes
the bundle on to the next stage.  Between stages, a document leaves a bundle once all terms still to come can't lift it
among the best; no document that belongs there is ever lost.

All contributions are integers, so the order of additions never changes a score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from adtally.llm.storage import stored
from adtally.llm.text_bytes import NOT_ALNUM, chunks, words

#: Queries answered by one pass over the documents; bounds what each task and the driver hold.
QUERIES = 2_000
#: Scores that one owner holds at a time: documents of a block times queries.
CELLS = 1 << 20
STAGES = 3
UNIT = 1_000_000_000
NO_ID = np.iinfo(np.int64).max


@dataclass
class Terms:
    """The terms of a block of queries: their hashes in ascending order, and which queries hold each."""

    hash: np.ndarray
    first: np.ndarray  # queries[first[t]:first[t + 1]] hold term t
    queries: np.ndarray
    n_queries: int
    block_rows: int  # documents of a block

    @classmethod
    def of(cls, texts: pa.Array, query: np.ndarray, n_queries: int) -> Terms:
        """``query`` tells which query each text belongs to."""
        hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for chunk in chunks(texts):
            found = words(chunk, between=NOT_ALNUM)
            hashes.append(found.hash)
            owners.append(query[chunk.first + found.row])
        terms, at = np.unique(np.concatenate(hashes), return_inverse=True)
        pairs = np.unique(at * max(1, n_queries) + np.concatenate(owners))
        return cls(terms, np.searchsorted(pairs, np.arange(len(terms) + 1) * max(1, n_queries)), pairs % max(1, n_queries), n_queries, max(64, CELLS // max(1, n_queries)))


@dataclass
class Corpus:
    """What scores depend on besides a document's own terms."""

    documents: int
    length: int
    weight: np.ndarray  # of each term
    most: np.ndarray  # the largest contribution of each term to any document
    stage: np.ndarray  # at which each term is added

    def contributions(self, term: np.ndarray, count: np.ndarray, n_terms: np.ndarray) -> np.ndarray:
        """What ``count`` occurrences of ``term`` add to a document of ``n_terms`` terms."""
        return self.weight[term] * _saturated(count, n_terms, self.documents, self.length)


def _saturated(count: np.ndarray, n_terms: np.ndarray, documents: int, length: int) -> np.ndarray:
    norm = 100 - 50 + (50 * n_terms * documents) // length
    return (UNIT * count) // (1000 * count + 20 * norm)


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column and the row of each."""
    return lists.flatten().to_numpy().astype(np.int64), np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())


def count_terms(docs: DataFrame, terms: Terms) -> DataFrame:
    """block, place (in it), doc_id, n_terms, and the occurrences (terms, counts) of ``terms`` in each document that has any term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                found = words(chunk, between=NOT_ALNUM)
                n_terms = np.diff(found.first)
                at = np.minimum(np.searchsorted(terms.hash, found.hash), len(terms.hash) - 1)
                hit = terms.hash[at] == found.hash
                pairs, counts = np.unique(found.row[hit] * len(terms.hash) + at[hit], return_counts=True)
                bounds = np.searchsorted(pairs, np.arange(chunk.rows + 1) * len(terms.hash)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(bounds), pa.array(v.astype(np.int32))) for v in (pairs % len(terms.hash), counts)]
                place = seen + np.arange(chunk.rows)
                seen += chunk.rows
                out = pa.RecordBatch.from_arrays([pa.array(task + place // terms.block_rows), pa.array((place % terms.block_rows).astype(np.int32)),
                                                  batch.column("doc_id").slice(chunk.first, chunk.rows), pa.array(n_terms), *lists],
                                                 ["block", "place", "doc_id", "n_terms", "terms", "counts"])
                yield out.filter(pa.array(n_terms > 0))

    return docs.select("doc_id", "text").mapInArrow(count, "block long, place int, doc_id long, n_terms long, terms array<int>, counts array<int>")


def measure(counted: DataFrame, n: int) -> Corpus | None:
    """Weights of the ``n`` terms over all documents; None if no document has any term."""
    total = counted.agg(F.count("*").alias("documents"), F.sum("n_terms").alias("length")).first()
    if not total.documents:
        return None

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, best = np.zeros(n, np.int64), np.zeros(n, np.int64)
        for batch in batches:
            term, row = _flat(batch.column("terms"))
            count, _ = _flat(batch.column("counts"))
            held += np.bincount(term, minlength=n)
            np.maximum.at(best, term, _saturated(count, batch.column("n_terms").to_numpy()[row], total.documents, total.length))
        on = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(on), pa.array(held[on]), pa.array(best[on])], ["term", "held", "best"])

    rows = counted.select("n_terms", "terms", "counts").mapInArrow(tally, "term long, held long, best long").groupBy("term").agg(F.sum("held").alias("held"), F.max("best").alias("best")).collect()
    held, best = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for r in rows:
        held[r.term], best[r.term] = r.held, r.best
    weight = np.array([math.floor(1000 * math.log((2 * total.documents + 2) / (2 * h + 1))) for h in held.tolist()], np.int64)
    # Equal shares of all occurrences, the rarest terms first.
    order = np.argsort(held, kind="stable")
    stage = np.zeros(n, np.int64)
    stage[order] = np.minimum(STAGES - 1, (np.cumsum(held[order]) - held[order]) * STAGES // max(1, held.sum()))
    return Corpus(total.documents, total.length, weight, weight * best, stage)


def _advance(bundles: DataFrame | None, counted: DataFrame, terms: Terms, corpus: Corpus, stage: int, least: np.ndarray, k: int) -> DataFrame:
    """Bundles after ``stage``: query, and the documents of a block with their scores; after the last stage the ``k`` best.

    ``least`` is a score that at least ``k`` documents reach for each query, or 0.
    """
    n, rows, last = terms.n_queries, terms.block_rows, stage == STAGES - 1
    query_terms = np.repeat(np.arange(len(terms.hash)), np.diff(terms.first))
    left = lambda done: np.bincount(terms.queries, np.where(corpus.stage[query_terms] > done, corpus.most[query_terms], 0), minlength=n).astype(np.int64)
    to_come, open_for_new = left(stage), left(stage - 1) >= least

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The part of each document that this stage's owners hold."""
        for batch in batches:
            term, row = _flat(batch.column("terms"))
            count, _ = _flat(batch.column("counts"))
            mine = corpus.stage[term] == stage
            bounds = pa.array(np.concatenate([[0], np.cumsum(np.bincount(row[mine], minlength=batch.num_rows))]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(bounds, pa.array(v[mine].astype(np.int32))) for v in (term, count)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("block", "place", "doc_id", "n_terms")), *lists], ["block", "place", "doc_id", "n_terms", "terms", "counts"])

    def add(bundle: pa.Table, held: pa.Table) -> pa.Table:
        held = held.combine_chunks()
        scores = np.zeros(rows * n, np.int64)
        for query, places, known in zip(*(bundle.column(c) for c in ("query", "places", "scores"))):
            scores[places.values.to_numpy().astype(np.int64) * n + query.as_py()] = known.values.to_numpy()
        place = held.column("place").to_numpy().astype(np.int64)
        lists = [c.combine_chunks() if isinstance(c := held.column(name), pa.ChunkedArray) else c for name in ("terms", "counts")]
        term, row = _flat(lists[0])
        count, _ = _flat(lists[1])
        gain = corpus.contributions(term, count, held.column("n_terms").to_numpy()[row])
        # One addition for each query that holds the term.
        times = np.diff(terms.first)[term]
        which = np.repeat(terms.first[term] - np.cumsum(times) + times, times) + np.arange(times.sum())
        cell = np.repeat(place[row], times) * n + terms.queries[which]
        on = open_for_new[terms.queries[which]] | (scores[cell] > 0)
        scores += np.bincount(cell[on], np.repeat(gain, times)[on], minlength=rows * n).astype(np.int64)
        table = scores.reshape(rows, n)
        # The k-th best of the block is no better than the k-th best of all.
        bar = np.maximum(least, np.partition(table, rows - k, axis=0)[rows - k]) if rows >= k else least
        query, where = np.nonzero(((table > 0) & (table + to_come >= bar)).T)
        score = table[where, query]
        block = held.column("block")[0].as_py()
        if last:
            ids = np.full(rows, NO_ID)
            ids[place] = held.column("doc_id").fill_null(NO_ID).to_numpy()
            order = np.lexsort((ids[where], -score, query))
            query, where, score = query[order], where[order], score[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            query, where, score = query[rank < k], where[rank < k], score[rank < k]
        present, first = np.unique(query, return_index=True)
        bounds = pa.array(np.append(first, len(query)).astype(np.int32))
        values = [pa.array(ids[where], mask=ids[where] == NO_ID) if last else pa.array(where.astype(np.int32)), pa.array(score)]
        return pa.table([pa.array(np.full(len(present), block)), pa.array(present.astype(np.int32)), *(pa.ListArray.from_arrays(bounds, v) for v in values)],
                        names=["block", "query", "ids" if last else "places", "scores"])

    owned = counted.mapInArrow(own, counted.schema)
    schema = "block long, query int, ids array<long>, scores array<long>" if last else "block long, query int, places array<int>, scores array<long>"
    if bundles is None:  # queries arrive without documents
        bundles = counted.sparkSession.createDataFrame([], "block long, query int, places array<int>, scores array<long>")
    return bundles.groupBy("block").cogroup(owned.groupBy("block")).applyInArrow(add, schema)


def _reached(bundles: DataFrame, n: int, k: int) -> np.ndarray:
    """The ``k``-th best score so far of each query; 0 where fewer documents have one."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = np.zeros((n, k), np.int64)
        for batch in batches:
            for query, scores in zip(batch.column("query").to_pylist(), batch.column("scores")):
                both = np.concatenate([top[query], scores.values.to_numpy()])
                top[query] = np.partition(both, len(both) - k)[len(both) - k:]
        query, at = np.nonzero(top)
        yield pa.RecordBatch.from_arrays([pa.array(query.astype(np.int32)), pa.array(top[query, at])], ["query", "score"])

    ranked = bundles.select("query", "scores").mapInArrow(best, "query int, score long").withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"))))
    out = np.zeros(n, np.int64)
    for r in ranked.where(F.col("rank") == k).select("query", "score").collect():
        out[r.query] = r.score
    return out


def search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents for each query: item_id, rank (from 1), doc_id and score.

    ``docs`` has doc_id and text, ``queries`` item_id and text.  Texts under one item_id form one query; a null text has no
    terms.  Only documents that share a term have a score, and equal scores are ranked by doc_id, rows without one last.
    Queries are answered in blocks of about QUERIES texts, each by a pass over all documents.
    """
    spark = docs.sparkSession
    known = queries.select("item_id", "text").where("text is not null")
    blocks = -(-known.count() // QUERIES)
    schema = StructType([queries.schema["item_id"], *(StructField(f.name, f.dataType) for f in spark.createDataFrame([], "rank int, doc_id long, score long").schema)])
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        found = found.union(_answer(spark, docs, rows, k).select(schema.names))
    return found


def _answer(spark: SparkSession, docs: DataFrame, rows: pa.Table, k: int) -> DataFrame:
    coded = pc.dictionary_encode(rows.column("item_id").combine_chunks(), null_encoding="encode")
    coded = coded.combine_chunks() if isinstance(coded, pa.ChunkedArray) else coded
    n = len(coded.dictionary)
    names = spark.createDataFrame(pa.table([pa.array(np.arange(n, dtype=np.int32)), coded.dictionary], names=["query", "item_id"]))
    empty = names.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    terms = Terms.of(rows.column("text").combine_chunks(), coded.indices.to_numpy().astype(np.int64), n)
    if not len(terms.hash):
        return empty
    counted = stored(count_terms(docs, terms), "term-counts")
    corpus = measure(counted, len(terms.hash))
    if corpus is None:
        return empty
    bundles, least = None, np.zeros(n, np.int64)
    for stage in range(STAGES):
        bundles = stored(_advance(bundles, counted, terms, corpus, stage, least, k), "query-bundles")
        if stage < STAGES - 1:
            least = _reached(bundles, n, k)
    best = bundles.select("query", F.explode(F.arrays_zip("ids", "scores")).alias("d")).select("query", F.col("d.ids").alias("doc_id"), F.col("d.scores").alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(F.broadcast(names), "query")
