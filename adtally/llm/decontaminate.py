"""Benchmark decontamination: rare shared word runs as seeds, then local alignment.

A seed is a run of a few words of a test item; over the whole corpus it is counted how many documents hold it.  In each
document that shares seeds with an item, the item is first aligned with the words around the rarest of them
(Smith-Waterman), which also scores edited copies.  The places of more common seeds follow only where the words around
them could score better still, so runs of common words cost little and yet no copy that holds a seed is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.text_bytes import Chunk, Words, chunks, mix, word_hashes, words

SEED_WORDS = 3
#: Test items that one pass over the documents looks for; bounds what each task holds.
BLOCK_ITEMS = 5_000
#: Size of the table that says which words an item may hold; a power of two.
WORD_SLOTS = 1_024
MATCH, MISMATCH, GAP = 2, -1, -1


@dataclass
class Seeds:
    """Seed hashes in ascending order with the item and the place in it that each belongs to."""

    hash: np.ndarray
    item: np.ndarray
    place: np.ndarray


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words."""
    out = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        out = mix(out + hashes[k: k + len(out)])
    return out


def item_seeds(items: list[np.ndarray]) -> Seeds:
    """The seeds of all items; one of fewer than SEED_WORDS words has a single seed, all its words."""
    runs = [_runs(h, min(max(1, len(h)), SEED_WORDS)) for h in items]
    found = (np.concatenate([np.zeros(0, np.uint64), *runs]), np.repeat(np.arange(len(items)), [len(r) for r in runs]),
             np.concatenate([np.zeros(0, int), *(np.arange(len(r)) for r in runs)]))
    order = np.argsort(found[0], kind="stable")
    return Seeds(*(column[order] for column in found))


def _hits(chunk: Chunk, found: Words, wanted: np.ndarray, sizes: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Plain word hashes, and the words at which a run of one of ``sizes`` in ``wanted`` (sorted) starts, with its hash."""
    plain = found.span_hash(*found.without_marks(chunk))
    hits, hashes = [np.zeros(0, int)], [np.zeros(0, np.uint64)]
    for size in sizes:
        runs = _runs(plain, size)
        if len(runs):
            at = np.minimum(np.searchsorted(wanted, runs), len(wanted) - 1)
            hits.append(np.flatnonzero((wanted[at] == runs) & (found.row[: len(runs)] == found.row[size - 1:])))
            hashes.append(runs[hits[-1]])
    return plain, np.concatenate(hits), np.concatenate(hashes)


def align(items: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Best local alignment score of each row of word hashes with the same row of ``texts``; 0 pads and matches nothing."""
    steps = np.arange(texts.shape[1]) * GAP
    before, best = np.zeros((len(items), texts.shape[1] + 1), np.int32), np.zeros(len(items), np.int32)
    for word in items.T:
        now = np.maximum(before[:, :-1] + np.where((texts == word[:, None]) & (word[:, None] != 0), MATCH, MISMATCH), before[:, 1:] + GAP)
        now = np.maximum.accumulate(np.maximum(now, 0) - steps, axis=1) + steps
        before[:, 1:] = now
        best = np.maximum(best, now.max(1, initial=0))
    return best


@dataclass
class Items:
    """A block of test items with what is needed to look for them in any text."""

    ids: np.ndarray
    words: list[np.ndarray]
    seeds: Seeds
    wanted: np.ndarray
    sizes: np.ndarray
    seed_sizes: list[int]
    holds: np.ndarray
    held: np.ndarray  # documents that hold each of ``wanted``

    @classmethod
    def of(cls, ids: np.ndarray, texts: list[str]) -> Items:
        found = word_hashes(texts)
        seeds = item_seeds(found)
        holds = np.zeros((len(found), WORD_SLOTS), bool)
        for i, hashes in enumerate(found):
            holds[i, _slot(hashes)] = True
        return cls(ids, found, seeds, np.unique(seeds.hash), np.array([len(i) for i in found], int), sorted({min(len(i), SEED_WORDS) for i in found if len(i)}), holds,
                   np.zeros(len(np.unique(seeds.hash)), np.int64))

    def counted(self, docs: DataFrame) -> Items:
        """The same items, with the number of documents that hold each seed."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = np.zeros(len(self.wanted), np.int64)
            for batch in batches:
                for chunk in chunks(batch.column("text")) if len(self.wanted) else []:
                    found = words(chunk)
                    _, hit, runs = _hits(chunk, found, self.wanted, self.seed_sizes)
                    seed = np.unique(found.row[hit] * len(held) + np.searchsorted(self.wanted, runs)) % max(1, len(held))
                    held += np.bincount(seed, minlength=len(held))
            on = np.flatnonzero(held)
            yield pa.RecordBatch.from_arrays([pa.array(on), pa.array(held[on])], ["seed", "held"])

        held = np.zeros(len(self.wanted), np.int64)
        for r in docs.select("text").mapInArrow(count, "seed long, held long").groupBy("seed").agg(F.sum("held").alias("held")).collect():
            held[r.seed] = r.held
        return replace(self, held=held)

    def leaks(self, texts: pa.Array, least: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rows of ``texts`` that hold an item, with the item and its best score."""
        sizes = self.sizes
        for chunk in chunks(texts) if len(self.wanted) else []:
            found = words(chunk)
            plain, hit, runs = _hits(chunk, found, self.wanted, self.seed_sizes)
            low, high = np.searchsorted(self.seeds.hash, runs), np.searchsorted(self.seeds.hash, runs, "right")
            seed = np.repeat(low - np.concatenate([[0], np.cumsum(high - low)[:-1]]), high - low) + np.arange((high - low).sum())
            at, item = np.repeat(hit, high - low), self.seeds.item[seed]
            # One comparison for all seeds that put the item at about the same place of a text.
            slack = np.maximum(sizes[item] // 4, 4)
            start = at - self.seeds.place[seed]
            pair, about = found.row[at] * len(sizes) + item, start // slack
            held = self.held[np.searchsorted(self.wanted, np.repeat(runs, high - low))]
            once = np.lexsort((held, about, pair))
            once = once[(np.diff(pair[once], prepend=-1) != 0) | (np.diff(about[once], prepend=0) != 0)]
            once = once[np.lexsort((held[once], pair[once]))]
            rarest = np.diff(pair[once], prepend=-1) != 0
            which = np.cumsum(rarest) - 1
            best = np.zeros(len(once))  # of each document and item, in the order of ``which``
            for turn in (rarest, ~rarest):
                places = np.flatnonzero(turn)
                places = places[np.argsort(sizes[item[once[places]]], kind="stable")]
                for some in np.array_split(places, -(-len(places) // 512)) if len(places) else []:
                    score = self._align(found, plain, found.row[at[once[some]]], item[once[some]], start[once[some]], np.maximum(least, best[which[some]]), least)
                    np.maximum.at(best, which[some], score)
            leaked = once[rarest][best[: rarest.sum()] >= least]
            yield chunk.first + found.row[at[leaked]], item[leaked], best[: rarest.sum()][best[: rarest.sum()] >= least]

    def _align(self, found: Words, plain: np.ndarray, row: np.ndarray, item: np.ndarray, start: np.ndarray, bar: np.ndarray, least: float) -> np.ndarray:
        """Scores of items with the words of a row from about ``start`` on; 0 where they can't reach ``bar``."""
        sizes, most = self.sizes[item], int(self.sizes[item].max())
        # As many words as a copy of the wanted score can have too much, on either side.
        beside = int(np.ceil(MATCH * (1 - least) / -GAP * most)) + max(most // 4, 4)
        places = start[:, None] - beside + np.arange(most + 2 * beside)
        inside = (places >= found.first[row][:, None]) & (places < found.first[row + 1][:, None])
        near = np.where(inside, plain[np.clip(places, 0, len(plain) - 1)], np.uint64(0))
        # A score is at most the share of the item's words that the place could match.
        common = (self.holds[item[:, None], _slot(near)] & inside).sum(1)
        likely = np.flatnonzero(common / sizes >= bar)
        padded = np.zeros((len(likely), most), np.uint64)
        for k, i in enumerate(item[likely]):
            padded[k, : self.sizes[i]] = self.words[i]
        score = np.zeros(len(item))
        score[likely] = align(padded, near[likely]) / (MATCH * sizes[likely])
        return score


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(WORD_SLOTS)).astype(int)


def _blocks(docs: DataFrame, benchmark: DataFrame) -> Iterator[Items]:
    """The test items in blocks of about BLOCK_ITEMS, which bounds what the driver and each task hold at once."""
    ordered = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text")
    blocks = -(-ordered.count() // BLOCK_ITEMS)
    for block in range(blocks):
        rows = ordered.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        yield Items.of(rows["item_id"].to_numpy(zero_copy_only=False), rows["text"].to_pylist()).counted(docs)


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """Documents that hold a test item or an edited copy of one.

    ``benchmark`` has item_id and text.  Returns doc_id, item_id and score (the alignment's share of a perfect one, at
    least ``least``), one row per document and item.  Null texts hold nothing; items of fewer than SEED_WORDS words are
    found only whole.  The benchmark is worked through in blocks of BLOCK_ITEMS items, each against all documents.
    """
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, score double")
    for items in _blocks(docs, benchmark):

        def look(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, item, score in items.leaks(batch.column("text"), least):
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), pa.array(items.ids[item]), pa.array(score)], ["doc_id", "item_id", "score"])

        found = found.union(docs.select("doc_id", "text").mapInArrow(look, found.schema))
    return found.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text holds no test item, with all their columns.

    Every row is judged by its own text, whatever its id.
    """
    for items in _blocks(docs, benchmark):

        def keep(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for row, _, _ in items.leaks(batch.column("text"), least):
                    clean[row] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
