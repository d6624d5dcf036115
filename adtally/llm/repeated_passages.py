"""Removal of passages that already stand in an earlier document, by suffix arrays over shards.

A passage is any string of ``size`` bytes.  Equal passages have to meet in one shard without sending every text everywhere:

1. Each passage is led by its anchor, the short string in it with the smallest hash.  Neighbouring passages mostly share
   their anchor and are handled as one slice.  Blocks of documents report the hashes of their anchors, and learn
   which ones other documents have as well.
2. Slices with such an anchor go to the anchor's shard, each once per block.  The shard sorts all suffixes of its slices
   (see ``suffix_array``); equal passages are neighbours there, and all but those of the first document are repeats.
3. Each block marks the repeats in its documents and cuts them out.

An anchor with very many slices, such as the edge of a line that a large part of all documents quotes, would fill its
shard.  Its passages travel one by one and are dealt by their own hash instead.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.suffix_array import shares_prefix, suffix_array
from adtally.llm.text_bytes import CHUNK_BYTES, U64, chunks, mix, prefix_sums, span_hash

ANCHOR_BYTES = 24
#: Bytes looked at together when anchors are sought; arrays of this length stay in a core's cache.
PIECE_BYTES = 1 << 16
BLOCK_BYTES = 4 * CHUNK_BYTES
#: Occurrences from which an anchor's passages are dealt one by one.
WIDE = 20_000
_LAST = np.iinfo(np.int64).max


@dataclass
class Slices:
    """Runs of neighbouring passages with one anchor: document row, place in the block's text, number of passages."""

    row: np.ndarray
    start: np.ndarray
    passages: np.ndarray
    anchor: np.ndarray

    def take(self, keep: np.ndarray) -> Slices:
        return Slices(self.row[keep], self.start[keep], self.passages[keep], self.anchor[keep])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = np.minimum(values[:-step], values[step:]), done + step
    return values


def _text(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    whole = next(chunks(texts, limit=1 << 62), None)
    return (whole.data, whole.offsets) if whole else (np.zeros(0, np.uint8), np.zeros(1, np.int64))


def find_slices(data: np.ndarray, offsets: np.ndarray, size: int) -> Slices:
    """All passages of the texts, led by their anchors."""
    parts = []
    for low in range(0, len(data), PIECE_BYTES):
        piece = data[low: low + PIECE_BYTES + size - 1]
        if len(piece) < size:
            break
        eight = np.zeros(len(piece) - 7, np.uint64)
        for k in range(8):
            eight |= piece[k: len(piece) - 7 + k].astype(np.uint64) << U64(8 * k)
        hashes = np.zeros(len(piece) - ANCHOR_BYTES + 1, np.uint64)
        for k in range(0, ANCHOR_BYTES, 8):
            hashes = mix(hashes + eight[k: k + len(hashes)])
        mask = U64((1 << 17) - 1)  # the low bits hold the place, so that the first of equal anchors leads
        leads = _sliding_minimum((hashes & ~mask) | np.arange(len(hashes), dtype=np.uint64), size - ANCHOR_BYTES + 1)
        lead = (leads & mask).astype(np.int64)
        at = np.arange(low, low + len(lead))
        row = np.searchsorted(offsets, at, "right") - 1
        inside = at + size <= offsets[row + 1]
        first = np.flatnonzero(inside & np.concatenate([[True], (lead[1:] != lead[:-1]) | (row[1:] != row[:-1])]))
        ends = np.concatenate([[0], np.cumsum(inside)])
        upto = np.append(first[1:], len(lead))
        parts.append(Slices(row[first], at[first], ends[upto] - ends[first], hashes[lead[first]]))
    if not parts:
        return Slices(*(np.zeros(0, np.int64),) * 3, np.zeros(0, np.uint64))
    return Slices(*(np.concatenate([getattr(p, f) for p in parts]) for f in ("row", "start", "passages", "anchor")))


def _split(keys: np.ndarray, shards: int) -> list[tuple[int, np.ndarray]]:
    """Which entries go to each shard, in their order."""
    shard = (mix(keys) % U64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    names, first = np.unique(shard[order], return_index=True)
    return list(zip(names.tolist(), np.split(order, first[1:])))


def _arrays(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(b or b"", kind) for b in column.to_pylist()]


def _join(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *parts])


class _Block:
    """The slices of a block's documents, and the distinct ones among those whose anchor occurs elsewhere too."""

    def __init__(self, docs: pa.Table, size: int):
        # Shuffles deliver rows in any order; each pass over a block has to find the same slices.
        self.docs = docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = docs["doc_id"].fill_null(_LAST).to_numpy()
        self.data, self.offsets = _text(docs["text"])
        self.size, self.slices = size, find_slices(self.data, self.offsets, size)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct anchors and in how many documents each occurs."""
        s = self.slices
        order = np.lexsort((s.row, s.anchor))
        anchor, row = s.anchor[order], s.row[order]
        new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])])[: len(anchor)]
        return np.unique(anchor[new], return_counts=True)

    def share(self, answers: pa.Table, shards: int) -> None:
        """Keep the slices with shared anchors; ``answers`` has a state per anchor and shard."""
        anchors, _ = self.anchors()
        state, told = np.zeros(len(anchors), np.uint8), dict(zip(answers["shard"].to_pylist(), _arrays(answers["state"], np.uint8)))
        for shard, some in _split(anchors, shards):
            state[some] = told.get(shard, 0)
        each = state[np.searchsorted(anchors, self.slices.anchor)]
        self.slices, each = self.slices.take(each > 0), each[each > 0]
        # Wide anchors deal single passages, by what these hold.
        times = np.where(each == 2, self.slices.passages, 1)
        of = np.repeat(np.arange(len(times)), times)
        s, wide = self.slices.take(of), each[of] == 2
        s.start += np.arange(len(of)) - (np.cumsum(times) - times)[of]
        s.passages[wide] = 1
        text_hash = span_hash(prefix_sums(self.data), s.start, s.start + s.passages + self.size - 1)
        order = np.lexsort((self.ids[s.row], text_hash))
        self.slices, text_hash = s.take(order), text_hash[order]
        new = np.concatenate([[True], text_hash[1:] != text_hash[:-1]])[: len(order)]
        self.entry = np.cumsum(new) - 1
        self.distinct = self.slices.take(new)
        self.owner = self.ids[self.distinct.row]
        self.leads = np.where(wide[order][new], text_hash[new], self.distinct.anchor)
        self.shards = _split(self.leads, shards)


def _bytes_of(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    return data[np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())]


def _repeats(data: np.ndarray, passages: np.ndarray, owner: np.ndarray, lead: np.ndarray, size: int) -> np.ndarray:
    """For each slice in ``data`` a bit per passage: it also stands in a slice of an earlier owner."""
    length = passages + size - 1
    first = np.cumsum(length) - length
    # Equal slices need no sorting of suffixes: all but those of the first owner are repeats.
    content = span_hash(prefix_sums(data), first, first + length)
    order = np.lexsort((owner, content))
    new = np.concatenate([[True], content[order][1:] != content[order][:-1]])
    one, entry = order[new], np.empty(len(order), np.int64)
    entry[order] = np.cumsum(new) - 1
    bits = np.zeros(len(one), np.uint64)
    _, place, count = np.unique(lead[one], return_inverse=True, return_counts=True)
    some = np.flatnonzero(count[place] > 1)
    if len(some):
        chosen = one[some]
        bits[some] = _sorted_repeats(_bytes_of(data, first[chosen], length[chosen]), passages[chosen], owner[chosen], size)
    return np.where(owner > owner[one][entry], ~U64(0), bits[entry])


def _sorted_repeats(data: np.ndarray, passages: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
    """The same for slices that all differ, by the suffix array of their text."""
    length = passages + size - 1
    first = np.cumsum(length) - length
    place = np.repeat(first - (np.cumsum(passages) - passages), passages) + np.arange(passages.sum())
    owners = np.full(len(data), _LAST)
    owners[place] = np.repeat(owner, passages)
    order = suffix_array(data, size)
    group = np.cumsum(~shares_prefix(data, order, size)[order]) - 1
    earliest = np.minimum.reduceat(owners[order], np.flatnonzero(np.diff(group, prepend=-1)))
    again = np.zeros(len(data), bool)
    again[order] = earliest[group] < owners[order]
    bits = again[place].astype(np.uint64) << (place - np.repeat(first, passages)).astype(np.uint64)
    return np.bitwise_or.reduceat(bits, np.cumsum(passages) - passages)


def cut_repeated_passages(docs: DataFrame, size: int = 50) -> DataFrame:
    """Remove every byte that a string of ``size`` bytes covers which also starts in a document with a smaller doc_id.

    Texts are UTF-8 bytes; null is empty.  Overlapping strings count, they never cross documents, and are judged on the
    input.  ``size`` is 32 to 87.  Returns one row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans (runs removed)
    and kept (binary: what is left).  Rows with one doc_id take nothing from each other; those without one come last.
    """
    if not ANCHOR_BYTES + 8 <= size < ANCHOR_BYTES + 64:
        raise ValueError("size must be 32 to 87")
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = int(total // BLOCK_BYTES + int(spark.conf.get("spark.sql.shuffle.partitions")))
    blocks = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(shards)).alias("block"))

    def report(key: tuple, rows: pa.Table) -> pa.Table:
        anchors, counts = _Block(rows, size).anchors()
        parts = _split(anchors, shards)
        return pa.table({"shard": pa.array([s for s, _ in parts], pa.int64()), "block": pa.array([key[0].as_py()] * len(parts), pa.int64()),
                         "anchors": pa.array([(anchors[p] >> U64(32)).astype(np.uint32).tobytes() for _, p in parts], pa.binary()),
                         "counts": pa.array([np.minimum(counts[p], 65535).astype(np.uint16).tobytes() for _, p in parts], pa.binary())})

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        anchors, counts = _arrays(rows["anchors"], np.uint32), _join(_arrays(rows["counts"], np.uint16), np.uint16)
        _, place = np.unique(_join(anchors, np.uint32), return_inverse=True)
        documents = np.bincount(place, counts)[place]
        state = (documents > 1).astype(np.uint8) + (documents > WIDE)
        parts = np.split(state.astype(np.uint8), np.cumsum([len(a) for a in anchors])[:-1])
        return pa.table({"shard": rows["shard"], "block": rows["block"], "state": pa.array([p.tobytes() for p in parts], pa.binary())})

    def send(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(rows, size)
        block.share(answers, shards)
        d = block.distinct
        parts = [(s, _bytes_of(block.data, d.start[p], d.passages[p] + size - 1), d.passages[p], block.owner[p], block.leads[p] >> U64(32)) for s, p in block.shards]
        return pa.table({"shard": pa.array([p[0] for p in parts], pa.int64()), "block": pa.array([key[0].as_py()] * len(parts), pa.int64()),
                         **{name: pa.array([p[k].astype(kind).tobytes() for p in parts], pa.binary())
                            for k, name, kind in ((1, "slices", np.uint8), (2, "passages", np.uint8), (3, "owners", np.int64), (4, "leads", np.uint32))}})

    def sort(key: tuple, rows: pa.Table) -> pa.Table:
        passages = _arrays(rows["passages"], np.uint8)
        found = _repeats(_join(_arrays(rows["slices"], np.uint8), np.uint8), _join(passages, np.uint8).astype(np.int64),
                         _join(_arrays(rows["owners"], np.int64), np.int64), _join(_arrays(rows["leads"], np.uint32), np.uint32), size)
        parts = np.split(found, np.cumsum([len(p) for p in passages])[:-1])
        return pa.table({"shard": rows["shard"], "block": rows["block"], "repeats": pa.array([p.tobytes() for p in parts], pa.binary())})

    def cut(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(rows, size)
        block.share(answers.select(["shard", "state"]), shards)
        repeats, told = np.zeros(len(block.owner), np.uint64), dict(zip(answers["shard"].to_pylist(), answers["repeats"].to_pylist()))
        for shard, some in block.shards:
            repeats[some] = np.frombuffer(told[shard], np.uint64)
        s = block.slices
        bits = np.where(block.ids[s.row] > block.owner[block.entry], ~U64(0), repeats[block.entry])
        of = np.repeat(np.arange(len(s.row)), s.passages)
        place = np.arange(len(of)) - (np.cumsum(s.passages) - s.passages)[of]
        starts = (s.start[of] + place)[(bits[of] >> place.astype(np.uint64)) & U64(1) == 1]
        change = np.bincount(starts, minlength=len(block.data) + 1) - np.bincount(starts + size, minlength=len(block.data) + 1)
        gone = np.cumsum(change)[:-1] > 0
        begins = gone & ~np.concatenate([[False], gone[:-1]])[: len(gone)]
        begins[block.offsets[:-1][np.diff(block.offsets) > 0]] |= gone[block.offsets[:-1][np.diff(block.offsets) > 0]]
        count = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[block.offsets])
        kept = [block.data[a:b][~gone[a:b]].tobytes() for a, b in zip(block.offsets[:-1], block.offsets[1:])]
        return pa.table({"doc_id": block.docs["doc_id"], "n_bytes": np.diff(block.offsets), "n_removed": count(gone), "n_spans": count(begins), "kept": pa.array(kept, pa.binary())})

    reported = blocks.groupBy("block").applyInArrow(report, "shard long, block long, anchors binary, counts binary")
    states = reported.groupBy("shard").applyInArrow(compare, "shard long, block long, state binary")
    sent = blocks.groupBy("block").cogroup(states.groupBy("block")).applyInArrow(send, "shard long, block long, slices binary, passages binary, owners binary, leads binary")
    sorted_ = sent.groupBy("shard").applyInArrow(sort, "shard long, block long, repeats binary")
    answers = states.join(sorted_, ["shard", "block"], "full")
    return (blocks.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
