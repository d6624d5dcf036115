"""Corpus operators against brute force on small rows.  All texts, secrets included, are made up for these tests."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def frame(spark, rows):
    """Rows of (doc_id, text, source) with an extra column whose name clashes with results."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "x") for i, t, s in rows], SCHEMA)


def prose(rng, n):
    return " ".join(rng.choice(["the", "of", "and"]) if rng.random() < .3 else "".join(rng.choices("abcdeé", k=6)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    base, passage = prose(rng, 120), prose(rng, 30)
    edited = base.split()
    edited[50] = "Changed"
    texts = [base, base, " ".join(edited), None, "", " \n ", "one two", "One  two", passage + " " + prose(rng, 40), prose(rng, 40) + passage,
             passage, "a" * 200, "a" * 90, prose(rng, 6000), prose(rng, 6000)]
    texts.append(texts[-1])
    out = [(i, t, f"s{i % 3}" if i % 5 else None) for i, t in enumerate(texts)]
    return [*out, out[2], (None, base, "s1"), (3, "other text under a repeated id", "s1")]


def test_exact_duplicates(spark, rows):
    from adtally.llm.exact_duplicates import exact_duplicates
    got = exact_duplicates(frame(spark, rows), block_bytes=64).collect()
    groups = {}
    for i, t, _ in rows:
        groups.setdefault(t or "", []).append(i)
    want = sorted((i or -1, max(x for x in groups[t or ""] if x is not None), len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t, _ in rows)
    assert sorted((r.doc_id or -1, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)


def test_repeated_passages(spark, rows):
    from adtally.llm.repeated_passages import cut_repeated_passages
    got = sorted((r.doc_id if r.doc_id is not None else 99, r.n_removed, r.n_spans, bytes(r.kept)) for r in cut_repeated_passages(frame(spark, rows), 50).collect())
    texts, want = [(i if i is not None else 99, (t or "").encode()) for i, t, _ in rows], []
    first = {}
    for i, t in texts:
        for k in range(len(t) - 49):
            first[t[k:k + 50]] = min(i, first.get(t[k:k + 50], 99))
    for i, t in texts:
        gone = [any(first[t[j:j + 50]] < i for j in range(max(0, k - 49), min(k, len(t) - 50) + 1)) for k in range(len(t))]
        want.append((i, sum(gone), sum(k for k, _ in itertools.groupby(gone)), bytes(b for b, g in zip(t, gone) if not g)))
    assert got == sorted(want)


def test_suffix_array_matches_sorting():
    from adtally.llm.suffix_array import suffix_array
    rng = np.random.default_rng(0)
    for _ in range(100):
        data = rng.integers(0, rng.integers(1, 5), rng.integers(0, 60)).astype(np.uint8)
        assert suffix_array(data).tolist() == sorted(range(len(data)), key=lambda i: data.tobytes()[i:])


def test_near_duplicates(spark, rows):
    from adtally.llm.near_duplicates import drop_near_duplicates, near_duplicates
    rows = rows[:16]

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()

    sets = {i: shingles(t) for i, t, _ in rows}
    component = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.permutations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(frame(spark, rows), 4).collect()}
    assert got == {i: (len(sets[i]), component[i], component[i] == i) for i in sets}
    left = drop_near_duplicates(frame(spark, [*rows, rows[0]]), 4)
    assert sorted(r.doc_id for r in left.collect()) == [i for i in sets if component[i] == i] and left.columns == frame(spark, rows).columns


def test_near_duplicates_with_repeated_ids(spark):
    from adtally.llm.near_duplicates import drop_near_duplicates
    rng = random.Random(8)
    one, two, three = (prose(rng, 40) for _ in range(3))
    left = drop_near_duplicates(frame(spark, [(1, one, "a"), (1, two, "a"), (1, two, "a"), (2, three, "a"), (3, one, "a"), (1, None, "a")]))
    assert sorted((r.doc_id, r.text or "") for r in left.collect()) == sorted([(1, ""), (1, two), (2, three), (3, one)])


def test_secrets(spark):
    from adtally.llm.secret_scan import scan_secrets
    value = "Ab1" * 9
    texts = [(0, 'é API_key = "abcdefgh12" password: short token=secret: zzzzzzzz', "a"), (1, "AKIA" + "Q" * 12 + " " + "0f" * 20, "b"),
             (2, value, "a"), (3, "x" + "Zz9" * 9, "a"), (4, "see x" + "Zz9" * 9, "b"), (5, None, None),
             (6, "or x" + "Zz9" * 9 + " instead", "c")]
    got = {r.doc_id: r for r in scan_secrets(frame(spark, texts)).collect()}
    patterns = {"assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
                "access": ("AKIA[A-Z0-9]+", 0, 16), "hex": ("[0-9a-f]+", 0, 32)}
    for i, t, _ in texts:
        spans = sorted((m.start(), k, m.end(), kind) for k, (kind, (p, g, n)) in enumerate(patterns.items()) for m in re.finditer(p, t or "") if len(m[g]) >= n)
        assert got[i].base == ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in spans)
    assert got[2].spans == "bare:0:27" and got[3].spans == got[4].spans == got[6].spans == ""  # the value of several owners is an example


def test_bare_values_that_other_patterns_cover(spark):
    from adtally.llm.secret_scan import BARE, PATTERNS, scan_secrets
    rng = random.Random(21)
    parts = ["Ab1" * 9, "token=" + "Zz9" * 9, "0f" * 17, "AKIA" + "Q7" * 9, " ", " ", "=", "x", "é ", "secret: short "]  # made up
    texts = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(1, 9))), f"s{i}") for i in range(200)]
    got = {r.doc_id: r for r in scan_secrets(frame(spark, texts), max_owners=10**6).collect()}
    for i, t, _ in texts:
        base = [(m.start(), k, m.end(), kind) for k, (kind, (p, g, n)) in enumerate(PATTERNS.items()) for m in re.finditer(p, t) if len(m[g]) >= n]
        bare = [(m.start(), 3, m.end(), "bare") for m in re.finditer(BARE[0], t) if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])
                and not any(b[0] < m.end() <= b[2] and (b[3] == "assign" or b[0] <= m.start()) for b in base)]
        told = lambda spans: ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans))
        assert (got[i].base, got[i].spans) == (told(base), told(base + bare)), t


def test_secrets_of_one_letter_case(spark):
    from adtally.llm.secret_scan import scan_secrets
    lower, upper = "k3y" * 9, "K3Y" * 9  # made up
    texts = [(0, lower, "a"), (1, upper, "a"), (2, "0f" * 20, "a"), (3, f"my_token={lower}1", "a"), (4, "letters" * 9, "a")]
    got = {r.doc_id: (r.spans, r.n_live) for r in scan_secrets(frame(spark, texts)).collect()}
    assert got == {0: ("bare:0:27", 1), 1: ("bare:0:27", 1), 2: ("hex:0:40", 1), 3: ("assign:3:37", 1), 4: ("", 0)}


def test_copied_text_keeps_its_secret_live(spark):
    from adtally.llm.secret_scan import scan_secrets
    rng = random.Random(6)
    leak, example = "Ab1" * 9, "Zz9" * 9  # made up
    text = f"{prose(rng, 60)} {leak} {prose(rng, 60)}".split()
    copies = [(i, " ".join("edited" if i % 2 and k == 5 * i else w for k, w in enumerate(text)), f"s{i}") for i in range(12)]
    others = [(i, f"{prose(rng, 60)} {example} {prose(rng, 60)}", f"s{i}") for i in range(12, 24)]
    got = {r.doc_id: r.n_live for r in scan_secrets(frame(spark, [*copies, *others])).collect()}
    assert got == {i: int(i < 12) for i in range(24)}


def test_source_mix(spark):
    from adtally.llm.source_mix import mix_copies, mixed_documents
    rng = random.Random(1)
    sized = spark.createDataFrame([(i, rng.choice(["a", "b", "c", None]), rng.randint(0, 50)) for i in range(3000)], "doc_id long, source string, size long")
    got = mix_copies(sized, [5, 2, 1]).toPandas()
    by = got.assign(taken=got.copies * got["size"], source=got.source.fillna("~")).groupby("source").agg(taken=("taken", "sum"), target=("target", "first"), own=("source_size", "first"))
    assert abs(by.target.sum() - by.own.sum()) < 1e-3 and (by.target <= 3 * by.own + 1e-6).all() and got.copies.between(0, 3).all()
    assert ((by.taken - by.target).abs() <= 100).all()
    mixed = mixed_documents(frame(spark, [(1, "a b", "x"), (2, None, None)]), [1])  # a source without words has a target of 0
    assert [r.doc_id for r in mixed.collect()] == [1]
    assert mix_copies(sized.limit(0), [5, 2, 1]).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_records(spark, rows, scratch, name):
    from tokenizers import Tokenizer

    from adtally.llm.token_records import read_token_records, write_token_records
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    index = write_token_records(frame(spark, rows), f"{scratch}/records", path, 1)
    got = sorted((r.start, r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in read_token_records(index, f"{scratch}/records").collect())
    coder = Tokenizer.from_file(path)
    assert sorted((i or 0, ids) for _, i, ids in got) == sorted((i or 0, coder.encode(t or "", add_special_tokens=False).ids + [1]) for i, t, _ in rows)
    assert [s for s, _, _ in got] == [0, *itertools.accumulate(len(ids) for _, _, ids in got[:-1])]
    assert [i for _, i, _ in got if i is not None] == sorted(i for i, _, _ in rows if i is not None)


def test_crc32c_of_known_strings():
    from adtally.llm.checksums import crc32c
    assert crc32c(np.frombuffer(b"123456789" + bytes(32), np.uint8), np.array([0, 9, 41])).tolist() == [0xE3069283, 0x8A9136AA]


def test_benchmark_leaks(spark):
    from adtally.llm.decontaminate import drop_leaks, find_leaks
    rng = random.Random(2)
    item, other = prose(rng, 30), prose(rng, 20)
    edited = item.split()
    edited[7], edited[19] = "new", "words"
    docs = frame(spark, [(0, prose(rng, 80) + " " + item + ".", "a"), (1, " ".join(edited), "a"), (2, prose(rng, 300), "a"), (3, None, None), (4, item[:60], "a")])
    benchmark = spark.createDataFrame([(7, item), (8, other), (9, None), (10, "short one")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()) == [(0, 7), (1, 7)]
    assert sorted(r.doc_id for r in drop_leaks(docs, benchmark).collect()) == [2, 3, 4]
    assert drop_leaks(docs, benchmark.limit(0)).count() == 5


def test_leaks_are_judged_by_row(spark):
    from adtally.llm.decontaminate import drop_leaks
    rng = random.Random(12)
    item, clean = prose(rng, 30), prose(rng, 60)
    docs = frame(spark, [(1, clean, "a"), (1, item, "a"), (None, item, "a"), (None, clean, "a"), (None, None, "a")])
    left = drop_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == [(0, ""), (0, clean), (1, clean)] and left.columns == docs.columns


def test_edited_copies_score_as_by_full_alignment(spark):
    from adtally.llm.decontaminate import SEED_WORDS, find_leaks

    def best(item, text):
        """Smith-Waterman over the whole text, cell by cell."""
        before, top = [0] * (len(text) + 1), 0
        for a in item:
            now = [0]
            for k, b in enumerate(text):
                now.append(max(0, before[k] + (2 if a == b else -1), before[k + 1] - 1, now[k] - 1))
            before, top = now, max(top, *now)
        return top / (2 * len(item))

    rng = random.Random(3)
    items = [[f"{n}w{k}" for k in range(rng.randint(8, 40))] for n in range(6)]
    texts = []
    for _ in range(120):
        copy = []
        for w in rng.choice(items):
            kind, edits = rng.random(), rng.choice([.1, .3])
            copy += [] if kind < edits / 3 else ["new"] if kind < edits / 2 else [w, *["put", "in", "here"][: rng.randint(1, 3)]] if kind < edits else [w]
        texts.append([*prose(rng, rng.randint(0, 30)).split(), *copy, *prose(rng, rng.randint(0, 30)).split()])
    runs = lambda words: {tuple(words[k: k + SEED_WORDS]) for k in range(len(words) - SEED_WORDS + 1)}
    want = {(i, n): round(s, 6) for i, t in enumerate(texts) for n, item in enumerate(items) if runs(item) & runs(t) and (s := best(item, t)) >= 0.5}
    benchmark = spark.createDataFrame([(n, " ".join(i)) for n, i in enumerate(items)], "item_id long, text string")
    got = find_leaks(frame(spark, [(i, " ".join(t), "a") for i, t in enumerate(texts)]), benchmark).collect()
    assert len(want) > 80 and {(r.doc_id, r.item_id): round(r.score, 6) for r in got} == want


def test_short_benchmark_items(spark):
    from adtally.llm.decontaminate import find_leaks
    docs = frame(spark, [(0, "It says: Forty two.", "a"), (1, "forty and two", "a"), (2, "Paris", "a"), (3, "forty", "a"), (4, "two", "a")])
    benchmark = spark.createDataFrame([(1, "forty two"), (2, "paris"), (3, " ")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.score) for r in find_leaks(docs, benchmark).collect()) == [(0, 1, 1.0), (2, 2, 1.0)]


def test_benchmark_leaks_in_many_documents(spark):
    from adtally.llm.decontaminate import find_leaks
    rng = random.Random(5)
    item, other = ([f"{name}{i}" for i in range(30)] for name in ("first", "second"))
    edited = [w if i not in (7, 15, 23) else "changed" for i, w in enumerate(item)]
    copies = [(i, f"{prose(rng, 20)} {' '.join(edited)}", "a") for i in range(40)]
    quotes = [(i, f"{prose(rng, 20)} {' '.join(other[:21])} {prose(rng, 20)}", "a") for i in range(40, 80)]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other))], "item_id long, text string")
    got = {(r.doc_id, r.item_id): round(r.score, 2) for r in find_leaks(frame(spark, [*copies, *quotes]), benchmark).collect()}
    assert got == {(i, 7): 0.85 for i in range(40)} | {(i, 8): 0.7 for i in range(40, 80)}


def test_held_out_accuracy(spark):
    from adtally.llm import queries
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = queries.table(spark, folder, "labels")
    for found, label in ((queries.toxicity(spark, folder), "toxic"), (queries.quality(spark, folder), "quality")):
        share = found.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]
        assert share > 0.97, label
    langs = queries.document_languages(spark, folder).where("held_out").join(queries.table(spark, folder, "documents"), "doc_id")
    assert langs.where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


def test_toxicity_with_few_labels(spark):
    from adtally.llm.toxicity import drop_toxic
    rng = random.Random(7)
    texts = [(i, prose(rng, 30) + (" you grumblewort" if i % 10 == 0 else ""), "a") for i in range(100)]  # made-up insult
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(60)], "doc_id long, toxic int")
    assert sorted(r.doc_id for r in drop_toxic(frame(spark, texts), labels).collect()) == [i for i in range(100) if i % 10]


def test_classifiers_without_labels(spark):
    from adtally.llm.language_id import languages
    from adtally.llm.quality import quality_scores
    from adtally.llm.toxicity import drop_toxic
    docs = frame(spark, [(0, "text", "a"), (1, None, None), (None, "", "a")])
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert drop_toxic(docs, none).collect() == docs.collect()
    assert quality_scores(docs, none, F.lit(True)).where("score = 0.5").count() == 3
    assert {r.doc_id: r.lang_pred for r in languages(docs, F.lit(True)).collect()} == {0: "en", 1: "und", None: "und"}
