"""The whole pipeline over a few documents, all made up for the test."""

import os
import random

import numpy as np


def test_stages_keep_what_they_should(spark, scratch):
    import corpus_pipeline
    from adtally.llm.token_records import encoder

    rng = random.Random(13)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))
    item, copied = prose(30), prose(60)
    texts = {i: prose(50) for i in range(200)}
    toxic = {i for i in texts if i % 10 == 3}
    texts |= {i: f"{texts[i]} you grumblewort" for i in toxic}  # made-up insult
    texts |= {200: copied, 201: copied, 202: copied + " end", 203: f"{prose(20)} {item} {prose(20)}", 204: None, 205: ""}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    rows += [(7, prose(40), "en", "s", 1), (None, prose(40), "en", "s", 1), (None, item, "en", "s", 1)]  # other texts under a repeated or missing id
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic), 1) for i in range(150)], "doc_id long, toxic int, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    left, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == columns
        docs.write.parquet(f"{scratch}/{name.replace(' ', '-')}")
        docs = spark.read.parquet(f"{scratch}/{name.replace(' ', '-')}")
        left[name] = sorted((r.doc_id if r.doc_id is not None else -1, r.text or "") for r in docs.collect())
    everything = sorted((r[0] if r[0] is not None else -1, r[1] or "") for r in rows)
    assert left["toxicity"] == [r for r in everything if r[0] not in toxic]
    assert left["near duplicates"] == [r for r in left["toxicity"] if r[0] not in (201, 202)]
    assert left["benchmark"] == [r for r in left["near duplicates"] if item not in r[1]]
    assert left["source mix"] == left["benchmark"]  # the only source takes all of its words once

    index = corpus_pipeline.run(spark, scratch)
    coder = encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    sizes = sorted(len(np.frombuffer(ids, coder.dtype)) + 1 for ids in coder.encode([t for _, t in left["source mix"]]))
    assert sorted(r.n_tokens for r in index.collect()) == sizes
