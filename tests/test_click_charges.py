"""Live charges against charging all clicks at once; the feed is made up for the test."""

import collections
import datetime as dt
import os
import random

import pytest

from adtally.streaming import charges as S

START = dt.datetime(2024, 2, 1, 21)


@pytest.fixture(scope="module")
def feed():
    """Deliveries in order, over midnight, with repeats, latecomers and a session that never stops clicking."""
    rng = random.Random(9)
    out = []
    for i in range(900):
        at = START + dt.timedelta(seconds=rng.randint(0, 6 * 3600))
        session = rng.choice(["bot", "bot", "s1", "s2", None])
        click = (i, at, session, rng.choice(["f", "g"]), "c", rng.choice([1, 1, None]), rng.choice([0.1, 0.25, None]))
        for _ in range(rng.choice([1, 1, 2, 3])):
            out.append((click[0], at, at + dt.timedelta(minutes=rng.choice([0, 5, 60, 119, 120, 121, 300])), *click[2:]))
    return sorted(out, key=lambda r: r[2])


def expected(feed, cap):
    groups = collections.defaultdict(set)
    for i, at, delivered, session, flight, creative, zone, spend in feed:
        if delivered - at <= dt.timedelta(hours=2):
            groups[at.date(), session, flight, creative, zone].add((at, i, spend or 0))
    out = {}
    for key, clicks in groups.items():
        charged = sorted(clicks) if None in (key[1], key[4]) else sorted(clicks)[:cap]
        out[key] = (len(clicks), len(charged), round(sum(c[2] for c in charged), 6))
    return out


def found(rows):
    return {tuple(r)[:5]: (r.clicks, r.charged, round(r.charge, 6)) for r in rows.collect()}


def test_charges_over_many_batches_with_a_stop(spark, scratch, feed, monkeypatch):
    live, out = f"{scratch}/feed", f"{scratch}/out"
    stream = lambda: spark.readStream.schema(S.DELIVERY_SCHEMA).option("maxFilesPerTrigger", 1).parquet(live)
    parts = [feed[k: k + 200] for k in range(0, len(feed), 200)]
    for k, part in enumerate(parts):
        random.Random(k).shuffle(part)
        spark.createDataFrame(part, S.DELIVERY_SCHEMA).coalesce(1).write.mode("append").parquet(live)
        if k == 2:  # stopped between the two tables of a batch
            store = S.store_batch

            def stopped(rows, path, batch_id):
                if path.endswith("charge_log"):
                    raise RuntimeError("stopped by the test")
                store(rows, path, batch_id)
            with monkeypatch.context() as m:
                m.setattr(S, "store_batch", stopped)
                with pytest.raises(Exception, match="stopped by the test"):
                    S.charge_clicks(stream(), out, cap=3)
        if k % 2:
            got = S.charge_clicks(stream(), out, cap=3)
    got = S.charge_clicks(stream(), out, cap=3)
    assert found(got) == expected(feed, 3)
    late = spark.read.parquet(os.path.join(out, "late_clicks"))
    assert late.count() == sum(r[2] - r[1] > dt.timedelta(hours=2) for r in feed) > 0


def test_a_batch_adds_little_for_a_session_that_never_stops_clicking(spark, feed):
    once = {r[0]: r for r in feed if r[3] == "bot" and r[6]}.values()
    log = S.charge_log(spark.createDataFrame(list(once), S.DELIVERY_SCHEMA), cap=3)
    assert log.where("click_id IS NOT NULL").groupBy(*S.KEYS).count().where("count > 3").count() == 0
    assert log.agg({"clicks": "sum"}).first()[0] == len(once) > 200
