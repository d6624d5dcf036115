"""Only days whose hits changed are redone; all hits are made up for the test."""

import pytest
from helpers import click_url, hit, table

from adtally.operators.clicks import SESSION_CLICK_SCHEMA, session_clicks_from_log
from adtally.plans import stale_days
from adtally.plans.stale_days import refresh_stale_days
from adtally.sources.sinks import read_days


def click(session, day, t=0, **more):
    return hit(click_url({"uuid": session, "flight_id": 1}), day, t, **more)


def refresh(spark, hits, out):
    log = table(spark, "pixel_hits", hits)
    days = {r.date_key: (r.status, r.hits, r.clicks) for r in refresh_stale_days(log, out).collect()}
    stored = sorted(map(str, read_days(spark, f"{out}/session_clicks", SESSION_CLICK_SCHEMA).collect()))
    assert stored == sorted(map(str, session_clicks_from_log(log).collect()))
    return days


def test_days_are_redone_when_their_hits_change(spark, scratch):
    a, b, c, d, e = (f"2024-02-0{k}" for k in range(1, 6))
    hits = [click("s", a), click("s", a, 1), click("s", b), click("s", c), click("s", c, 2), hit("/other", d), click("s", e)]
    assert refresh(spark, hits, scratch) == {a: ("new", 2, 2), b: ("new", 1, 1), c: ("new", 2, 2), d: ("new", 1, 0), e: ("new", 1, 1)}
    assert {v[0] for v in refresh(spark, hits[::-1], scratch).values()} == {"unchanged"}
    # One hit twice, one edited, one day gone, one added.
    edited = [hits[0], *hits[:2], hits[2], click("t", c), hits[4], hits[5], click("s", "2024-02-06")]
    assert refresh(spark, edited, scratch) == {a: ("changed", 3, 2), b: ("unchanged", 1, 1), c: ("changed", 2, 2), d: ("unchanged", 1, 0), "2024-02-06": ("new", 1, 1)}


def test_missing_values_tell_hits_apart(spark):
    prints = [stale_days.day_prints(table(spark, "pixel_hits", [hit("/u", ip=ip, agent=agent)])).first() for ip, agent in (("x", None), (None, "x"))]
    assert prints[0].print_a != prints[1].print_a


def test_a_stopped_run_is_made_good(spark, scratch, monkeypatch):
    hits = [click("s", "2024-02-01"), click("s", "2024-02-02")]
    refresh(spark, hits, scratch)
    more = [*hits, click("t", "2024-02-02", 5)]

    def stopped(*args):
        raise RuntimeError("stopped by the test")
    with monkeypatch.context() as m:
        m.setattr(stale_days, "overwrite_days", stopped)
        with pytest.raises(RuntimeError, match="stopped by the test"):
            refresh(spark, more, scratch)
    assert refresh(spark, more, scratch) == {"2024-02-01": ("unchanged", 1, 1), "2024-02-02": ("changed", 2, 2)}
