"""Daily closes against summing the whole journal for each day; all lines are made up for the test."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from helpers import table

from adtally.plans import daily_close

START = dt.date(2024, 1, 20)


@pytest.fixture(scope="module")
def journal():
    rng = random.Random(6)
    out = []
    for _ in range(500):
        created = dt.datetime.combine(START, dt.time()) + dt.timedelta(hours=rng.randint(0, 24 * 80))
        out.append(dict(account_id=rng.choice([1, 1, 1, 2, 3]), entry_date=created.date() + dt.timedelta(days=rng.choice([0, 0, -1, -7, -45, 3])),
                        created_at=created, side=rng.choice(["credit", "debit", "credit", "Credit", None]), amount=Decimal(rng.randint(1, 10**6)) / 1000))
    return out


def expected(journal):
    sided = [(r["account_id"], r["entry_date"], r["created_at"], r["side"], r["amount"]) for r in journal if r["side"] in ("credit", "debit")]
    signed = lambda rows: sum((a if s == "credit" else -a for *_, s, a in rows), Decimal(0))
    out = []
    for account, day in sorted({r[:2] for r in sided}):
        upto = [r for r in sided if r[0] == account and r[1] <= day]
        today = [r for r in upto if r[1] == day]
        known = [r for r in upto if r[2].date() <= day]
        credits, debits = (sum((r[4] for r in today if r[3] == side), Decimal(0)) for side in ("credit", "debit"))
        closing, first = signed(upto), signed(known)
        out.append((account, day, closing - credits + debits, credits, debits, closing, first, closing - first))
    return out


def closes(spark, journal, scratch, until):
    table(spark, "journal_lines", journal).write.mode("overwrite").parquet(f"{scratch}/tables/journal_lines.parquet")
    return sorted(tuple(r) for r in daily_close.daily_close_run(spark, f"{scratch}/tables", until, f"{scratch}/books").collect())


def test_one_run_over_everything(spark, scratch, journal):
    assert closes(spark, journal, scratch, None) == expected(journal)


def test_closing_step_by_step_with_late_lines_and_a_stop(spark, scratch, journal, monkeypatch):
    cuts = [dt.datetime(2024, 1, 31), dt.datetime(2024, 2, 1, 12), dt.datetime(2024, 2, 20), dt.datetime(2024, 3, 9), dt.datetime(2025, 1, 1)]
    for k, until in enumerate(cuts):
        if k in (1, 3):  # stopped before the carried balances are written
            def stopped(*args):
                raise RuntimeError("stopped by the test")
            with monkeypatch.context() as m:
                m.setattr(daily_close, "_carry_on", stopped)
                with pytest.raises(RuntimeError, match="stopped by the test"):
                    closes(spark, journal, scratch, until)
        got = closes(spark, journal, scratch, until)
        assert got == expected([r for r in journal if r["created_at"] < until])
    assert closes(spark, journal, scratch, cuts[-1]) == got  # nothing new


def test_an_empty_journal(spark, scratch):
    assert closes(spark, [], scratch, None) == []
