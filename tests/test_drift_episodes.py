"""Spells of disagreement between ledger and server, against walking through every moment; all rows are made up for the test."""

import datetime as dt
import os
import random
from decimal import Decimal

from helpers import data_root, table

from adtally.functions.entry_kinds import CAP_CREDIT_TEXT, CAP_DEBIT_TEXT
from adtally.operators.ledger import ledger_postings
from adtally.operators.reconcile import balance_drift_episodes
from adtally.plans import ledger_reports

START = dt.datetime(2024, 1, 1)


def walk(lines, deltas):
    out = []
    for flight in sorted({f for f, *_ in deltas}):
        moments, spell = sorted({t for f, t, r in deltas if f == flight and r > 0}), None
        for t in moments:
            before = [(s, a, d) for f, at, s, a, d in lines if f == flight and at <= t]
            if not any(s == "credit" for s, _, _ in before):
                continue
            diff = sum(a for s, a, d in before if s == "credit" and d == CAP_CREDIT_TEXT) - sum(a for s, a, d in before if s == "debit" and d == CAP_DEBIT_TEXT)
            sign = (diff > 0) - (diff < 0)
            if spell and spell["sign"] != sign:
                out.append((flight, spell["start"], spell["last"], t, spell["n"], spell["peak"], spell["diff"]))
                spell = None
            if sign:
                spell = spell or dict(sign=sign, start=t, n=0, peak=0)
                spell |= dict(last=t, n=spell["n"] + 1, diff=diff, peak=max(spell["peak"], diff, key=abs))
        if spell:
            out.append((flight, spell["start"], spell["last"], None, spell["n"], spell["peak"], spell["diff"]))
    return out


def test_same_spells_as_walking_through_every_moment(spark):
    rng = random.Random(3)
    time = lambda: START + dt.timedelta(minutes=rng.randint(0, 3000))
    flights = [1] * 6 + [2, 3, 4]  # a busy one
    deltas = [(rng.choice(flights), time(), Decimal(rng.choice([-1, 0, 1, 2]))) for _ in range(900)]
    deltas += deltas[:50]
    lines, drift = [], dict.fromkeys(flights, 0)
    for at in sorted(time() for _ in range(150)):  # cap lines pull the difference back to 0, so that it changes sides often
        flight = rng.choice(flights[:-1])
        credit = rng.random() < (0.2 if drift[flight] > 0 else 0.8)
        drift[flight] += 1 if credit else -1
        lines.append((flight, at, *(("credit", Decimal(1), CAP_CREDIT_TEXT) if credit else ("debit", Decimal(1), CAP_DEBIT_TEXT))))
        lines.append((flight, time(), rng.choice(["credit", "debit"]), Decimal(5), "other"))
    accounts = table(spark, "ledger_accounts", [dict(account_id=f, owner_type="flight", owner_id=f, fund="cash") for f in (1, 2, 3, 4)])
    journal = table(spark, "journal_lines", [dict(account_id=f, created_at=t, side=s, amount=a, description=d) for f, t, s, a, d in lines])
    found = balance_drift_episodes(ledger_postings(journal, accounts), table(spark, "revenue_deltas", [dict(flight_id=f, created_at=t, revenue=r) for f, t, r in deltas]))
    got = [(r.flight_id, r.started_at, r.last_seen_at, r.ended_at, r.moments, r.peak_diff, r.last_diff) for r in found.orderBy("flight_id", "started_at").collect()]
    assert got == walk(lines, deltas) and len(got) > 10 and {r[0] for r in got} == {1, 2, 3}


def test_every_drift_row_is_in_one_spell(spark):
    tables = os.path.join(data_root(), "sf0.001")
    spells = ledger_reports.balance_drift_episodes(spark, tables).select("flight_id", "started_at", "last_seen_at", "moments")
    drift = ledger_reports.running_balance_drift(spark, tables).select("flight_id", "created_at").distinct()
    inside = drift.join(spells, "flight_id").where("created_at BETWEEN started_at AND last_seen_at")
    assert inside.count() == drift.count() == spells.agg({"moments": "sum"}).first()[0]
