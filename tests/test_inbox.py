"""Requests and entries handed in for the ledger.  All of them are made up for the tests."""

import os
from decimal import Decimal

import pytest
from helpers import data_root, table

from adtally.operators.inbox import check_entries, decide_requests
from adtally.operators.ledger import account_balances, ledger_postings
from adtally.plans.inbox_runs import entry_import_run, fund_request_run

# House accounts 1-3; organizations 5-8 with cash 50.. and promo 51.. (8 has cash only); campaign 900 with flight 90.
ACCOUNTS = ([(1, "house", 0, "cash"), (2, "house", 0, "promo"), (3, "house", 0, "correction"), (80, "organization", 8, "cash"),
             (90, "flight", 90, "cash")]
            + [(10 * o + k, "organization", o, f) for o in (5, 6, 7) for k, f in enumerate(["cash", "promo"])])
CASH = {50: 1000, 60: 200, 70: 0, 80: 30, 90: 77}


@pytest.fixture(scope="module")
def ledger(spark):
    accounts = table(spark, "ledger_accounts", [dict(account_id=a, owner_type=t, owner_id=o, fund=f) for a, t, o, f in ACCOUNTS])
    flights = table(spark, "flights", [dict(flight_id=90, campaign_id=900, unsettled_cash=Decimal("0.5"))])
    lines = table(spark, "journal_lines", [dict(line_id=a, entry_id=a, account_id=a, side="credit", amount=Decimal(n), description="") for a, n in CASH.items()])
    return accounts, flights, account_balances(ledger_postings(lines, accounts), accounts, flights)


def decide(spark, ledger, *requests):
    inbox = table(spark, "ledger_inbox", [dict(request_id=i, entry_key=i, **r) for i, r in enumerate(requests)])
    rows = decide_requests(inbox, *ledger).orderBy("request_id").collect()
    return [r.reason or (r.debit_account, r.credit_account, r.amount) for r in rows]


def adjust(org, fund, amount):
    return dict(kind="adjustment", org_id=org, fund=fund, amount=None if amount is None else Decimal(amount))


def sweep(to, org=None, campaign=None):
    return dict(kind="sweep", org_id=to, source_org_id=org, source_campaign_id=campaign)


def test_adjustments(spark, ledger):
    got = decide(spark, ledger, adjust(5, "cash", "1.5"), adjust(5, "promo", "-2"), adjust(5, "cash", "-2"), adjust(5, "cash", "0"), adjust(5, "promo", None),
                 adjust(8, "promo", "1"), adjust(99, "cash", "1"), adjust(None, "cash", "1"), adjust(5, None, "1"), adjust(5, "correction", "1"), adjust(5, "Cash", "1"),
                 dict(kind="Adjustment", org_id=5, fund="cash", amount=Decimal(1)), dict(kind="line"), dict(kind=None))
    missing = ["missing_account"] * 6
    assert got == [(1, 50, Decimal("1.5")), (51, 2, Decimal(2)), "bad_amount", "bad_amount", "bad_amount", *missing, "unknown_kind", "unknown_kind"]


def test_sweeps_move_what_is_available(spark, ledger):
    assert decide(spark, ledger, sweep(6, org=5), sweep(6, campaign=900), sweep(6, org=7)) == [(50, 60, Decimal(1000)), (90, 60, Decimal(76)), "bad_amount"]


def test_sweeps_that_conflict(spark, ledger):
    # 5 is swept twice; 8 goes to 7, which is itself swept; the sweep from 7 has nothing to give, and the one from 6 feeds itself.
    got = decide(spark, ledger, sweep(60, org=5), sweep(6, org=5), sweep(8, org=5), sweep(7, org=8), sweep(99, org=7), sweep(6, org=6), sweep(6, org=404), sweep(6))
    assert got == ["missing_account", "repeated_source", "repeated_source", "chained_sweep", "missing_account", "chained_sweep", "missing_account", "missing_account"]


def test_entries_report_all_their_errors(spark, ledger):
    line = lambda key, account, side, amount: dict(request_id=0, kind="line", entry_key=key, account_id=account, side=side, amount=None if amount is None else Decimal(amount))
    inbox = table(spark, "ledger_inbox", [
        line(1, 1, "debit", "3"), line(1, 50, "credit", "1"), line(1, 60, "credit", "2"),
        line(2, 1, "debit", "1"), line(2, 50, "credit", "1.0000000001"), line(3, None, "Debit", None), line(4, 404, "debit", "-1"), line(4, 1, "credit", "-1"),
        line(5, 1, "debit", "1"), line(5, 50, "credit ", "1"), dict(kind="Line", entry_key=6), dict(kind="sweep", entry_key=1)])
    got = {r.entry_key: (r.lines, r.debits, r.credits, r.errors) for r in check_entries(inbox, ledger[0]).collect()}
    assert got == {1: (3, 3, 3, []), 2: (2, 1, Decimal("1.0000000001"), ["unbalanced"]), 3: (1, 0, 0, ["bad_amount", "bad_side", "unknown_account"]),
                   4: (2, -1, -1, ["bad_amount", "unknown_account"]), 5: (2, 1, 0, ["bad_side", "unbalanced"])}


@pytest.mark.parametrize("run,valid", [(fund_request_run, "reason IS NULL"), (entry_import_run, "size(errors) = 0")])
def test_a_rerun_posts_nothing(spark, scratch, run, valid):
    tables, store = os.path.join(data_root(), "sf0.001"), os.path.join(scratch, "journal")
    planned = sorted(map(str, run(spark, tables).collect()))
    assert not os.path.exists(store)
    for _ in range(2):
        done = run(spark, tables, batch_id="b 1", dry_run=False, journal_store=store)
        assert sorted(map(str, done.collect())) == planned
        posted = spark.read.parquet(store)
        entries = posted.groupBy("entry_key").pivot("side", ["debit", "credit"]).sum("amount")
        assert entries.count() == done.where(valid).count() > 0
        assert entries.where("NOT debit <=> credit").count() == 0
    folder = f"{store}-batches/b%201"
    if run is fund_request_run:
        assert spark.read.parquet(f"{folder}/fund-requests/refused").count() == done.where("reason IS NOT NULL").count() > 0
    else:
        lines = done.where("size(errors) > 0").agg({"lines": "sum"}).first()[0]
        assert spark.read.parquet(f"{folder}/entry-import/quarantine").count() == lines > 0
        assert posted.count() == done.where(valid).agg({"lines": "sum"}).first()[0]


def test_posted_requests_change_what_the_next_batch_can_sweep(spark, scratch):
    tables, store = os.path.join(data_root(), "sf0.001"), os.path.join(scratch, "journal")
    first = fund_request_run(spark, tables, batch_id="1", dry_run=False, journal_store=store)
    inbox = spark.read.parquet(os.path.join(tables, "ledger_inbox.parquet"))
    sweeps = first.where("reason IS NULL").join(inbox.where("kind = 'sweep'"), "request_id", "left_semi")
    again = fund_request_run(spark, tables, journal_store=store).join(sweeps.select("request_id"), "request_id")
    left = again.where("reason IS NULL").count()
    assert sweeps.count() > left
