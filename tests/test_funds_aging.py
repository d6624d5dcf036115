"""Age of unspent money against using up credits one by one; all ledger lines are made up for the test."""

import datetime as dt
import random
from decimal import Decimal

from helpers import table

from adtally.operators import aging
from adtally.operators.ledger import ledger_postings
from adtally.plans import ledger_reports

START = dt.datetime(2024, 2, 28, 22)
ACCOUNTS = [dict(account_id=1, owner_type="flight", owner_id=7, fund="cash"), dict(account_id=2, owner_type="flight", owner_id=7, fund="promo"),
            dict(account_id=3, owner_type="organization", owner_id=7, fund="cash"), dict(account_id=4, owner_type="house", owner_id=0, fund="cash")]


def line(n, account, side, amount, minutes):
    return dict(line_id=n, entry_id=n, account_id=account, side=side, amount=Decimal(amount), description="made up",
                entry_date=START.date(), created_at=START + dt.timedelta(minutes=minutes))


def expected(lines):
    """Walk through each account's credits with the debits at hand."""
    out = {}
    for account in (1, 2, 3):
        mine = sorted((r for r in lines if r["account_id"] == account and r["amount"] > 0), key=lambda r: (r["created_at"], r["line_id"]))
        debits = [[r["amount"], r["created_at"]] for r in mine if r["side"] == "debit"]
        for c in (r for r in mine if r["side"] == "credit"):
            need, last = c["amount"], None
            while need and debits:
                part = min(need, debits[0][0])
                need, last = need - part, debits[0][1]
                debits[0][0] -= part
                if not debits[0][0]:
                    debits.pop(0)
            out[c["line_id"]] = (c["amount"] - need, need, None if need else max(last, c["created_at"]))
    return out


def aged(spark, lines):
    rows = aging.funds_aging(ledger_postings(table(spark, "journal_lines", lines), table(spark, "ledger_accounts", ACCOUNTS))).collect()
    assert len({r.line_id for r in rows}) == len(rows)
    return {r.line_id: (r.used, r.remaining, r.used_up_at) for r in rows}


def test_partly_used_credit_and_a_debit_before_its_credit(spark):
    lines = [line(1, 1, "debit", 30, 0), line(2, 1, "credit", 20, 5), line(3, 1, "credit", 50, 300), line(4, 1, "debit", 15, 400),
             line(5, 4, "credit", 9, 1), line(6, 3, "credit", 8, 1), line(7, 1, "Debit", 99, 1), line(8, 1, "credit", 0, 1)]
    assert aged(spark, lines) == {2: (20, 0, START + dt.timedelta(minutes=5)), 3: (25, 25, None), 6: (0, 8, None)}


def test_equals_using_up_credits_one_by_one(spark):
    for seed, (credit, debit, span) in enumerate([(90, 80, 3000), (5000, 20, 3000), (20, 5000, 3000), (40, 40, 50), (10, 60, 600)]):
        rng = random.Random(seed)
        lines = [line(n, rng.choice([1, 1, 1, 2, 3]), side, rng.randint(1, credit if side == "credit" else debit), rng.randint(0, span))
                 for n, side in enumerate(rng.choices(["credit", "debit"], k=400))]
        assert aged(spark, lines) == expected(lines)


def test_one_deposit_for_many_debits_and_one_sweep_of_many_credits(spark):
    spending = [line(0, 1, "credit", 1000, 0)] + [line(n, 1, "debit", 5, 37 * n) for n in range(1, 201)]
    assert aged(spark, spending) == expected(spending)
    sweep = [line(n, 1, "credit", 5, 37 * n) for n in range(200)] + [line(200, 1, "debit", 1000, 9000)]
    assert aged(spark, sweep) == expected(sweep)


def test_the_report_sums_what_is_left_by_month(spark, scratch):
    lines = [line(1, 1, "credit", 10, 0), line(2, 1, "credit", 4, 60), line(3, 1, "credit", 5, 60 * 48), line(4, 1, "debit", 3, 70)]
    table(spark, "journal_lines", lines).write.parquet(f"{scratch}/journal_lines.parquet")
    table(spark, "ledger_accounts", ACCOUNTS).write.parquet(f"{scratch}/ledger_accounts.parquet")
    assert ledger_reports.funds_aging_run(spark, scratch, f"{scratch}/report").count() == 3
    report = spark.read.option("header", True).option("sep", "|").csv(f"{scratch}/report").collect()
    assert {(r.owner_type, r.owner_id, r.fund, r.month, Decimal(r.remaining)) for r in report} == {
        ("flight", "7", "cash", "2024-02", Decimal(11)), ("flight", "7", "cash", "2024-03", Decimal(5))}
