"""Ledger and reconciliation edge cases."""

import datetime as dt
from decimal import Decimal

from helpers import table

from adtally.operators import ledger as L
from adtally.operators import reconcile as R


def ts(day, h=0):
    return dt.datetime(2024, 1, day, h)


def test_auto_transfer_keeps_open_and_ended_campaigns_but_not_later_ones(spark):
    camps = table(spark, "campaigns", [
        {"campaign_id": i, "org_id": 1, "active": True, "auto_transfer_enabled": True, "start_date": ts(1),
         "end_date": end, "name": f"c{i}", "external_id": i, "listing_id": 1, "auto_transfer_amount": 5}
        for i, end in [(1, None), (2, ts(5)), (3, ts(30)), (4, None)]])
    camps = camps.where("campaign_id < 4").unionByName(
        table(spark, "campaigns", [{"campaign_id": 4, "org_id": 1, "active": None, "auto_transfer_enabled": True,
                                    "start_date": ts(1), "name": "c4", "external_id": 4, "listing_id": 1,
                                    "auto_transfer_amount": 5}]))
    orgs = table(spark, "organizations", [{"org_id": 1, "name": " Org "}])
    got = [r.campaign_id for r in L.auto_transfer_campaigns(camps, orgs, ts(10)).collect()]
    assert sorted(got) == [1, 2]


def journal(spark, lines):
    rows = [{"line_id": i, "entry_id": i, "account_id": a, "side": s, "amount": Decimal(str(x)), "description": d,
             "entry_date": t.date(), "created_at": t} for i, (a, s, x, d, t) in enumerate(lines)]
    return table(spark, "journal_lines", rows)


def accounts(spark):
    return table(spark, "ledger_accounts", [
        {"account_id": 1, "owner_type": "house", "owner_id": 0, "fund": "cash"},
        {"account_id": 10, "owner_type": "flight", "owner_id": 7, "fund": "cash"},
        {"account_id": 11, "owner_type": "flight", "owner_id": 7, "fund": "promo"}])


def test_running_drift_counts_ties_and_needs_a_credit(spark):
    p = L.ledger_postings(journal(spark, [
        (10, "credit", "1000", "Funds added", ts(2)),
        (10, "credit", "50", "advertising.lifetime_cap_adjustment.credit_exclusion", ts(3)),
        (10, "debit", "20", "advertising.revenue_settlement", ts(3))]), accounts(spark))
    deltas = table(spark, "revenue_deltas", [
        {"flight_id": 7, "created_at": ts(1), "revenue": Decimal("1.5")},
        {"flight_id": 7, "created_at": ts(3), "revenue": Decimal("2")},
        {"flight_id": 7, "created_at": ts(3), "revenue": Decimal("2")},
        {"flight_id": 7, "created_at": ts(4), "revenue": Decimal("-9")}])
    rows = R.running_balance_drift(p, deltas).collect()
    assert len(rows) == 2
    for r in rows:
        assert r.credits == Decimal("1050") and r.cap_credits == Decimal("50") and r.revenue_cents == Decimal("550")
        assert r.non_settlement_debits == 0 and r.diff == Decimal("50")
        assert r.ledger_balance == Decimal("1050") - Decimal("550")


def test_settled_against_strictly_earlier_accrual(spark):
    p = L.ledger_postings(journal(spark, [(10, "debit", "17025", "advertising.revenue_settlement.2024-01-05", ts(5))]),
                          accounts(spark))
    deltas = table(spark, "revenue_deltas", [
        {"flight_id": 7, "created_at": ts(4), "revenue": Decimal("205.01962")},
        {"flight_id": 7, "created_at": ts(5), "revenue": Decimal("3")}])
    r = R.settled_vs_accrued(p, deltas).first()
    assert r.accrued_cents == Decimal("20501.962") and r.difference == Decimal("-3476.962")


def test_monthly_spend_is_cut_to_whole_dollars(spark):
    flights = table(spark, "flights", [{"flight_id": 7, "campaign_id": 1, "external_id": 1, "lifetime_cap": 0}])
    p = L.ledger_postings(journal(spark, [
        (10, "credit", "1000", "Transferred from Organization 1 to Advertising::Flight 7", dt.datetime(2024, 2, 3))]),
        accounts(spark))
    for dollars, overage in [("10.99", 0), ("11.00", 100)]:
        deltas = table(spark, "revenue_deltas", [{"flight_id": 7, "created_at": dt.datetime(2024, 2, 10),
                                                  "revenue": Decimal(dollars)}])
        r = R.overage_core(flights, p, deltas, ["2024-02-01"]).first()
        assert r.budget == 1000 and r.overage == overage


def test_balances_null_without_account_zero_without_lines(spark):
    acc = accounts(spark).where("account_id <> 11")
    flights = table(spark, "flights", [{"flight_id": 7, "campaign_id": 1, "external_id": 1, "lifetime_cap": 0,
                                        "unsettled_cash": Decimal("0.5")}])
    p = L.ledger_postings(journal(spark, []), acc)
    b = L.account_balances(p, acc, flights).first()
    assert b.cash_balance == 0 and b.promo_balance is None and b.available_cash == 0 and b.available_promo is None
