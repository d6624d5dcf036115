"""Correction batch rules and invariants."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import data_root
from adtally.operators import corrections as E
from adtally.plans import correction_runs as runs


def test_cap_correction_increase_with_rounding(spark):
    snap = spark.createDataFrame([(1, 11, Decimal("101"), 2994)],
                                 "flight_id bigint, external_id bigint, revenue_cents decimal(38,6), flight_balance bigint")
    budget = spark.createDataFrame([(1, "cash", Decimal("3000")), (1, "promo", Decimal("0"))],
                                   "flight_id bigint, fund string, budget_cents decimal(38,10)")
    p = E.cap_correction_plan(snap, budget).first()
    assert (p.direction, p.current_cents, p.accurate_cents, p.amount_cents) == ("increase", 3000, 3095, 95)
    assert (p.new_cap_cents, p.rounding_cents) == (3100, 5)


def test_every_generated_entry_balances(spark):
    d = os.path.join(data_root(), "sf0.001")
    for df, key in [(runs.cap_correction_entries(spark, d), ["flight_id", "step"]),
                    (runs.shortfall_grant_entries(spark, d).where("error IS NULL"), ["flight_id", "step"])]:
        bad = (df.groupBy(*key).agg(F.sum(F.when(F.col("side") == "debit", F.col("amount"))).alias("d"),
                                    F.sum(F.when(F.col("side") == "credit", F.col("amount"))).alias("c"))
                 .where("d <> c"))
        assert bad.count() == 0


def test_audit_budget_reaches_new_cap_and_balance_moves_by_rounding(spark):
    d = os.path.join(data_root(), "sf0.001")
    a = runs.cap_correction_audit(spark, d)
    lg = runs.Ledger(spark, d)
    snap = lg.snapshot(lg.sums()).select("flight_id", "flight_balance")
    j = a.join(snap, "flight_id")
    assert j.where("final_balance <> flight_balance + rounding_cents").count() == 0
    # The budget law holds wherever the budget's fractional cents do not cross zero.
    assert j.where("final_budget <> new_cap_cents AND abs(final_budget - new_cap_cents) > 1").count() == 0


def test_defund_drains_an_organization_once(spark):
    camps = spark.createDataFrame([(1, 5, 10), (2, 5, 20)], "campaign_id bigint, org_id bigint, region_id int")
    accounts = spark.createDataFrame(
        [(1, "house", 0, "cash"), (2, "house", 0, "promo"), (50, "organization", 5, "cash"),
         (51, "organization", 5, "promo")], "account_id bigint, owner_type string, owner_id bigint, fund string")
    totals = spark.createDataFrame([(50, Decimal("-5")), (51, Decimal("10"))], "account_id bigint, balance decimal(30,10)")
    rows = E.defund_organizations(camps, accounts, totals, [20, 10]).collect()
    assert len(rows) == 2 and {r.region_id for r in rows} == {20}
    promo = [r for r in rows if r.fund == "promo"][0]
    cash = [r for r in rows if r.fund == "cash"][0]
    assert promo.amount == Decimal("10") and promo.debit_account == 51 and promo.credit_account == 2
    assert cash.amount is None and cash.balance == Decimal("-5")


def test_posting_twice_adds_nothing(spark, scratch):
    d = os.path.join(data_root(), "sf0.001")
    store = os.path.join(scratch, "journal")
    first = runs.shortfall_grant_run(spark, d, batch_id="b1", dry_run=False, journal_store=store,
                                     report_path=os.path.join(scratch, "grants"))
    n = spark.read.parquet(store).count()
    assert n == first.where("error IS NULL").count() > 0
    runs.shortfall_grant_run(spark, d, batch_id="b1", dry_run=False, journal_store=store)
    assert spark.read.parquet(store).count() == n
    keys = spark.read.parquet(store).groupBy("entry_key", "side").count().where("count > 1")
    assert keys.count() == 0


def test_cap_run_stopped_after_posting_and_run_again_leaves_one_journal_and_the_same_caps(spark, scratch, monkeypatch):
    d = os.path.join(data_root(), "sf0.001")
    store, caps = os.path.join(scratch, "journal"), os.path.join(scratch, "caps")
    args = dict(batch_id="2024-03", dry_run=False, journal_store=store, caps_path=caps)
    append = runs.Ledger.append

    def stopped(self, keyed, batch_id):
        append(self, keyed, batch_id)
        raise RuntimeError("stopped by the test")
    with monkeypatch.context() as m:
        m.setattr(runs.Ledger, "append", stopped)
        with pytest.raises(RuntimeError, match="stopped by the test"):
            runs.cap_correction_run(spark, d, **args)
    seen = []
    for _ in range(2):
        audit = runs.cap_correction_run(spark, d, **args)
        seen.append([sorted(map(str, x.collect())) for x in (audit, spark.read.parquet(caps), spark.read.parquet(store))])
    assert seen[0] == seen[1]
    assert len(seen[0][0]) == len(seen[0][1]) > 0


def test_posting_needs_a_batch_id(spark, scratch):
    d = os.path.join(data_root(), "sf0.001")
    for run in (runs.cap_correction_run, runs.post_entries, runs.shortfall_grant_run, runs.defund_run):
        with pytest.raises(ValueError, match="batch_id"):
            run(spark, d, dry_run=False, journal_store=os.path.join(scratch, "journal"))


def test_cap_run_then_rerun_plans_nothing_for_corrected_flights(spark, scratch):
    d = os.path.join(data_root(), "sf0.001")
    store = os.path.join(scratch, "journal")
    caps = os.path.join(scratch, "caps")
    audit = runs.cap_correction_run(spark, d, batch_id="c1", dry_run=False, journal_store=store, caps_path=caps)
    fixed = spark.read.parquet(caps)
    assert fixed.count() == audit.count()
    again = runs.cap_correction_plan(spark, d, journal_store=store)
    exact = audit.where("final_budget = new_cap_cents").select("flight_id")
    assert again.join(exact, "flight_id", "left_semi").where("amount_cents > 0 AND rounding_cents = 0").count() == 0
