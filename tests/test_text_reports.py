"""Reports as text for people; all rows are made up for the tests."""

import os
from decimal import Decimal

from helpers import data_root, table

from adtally.operators.documents import targeting_summary, text_reports
from adtally.plans import correction_runs


def test_lines_are_quoted_where_they_need_to_be(spark):
    organizations = table(spark, "organizations", [dict(org_id=1, crm_id='a,"b"', external_id=7)])
    campaigns = table(spark, "campaigns", [dict(campaign_id=5, external_id=50), dict(campaign_id=6, external_id=60)])
    served = table(spark, "served_flights", [dict(flight_id="9", flight_name="n", priority_id=3, is_active=True, custom_targeting='x = "y"\nz', keywords=None)])
    balances = spark.createDataFrame([(30, 1, 5, -2, None), (31, 404, 6, 1, 0)], "region_id int, org_id long, campaign_id long, cash_dollars long, promo_dollars long")
    orgs = spark.createDataFrame([(1, 4, 0), (404, None, None)], "org_id long, cash_dollars long, promo_dollars long")
    got = {(r.report, r.id): r.line for r in text_reports(campaigns, organizations, balances, orgs, targeting_summary(served)).collect()}
    assert got == {("campaigns", "5"): '30,1,"a,""b""",,7,5,50,-2,', ("campaigns", "6"): "31,404,,,,6,60,1,0", ("organizations", "1"): '1,"a,""b""",,7,4,0',
                   ("organizations", "404"): "404,,,,,", ("targeting", "9"): '"9","3","true","x = ""y""\\nz",""'}


def test_grant_report_adds_up(spark, scratch):
    tables = os.path.join(data_root(), "sf0.001")
    rows = correction_runs.grant_report(spark, tables, report_path=f"{scratch}/grants")
    grants = correction_runs.shortfall_grants(spark, tables)
    assert rows.count() == grants.count() == rows.select("flight_id").distinct().count() > 0
    assert rows.where("credit <> server_balance - ledger_balance OR credit <> lifetime_cap - revenue_cents - ledger_balance").count() == 0
    entries = correction_runs.shortfall_grant_entries(spark, tables).where("error IS NULL").groupBy("flight_id").count()
    assert {r.flight_id: len(r.entries.split("; ")) for r in rows.where("entries <> ''").collect()} == {r.flight_id: r["count"] for r in entries.collect()}
    assert rows.where("entries IS NULL OR notes IS NULL OR instr(notes, '\n') > 0").count() == 0
    assert spark.read.csv(f"{scratch}/grants", sep="|", header=True).count() == rows.count()


def test_grants_without_an_account_say_why(spark):
    from adtally.operators import corrections as E
    accounts = table(spark, "ledger_accounts", [dict(account_id=3, owner_type="house", owner_id=0, fund="correction"), dict(account_id=10, owner_type="organization", owner_id=1, fund="cash"),
                                                dict(account_id=20, owner_type="flight", owner_id=5, fund="cash")])
    snapshot = spark.createDataFrame([(5, 5, 1, 100, Decimal("99.5"), 0, Decimal("0.5")), (6, 6, None, 100, Decimal("100"), 0, Decimal("0"))],
                                     "flight_id long, campaign_id long, org_id long, lifetime_cap long, server_balance decimal(38,6), flight_balance long, revenue_cents decimal(38,6)")
    grants = E.shortfall_grants(snapshot)
    flights = table(spark, "flights", [dict(flight_id=5, campaign_id=5, external_id=55), dict(flight_id=6, campaign_id=6)])
    rows = {r.flight_id: r for r in E.grant_report(grants, E.shortfall_grant_entries(grants, accounts), snapshot, flights, table(spark, "campaigns", [dict(campaign_id=5, listing_id=8)]),
                                                   table(spark, "organizations", [dict(org_id=1, crm_id="c")])).collect()}
    assert rows[5].entries.split("; ") == ["entry 1: credit account 10 99.5", "entry 1: debit account 3 99.5", "entry 2: credit account 20 99", "entry 2: debit account 10 99"]
    assert (rows[5].crm_id, rows[5].listing_id, rows[5].server_flight_id) == ("c", 8, 55)
    assert (rows[6].entries, rows[6].notes, rows[6].listing_id) == ("", "no transfer: flight has no organization", None)
