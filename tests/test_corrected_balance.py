import datetime as dt
from decimal import Decimal

from adtally.operators import ledger as L
from adtally.operators import reconcile as R
from helpers import table


def test_budget_balance_and_reported_revenue_share_one_cutoff(spark):
    """As of 3 March the cut-off is 2 March 00:00; later revenue and later lines change nothing."""
    line = lambda i, amount, day: {
        "line_id": i, "entry_id": i, "account_id": 1, "side": "credit", "amount": Decimal(amount), "description": "",
        "entry_date": dt.date(2024, 3, day), "created_at": dt.datetime(2024, 3, day, 9)}
    accounts = table(spark, "ledger_accounts", [{"account_id": 1, "owner_type": "flight", "owner_id": 5, "fund": "cash"},
                                                {"account_id": 2, "owner_type": "flight", "owner_id": 5, "fund": "promo"}])
    postings = L.ledger_postings(table(spark, "journal_lines", [line(1, 1000, 1), line(2, 200, 2), line(3, 40, 3)]),
                                 accounts)
    flights = table(spark, "flights", [{"flight_id": 5, "campaign_id": 6, "external_id": 7}])
    campaigns = table(spark, "campaigns", [{"campaign_id": 6, "external_id": 8, "org_id": 9}])
    daily = spark.createDataFrame([("2024-03-01", "8", 3.0), ("2024-03-02", "8", 4.0)],
                                  "date_key string, campaign_id string, revenue double")
    as_of = dt.datetime(2024, 3, 3, 15)
    r = R.corrected_campaign_balance(
        flights, campaigns, postings, accounts, L.account_balances(postings, accounts, flights),
        R.reported_campaign_revenue(daily, R.report_cutoff(as_of)), as_of).first()
    assert (r.corrected_budget, r.reported_cents, r.corrected_balance) == (1000, 300, 700)
    assert (r.cutoff_cash, r.current_promo, r.ledger_total) == (1200, 0, 1200)
