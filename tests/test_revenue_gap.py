"""Logged against accrued revenue; all rows are made up for the test."""

import datetime as dt
from decimal import Decimal

from helpers import table

from adtally.operators import clicks as C

DAY, NEXT = "2024-02-01", "2024-02-02"


def served(flight, rate, name="a", end="2024-03-01", campaign="c"):
    return dict(flight_id=flight, campaign_id=campaign, rate_type_id=rate, flight_name=name, start_date=DAY, end_date=end)


def test_each_side_of_the_gap(spark):
    impressions = [dict(flight_id=f, campaign_id=c, impression_spend=s, date_key=d) for f, c, s, d in [
        ("10", "c", 0.1, DAY), ("10", "c", 0.2, DAY), ("10", "c", None, DAY), ("10", "other", 9.0, DAY), ("10", "c", 9.0, "2024-01-31"),
        ("20", "c", 9.0, DAY), ("30", "c", 9.0, DAY), ("10", None, 9.0, DAY), ("10", "c", None, "2024-03-01")]]
    capped = spark.createDataFrame([("20", "c", 2.5, DAY), ("20", "c", None, DAY), ("10", "c", 9.0, DAY), (None, "c", 9.0, DAY)],
                                   "flight_id string, campaign_id string, click_spend double, date_key string")
    # Flight 10 was renamed, so two rows match its events; flight 30 has no end.
    flights = [served("10", "1"), served("10", "1", "b"), served("20", "2"), served("30", "1", end=None)]
    deltas = [dict(flight_id=f, revenue=Decimal(r), created_at=t) for f, r, t in [
        (1, "0.5", dt.datetime(2024, 2, 1, 23, 59, 59)), (1, "0.5", dt.datetime(2024, 2, 1, 23, 59, 59)), (1, "-0.25", dt.datetime(2024, 2, 2)),
        (99, "7", dt.datetime(2024, 2, 2)), (98, "1", dt.datetime(2024, 2, 2))]]
    out = C.revenue_gap_daily(table(spark, "ad_impressions", impressions), capped, table(spark, "served_flights", flights),
                              table(spark, "flights", [dict(flight_id=1, external_id=10), dict(flight_id=2, external_id=20)]),
                              table(spark, "revenue_deltas", deltas))
    assert {tuple(r) for r in out.collect()} == {
        (DAY, "10", 0.3, Decimal(1), 0.7), (DAY, "20", 2.5, Decimal(0), -2.5), ("2024-03-01", "10", 0.0, Decimal(0), 0.0),
        (NEXT, "10", 0.0, Decimal("-0.25"), -0.25), (NEXT, None, 0.0, Decimal(8), 8.0)}
