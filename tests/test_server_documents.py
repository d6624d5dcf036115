"""Requests, responses, counters and clicks here are made up for the test."""

import datetime as dt
import json
from decimal import Decimal
from adtally.operators.audience import category_response
from adtally.operators.clicks import click_refunds
from adtally.operators.documents import flatten_ad_requests
from helpers import table

DAY = "2024-02-01"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def request(i, body, response=None):
    text = lambda v: v if v is None or isinstance(v, str) else json.dumps(v)
    return {"document_id": i, "kind": "request", "date_key": DAY, "taken_at": dt.datetime(2024, 2, 1),
            "body": text(body), "response": text(response)}


def requests(spark):
    place = lambda name, *zones: {"divName": name, "zoneIds": list(zones), "count": 9}
    return table(spark, "server_documents", [
        request(1, {"placements": [place("a", 7, 8), place("a", 7), place("b"), place("c", 7)],
                    "keywords": ["k:1", "k:2", "k:1", "url:x:y", "flag", "empty:", 5]},
                {"uuid": "s1", "decisions": {"a": [{"flightId": 10, "creativeId": 20}], "b": [], "A": [{}]}}),
        request(2, {"placements": [place("a", 7)], "keywords": ["k:1"]}, None),
        request(3, {"keywords": ["k:1"]}, "{broken"),
        request(4, '{"placements":[{"divName":"a"}]} tail'),
        request(5, None),
    ])


def test_flattened_requests_keep_repeated_keys_and_colons(spark):
    body = json.dumps({"placements": [{"divName": "a", "zoneIds": [1]}], "keywords": ["a:1", "a:2", "b:c:d", "z"]})
    r = flatten_ad_requests(spark.createDataFrame([(1, body)], "doc_id long, body string")).first()
    assert r.keyword_values == {"a": ["1", "2"], "b": ["c:d"]} and r.keyword_flags == ["z"]


def test_refund_is_what_clicks_above_the_cap_cost(spark):
    click = lambda i, session="s", zone=1, flight="10", day=DAY, spend=0.5: {
        "click_id": i, "date_key": day, "session_id": session, "flight_id": flight, "campaign_id": "c",
        "creative_id": "x", "zone_id": zone, "click_spend": spend}
    log = table(spark, "click_log", [click(i) for i in range(4)] + [click(9, spend=None), click(5, session=None),
                click(6, session=None), click(7, zone=None), click(8, day="2024-03-01"), click(10, flight="11")])
    flight = {"flight_id": "10", "campaign_id": "c", "rate_type_id": "2", "start_date": "2024-01-01",
              "end_date": "2024-02-01"}
    served = table(spark, "served_flights", [flight, flight, flight | {"flight_id": "11", "end_date": None}])
    assert rows(click_refunds(log, served, cap=2)) == [(DAY, "10", "c", 8, 5, 3.5, 2.5, 1.0)]
    assert rows(click_refunds(log, served, cap=9)) == [(DAY, "10", "c", 8, 8, 3.5, 3.5, 0.0)]


def test_a_user_responds_once_to_each_category(spark):
    seen = lambda user, text: {"date_key": DAY, "advertiser_id": 1, "flight_id": 5, "user_id": user, "categories": text}
    exposures = table(spark, "audience_exposures", [
        seen(1, '[{"value":3},{"value":4}]'), seen(1, '[{"value":3}]'), seen(2, '[{"value":3}]'), seen(3, "[]")])
    tree = table(spark, "category_tree", [{"category_id": 3, "name": "Three"}])
    served = table(spark, "served_flights", [{"flight_id": "8", "advertiser_id": "1"},
                                             {"flight_id": "9", "advertiser_id": "2"}])
    clicks = spark.createDataFrame([("1", "8"), ("1", "8"), ("2", "9"), (None, "8")], "user_id string, flight_id string")
    assert rows(category_response(exposures, tree, clicks, served)) == [
        (1, 3, "Three", 2, 1, 0.5), (1, 4, None, 1, 1, 1.0)]
