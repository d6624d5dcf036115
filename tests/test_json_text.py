"""Affinity arrays and click payloads that are not quite JSON; all texts are made up for the test."""

from adtally.operators import audience, clicks


def test_every_element_of_a_json_array_gives_a_row(spark):
    texts = ['[{"value":1,"percent":"0.5"},5]', "[1,2]", '[{"value":"7","percent":"NaN"}]', "[{'value':1}]",
             '[{"value":1}] x', "{}", "[]", "", None, '{"value":1}', '[{"value":1}],"x":1', '[{"value":1}],0]']
    e = spark.createDataFrame([("d", 1, i, i, t) for i, t in enumerate(texts)],
                              "date_key string, advertiser_id long, flight_id long, user_id long, categories string")
    got = sorted(tuple(r) for r in audience.affinity_explode(e)
                 .selectExpr("user_id", "position", "coalesce(category_id, -1)", "coalesce(percent, -1)").collect())
    assert got == [(0, 1, 1, 0.5), (0, 2, -1, -1.0), (1, 1, -1, -1.0), (1, 2, -1, -1.0), (2, 1, 7, -1.0)]


def test_payloads_that_are_not_whole_json_keep_a_row_without_ids(spark):
    texts = ['{"uuid":"s","zones":"3"}', "{'uuid':'s','zones':'3'}", '{"uuid":"s","zones":"3"} x', "5", "[]",
             '{"uuid":"s"},"x":1', '{"uuid":"s"},0]', '{"uuid":"s"},"end":true}']
    d = spark.createDataFrame([("d", t, str(i)) for i, t in enumerate(texts)],
                              "date_key string, payload string, ip_address string")
    got = {r.ip_address: (r.session_id, r.zone_id, r.click_spend, r.region_id) for r in clicks.session_clicks(d).collect()}
    assert got.pop("0") == ("s", 3, 0.0, 0)
    assert set(got) == set("1234567") and set(got.values()) == {(None, None, 0.0, 0)}
