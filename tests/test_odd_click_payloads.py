"""Click payloads with spends that are no usable numbers.  All payloads are made up for these tests."""

from pyspark.sql import functions as F

from adtally.operators.clicks import DAILY_GRAIN, daily_delivery, payload_text, session_clicks


def test_spend_has_to_be_a_number(spark):
    spends = ["1e19", "NaN", "1.5f", "2.5", ""]
    rows = [(f'{{"uuid": "{i}", "click_spend": "{s}"}}', "2024-01-01", "ip") for i, s in enumerate(spends)]
    got = session_clicks(spark.createDataFrame(rows, "payload string, date_key string, ip_address string")).collect()
    assert {r.session_id: r.click_spend for r in got} == {"0": 1e19, "1": None, "2": None, "3": 2.5, "4": 0.0}


def test_one_large_spend_leaves_the_revenue_running(spark):
    rows = spark.createDataFrame([("a", 1e19), ("a", 1.0), ("b", 0.1), ("b", 0.2)], "key string, revenue double")
    wide = rows.select(*[F.col("key").alias(c) for c in DAILY_GRAIN], F.lit("click").alias("event"), "revenue")
    assert {r[DAILY_GRAIN[0]]: r.revenue for r in daily_delivery(wide).collect()} == {"a": 1e19, "b": 0.3}


def test_a_trailing_line_break_does_not_decode(spark):
    from adtally.operators.clicks import CLICK_URL_PREFIX
    urls = spark.createDataFrame([(CLICK_URL_PREFIX + "e30",), (CLICK_URL_PREFIX + "e30\n",)], "url string")
    assert [r[0] for r in urls.select(payload_text(F.col("url"))).collect()] == ["{}", None]
