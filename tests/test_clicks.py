"""Click pipeline edge cases on small hand-built logs."""

from helpers import click_url, hit, table
from pyspark.sql import functions as F

from adtally.operators import clicks as C
from adtally.plans.click_reports import custom_daily_report, revenue_daily
from adtally.sources.tables import SCHEMAS


def payload(session="s1", zone=1, region=3, **kw):
    p = {"uuid": session, "flight_id": 5000001, "campaign_id": 3000001, "creative_id": 9000001,
         "zones": str(zone) if zone is not None else None, "click_spend": 1.0, "sales_region": region}
    p.update(kw)
    return p


def sessions(spark, hits):
    return C.session_clicks_from_log(table(spark, "pixel_hits", hits))


def test_filter_drops_null_and_monitor_agents_and_dedup_keeps_greatest_address(spark):
    url = click_url(payload())
    hits = [hit(url, ip="9.0.0.1"), hit(url, ip="10.0.0.1"), hit(url, t=1, agent=None),
            hit(url, t=2, agent=C.DEFAULT_BOT_AGENTS[0]), hit(url, t=3, status=200),
            hit("/pixel?etype=imp&payload=x", t=4)]
    d = C.pixel_dedup(C.pixel_filter(table(spark, "pixel_hits", hits))).collect()
    assert len(d) == 1 and d[0].ip_address == "9.0.0.1"


def test_decode_drops_bad_base64_keeps_non_json_and_zeroes_empty_spend(spark):
    hits = [hit("/pixel?etype=ctr&payload=not base64!&cb=1", t=0),
            hit(click_url(b"plain text, not json"), t=1),
            hit(click_url(payload(click_spend="", impression_spend=None)), t=2),
            hit(click_url(b""), t=3)]
    rows = sessions(spark, hits).orderBy(F.col("session_id").asc_nulls_first()).collect()
    assert len(rows) == 2
    assert rows[0].session_id is None and rows[0].click_spend == 0.0 and rows[0].region_id == 0
    assert rows[1].session_id == "s1" and rows[1].click_spend == 0.0 and rows[1].impression_spend == 0.0


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    raw = b'{"uuid": "a\xffb", "zones": "7"}'
    rows = C.pixel_decode(C.pixel_dedup(C.pixel_filter(table(spark, "pixel_hits", [hit(click_url(raw))])))).collect()
    assert rows[0].payload == raw.decode("utf-8", "replace")


def test_numbers_quoted_or_not_agree(spark):
    hits = [hit(click_url(payload(zone=None, zones=12, sales_region="4")), t=0),
            hit(click_url(payload(zones="12", sales_region=4)), t=1)]
    rows = sessions(spark, hits).select("flight_id", "zone_id", "region_id").distinct().collect()
    assert [tuple(r) for r in rows] == [("5000001", 12, 4)]


def clicks_df(spark, groups):
    """groups: list of (session, zone, n) -> n distinct clicks each."""
    rows = []
    for session, zone, n in groups:
        for i in range(n):
            rows.append((session, "f", "c", "cr", zone, float(i), 0.0, 1, None, None, "ip", "2024-02-01"))
    return spark.createDataFrame(rows, C.SESSION_CLICK_SCHEMA)


def test_capped_clicks_as_the_burst_join_produces_them(spark):
    assert C.capped_clicks(clicks_df(spark, [("a", 1, 5)])).count() == 5
    assert C.capped_clicks(clicks_df(spark, [("a", 1, 6)])).count() == 5
    assert C.capped_clicks(clicks_df(spark, [(None, 1, 7)])).count() == 7
    assert C.capped_clicks(clicks_df(spark, [("a", None, 7)])).count() == 12
    assert C.capped_clicks(clicks_df(spark, [("a", 1, 7), ("a", 2, 2)])).count() == 9


def test_zone_exact_cap_keeps_at_most_cap_per_burst_key(spark):
    df = clicks_df(spark, [("a", 1, 7), ("a", 2, 2)])
    out = C.capped_clicks_zone_exact(df)
    assert out.count() == 7
    kept = sorted(r.click_spend for r in out.where("zone_id = 1").collect())
    assert kept == [0.0, 1.0, 2.0, 3.0, 4.0]


def test_click_through_rates(spark):
    daily = spark.createDataFrame(
        [("2024-02-01", "f", "n", "c", "cn", "a", "an", "cr", 2, 1, 1, "z", 3, 1, 0.5)],
        "date_key string, flight_id string, flight_name string, campaign_id string, campaign_name string, "
        "advertiser_id string, advertiser_name string, creative_id string, rate_type int, region_id int, "
        "zone_id int, zone_name string, impressions bigint, clicks bigint, revenue double")
    k = C.revenue_kpis_daily(daily).first()
    assert k.ctr == 33.3322 and abs(k.ecpm - 500 / 3) < 1e-9
    r = C.custom_daily_report(C.revenue_kpis_daily(daily)).first()
    assert r.ctr == 33 and r.z7 == 0 and r.version == 1 and r.report_id == "0"


def brute_capped(rows, cap=5):
    """The documented capping rule, row by row: rows are (session, flight, creative, zone, spend, region)."""
    from collections import Counter

    def capped(r):
        s, f, cr, z, sp, rg = r
        return (f, "c", cr, z, sp, 0.0, rg, "2024-02-01")

    def k4(r):
        return r[0], r[1], r[2]

    group_n = Counter((k4(r), r[3]) for r in rows)
    burst = {g for g, n in group_n.items() if n > cap}
    keys_ok = lambda r: r[0] is not None and r[1] is not None and r[2] is not None
    m = Counter(k for (k, _z) in burst if all(v is not None for v in k))
    out = Counter()
    groups = {}
    for r in rows:
        groups.setdefault((k4(r), r[3], r[5]), []).append(r)
        if not (keys_ok(r) and r[3] is not None and (k4(r), r[3]) in burst):
            out[capped(r)] += 1
    nulls_last = lambda t: tuple((v is None, v if v is not None else 0) for v in t)
    for (k, _z, _rg), members in groups.items():
        mk = m[k] if all(v is not None for v in k) else 0
        if mk == 0:
            continue
        ranked = sorted((capped(r) for r in members), key=nulls_last)
        repeated = [t for t in ranked for _ in range(mk)][:cap]
        out.update(repeated)
    return out


def test_capped_clicks_match_the_rule_on_mixed_sessions(spark):
    import random
    from collections import Counter
    rng = random.Random(5)
    rows = [("hot", "f", "cr", 1, float(rng.randrange(4)), 1) for _ in range(60)]       # one bot-like burst
    for _ in range(400):
        rows.append((rng.choice(["s1", "s2", "s3", None]), rng.choice(["f", "g", None]), rng.choice(["cr", None]),
                     rng.choice([1, 2, 3, None]), float(rng.randrange(3)), rng.choice([1, 2])))
    rows += rows[:30]                                                                  # repeated rows
    df = spark.createDataFrame(
        [(s, f, "c", cr, z, sp, 0.0, rg, None, None, "ip", "2024-02-01") for s, f, cr, z, sp, rg in rows],
        C.SESSION_CLICK_SCHEMA)
    got = Counter(tuple(r) for r in C.capped_clicks(df).select(*C.CAPPED_COLUMNS).collect())
    assert got == brute_capped(rows)


def parses(node):
    """Hashes of the first shuffles after each parsing of payloads; equal ones run once."""
    below = [p for i in range(node.children().size()) for p in parses(node.children().apply(i))]
    return below or ([node.semanticHash()] if node.nodeName() == "Exchange" and "from_json" in node.toString() else [])


def test_report_parses_the_log_once(spark, scratch):
    """The branches of the capping rule share one parsing, whatever filters later joins push down."""
    for name in ("pixel_hits", "ad_impressions", "served_flights", "ad_zones"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    plan = custom_daily_report(spark, scratch)._jdf.queryExecution().executedPlan().initialPlan()
    found = parses(plan)
    assert len(found) > 1 and len(set(found)) == 1


def test_daily_revenue_parses_the_log_once(spark, scratch):
    for name in ("pixel_hits", "ad_impressions", "served_flights", "ad_zones"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    found = parses(revenue_daily(spark, scratch)._jdf.queryExecution().executedPlan().initialPlan())
    assert len(found) > 1 and len(set(found)) == 1


def test_daily_revenue_shuffles_clicks_once_to_find_their_bursts(spark, scratch):
    """Filters of the joins with flights and zones differ by branch and must not split the shuffle that both branches read."""
    def shuffles(node):
        below = [s for i in range(node.children().size()) for s in shuffles(node.children().apply(i))]
        first = node.toString().splitlines()[0]
        return below + ([node.semanticHash()] if node.nodeName() == "Exchange" and "coalesce(session_id" in first else [])

    for name in ("pixel_hits", "ad_impressions", "served_flights", "ad_zones"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        found = shuffles(revenue_daily(spark, scratch)._jdf.queryExecution().executedPlan().initialPlan())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(found) > 1 and len(set(found)) == 1


def test_only_clicks_beside_a_burst_are_ordered(spark):
    """The window for the first clicks of a burst comes after the join that drops sessions without one."""
    def windows(node):
        below = [w for i in range(node.children().size()) for w in windows(node.children().apply(i))]
        return below + ([node.toString()] if node.nodeName() == "Window" else [])

    found = windows(C.capped_clicks(clicks_df(spark, [("a", 1, 7)]))._jdf.queryExecution().optimizedPlan())
    assert found and all("Join Inner" in w for w in found)


def test_payloads_are_decoded_once_in_compiled_code(spark):
    """Generators are interpreted row by row, so none of them decodes."""
    hits = table(spark, "pixel_hits", [hit(click_url(payload()))])
    lines = C.pixel_decode(C.pixel_dedup(C.pixel_filter(hits)))._jdf.queryExecution().optimizedPlan().toString().splitlines()
    decoding = [line for line in lines if "unbase64" in line]
    assert len(decoding) == 1 and "Generate" not in decoding[0]


def test_braces_inside_a_payload_do_not_end_it(spark):
    texts = ['{"uuid":"a}b"}', '{"uuid":"c"} ', '{"uuid":"d"},"more":{}', '{"uuid":"e","user_id":{"x":1}}', '{"uuid":"f"}}', '{"uuid":"g}']
    rows = C.session_clicks(spark.createDataFrame([(t, "ip", "2024-02-01") for t in texts], "payload string, ip_address string, date_key string"))
    assert [r.session_id for r in rows.collect()] == ["a}b", "c", None, "e", None, None]


def test_payloads_are_parsed_in_compiled_code(spark):
    """A lambda is interpreted row by row and keeps its whole step out of compiled code, so none of them parses."""
    decoded = spark.createDataFrame([], "payload string, ip_address string, date_key string")
    parsing = [line for line in C.session_clicks(decoded)._jdf.queryExecution().optimizedPlan().toString().splitlines() if "from_json" in line]
    assert len(parsing) == 1 and "lambda" not in parsing[0]
