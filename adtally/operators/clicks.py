"""Click and revenue pipeline: from the raw pixel log to daily revenue tables.

Stages, all lazily composed so one Spark job covers every requested day:

1. ``pixel_filter``   click hits of the days with a redirect status and a real agent
2. ``pixel_dedup``    proxy retries collapsed per (hit time, URL, day)
3. ``pixel_decode``   base64url payload cut out of the URL and decoded
4. ``session_clicks`` payload JSON parsed once into typed columns
5. ``click_bursts`` / ``capped_clicks``  bursts found and trimmed to a cap
6. ``attribute_delivery`` impressions and clicks matched to served flights and zones
7. ``revenue_daily`` / ``revenue_kpis_daily`` / ``custom_daily_report``

Every join and window carries ``date_key``, so many days run together and
each day stays independent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json_text import framed_json, is_whole, number
from ..functions.money import DOLLAR_SUM, dollars_sum

# User agents of the synthetic monitors that probe the pixel endpoint.
DEFAULT_BOT_AGENTS = ("Acme Uptime Synthetic Probe", "Acme Browser Regression Suite")
# URL prefix of a click pixel, and the URL-encoded base64 padding character.
CLICK_URL_PREFIX = "/pixel?etype=ctr&payload="
ENCODED_PAD = "%3D"
CLICK_MARK = "etype=ctr"
REDIRECT_STATUS = 302

DEFAULT_CAP = 5
DEFAULT_ZONE_DATE = "2024-01-01"
DEFAULT_SOURCE = "server"

SESSION_CLICK_COLUMNS = ["session_id", "flight_id", "campaign_id", "creative_id", "zone_id", "click_spend",
                         "impression_spend", "region_id", "user_id", "anonymous_id", "ip_address", "date_key"]
CAPPED_COLUMNS = ["flight_id", "campaign_id", "creative_id", "zone_id", "click_spend", "impression_spend",
                  "region_id", "date_key"]
BURST_KEY = ["date_key", "session_id", "flight_id", "creative_id", "zone_id"]
DAILY_GRAIN = ["date_key", "flight_id", "flight_name", "campaign_id", "campaign_name", "advertiser_id",
               "advertiser_name", "creative_id", "rate_type", "region_id", "zone_id", "zone_name"]

SESSION_CLICK_SCHEMA = T.StructType([
    T.StructField(c, t, True) for c, t in [
        ("session_id", T.StringType()), ("flight_id", T.StringType()), ("campaign_id", T.StringType()),
        ("creative_id", T.StringType()), ("zone_id", T.IntegerType()), ("click_spend", T.DoubleType()),
        ("impression_spend", T.DoubleType()), ("region_id", T.IntegerType()), ("user_id", T.StringType()),
        ("anonymous_id", T.StringType()), ("ip_address", T.StringType()), ("date_key", T.StringType())]])

# Every payload field is read as text first: a JSON number comes back as its
# digits, a string as its content, so quoted and unquoted numbers agree.
_PAYLOAD_FIELDS = ["uuid", "flight_id", "campaign_id", "creative_id", "zones", "click_spend",
                   "impression_spend", "sales_region", "user_id", "anonymous_id"]
PAYLOAD_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in _PAYLOAD_FIELDS])


def _day_filter(df: DataFrame, dates) -> DataFrame:
    return df if dates is None else df.where(F.col("date_key").isin(sorted(set(dates))))


def pixel_filter(pixels: DataFrame, dates=None, bot_agents=DEFAULT_BOT_AGENTS) -> DataFrame:
    """Click hits of the given days (all days when ``dates`` is None) with a 302
    status and a user agent that is present and not a known monitor."""
    p = _day_filter(pixels, dates)
    h = F.col("http")
    p = p.where(h.url.contains(CLICK_MARK) & (h.status_code == REDIRECT_STATUS) & h.useragent.isNotNull()
                & ~h.useragent.isin(*bot_agents))
    return p.select("hit_time", "date_key", h.url.alias("url"), h.status_code.alias("status_code"),
                    h.useragent.alias("useragent"), h.forwarded_for.alias("forwarded_for"))


def pixel_dedup(hits: DataFrame) -> DataFrame:
    """One row per (hit time, URL, day); the greatest forwarded address wins (binary text order)."""
    return (hits.groupBy("hit_time", "url", "date_key")
                .agg(F.max("forwarded_for").alias("ip_address"))
                .select("hit_time", "url", "ip_address", "date_key"))


def payload_text(url: Column) -> Column:
    """Decoded payload text of a click URL, NULL when it is not valid base64url.

    The prefix and every encoded pad are removed, the text is cut at the first
    ``&``, checked against the base64url alphabet (trailing ``=`` allowed)
    and decoded without its padding; bytes that are not UTF-8 become U+FFFD.
    """
    s = F.replace(F.substring_index(F.replace(url, F.lit(CLICK_URL_PREFIX), F.lit("")), "&", 1), F.lit(ENCODED_PAD), F.lit(""))
    core = F.get(F.regexp_extract_all(s, F.lit(r"^([\w-]*)={0,2}\z"), F.lit(1)), F.lit(0))  # NULL if the text doesn't match
    text = F.replace(F.replace(core, F.lit("-"), F.lit("+")), F.lit("_"), F.lit("/"))
    return F.make_valid_utf8(F.try_to_binary(text, F.lit("base64")).cast("string"))


def pixel_decode(deduped: DataFrame) -> DataFrame:
    """Decoded payload per deduplicated click hit; undecodable or empty payloads are dropped.

    Payloads are decoded in a step of their own, in compiled code, and dropped
    by a generator: a plain filter would be pushed below and repeat the decode.
    """
    decoded = deduped.select("date_key", payload_text(F.col("url")).alias("payload"), "ip_address")
    kept = F.filter(F.array("payload"), lambda p: p.isNotNull() & (p != ""))
    return decoded.select("date_key", F.explode(kept).alias("payload"), "ip_address")


def _int_of(text: Column) -> Column:
    """Integer of a numeric text, or of an integral decimal text; else NULL."""
    dec = text.try_cast("decimal(38,10)")
    return F.coalesce(text.try_cast("int"),
                      F.when(dec == F.floor(dec), dec.try_cast("int")))


def _spend(text: Column, as_type: str) -> Column:
    """0 when missing, NULL or empty; the number when numeric; else NULL."""
    return F.when(text.isNull() | (text == ""), F.lit(0).cast(as_type)).otherwise(number(text, as_type))


def session_clicks(decoded: DataFrame) -> DataFrame:
    """Typed click rows from decoded payloads; non-JSON payloads keep a row with NULL ids."""
    # Parsed once per row: behind a one-element explode, neither pushed-down key
    # filters nor Spark's per-field JSON pruning can split it into one parse per field.
    # Whether it is whole is checked after that, so that both steps run in compiled code.
    p = decoded.select("*", F.explode(F.array(framed_json(F.col("payload"), PAYLOAD_SCHEMA))).alias("_framed"))
    p = p.select("ip_address", "date_key", F.when(is_whole(F.col("payload"), F.col("_framed")), F.col("_framed.v")).alias("j"))
    j = F.col("j")
    return p.select(
        j.uuid.alias("session_id"), j.flight_id.alias("flight_id"), j.campaign_id.alias("campaign_id"),
        j.creative_id.alias("creative_id"), _int_of(j.zones).alias("zone_id"),
        _spend(j.click_spend, "double").alias("click_spend"),
        _spend(j.impression_spend, "double").alias("impression_spend"),
        F.when(j.sales_region.isNull() | (j.sales_region == ""), F.lit(0))
         .otherwise(_int_of(j.sales_region)).alias("region_id"),
        j.user_id.alias("user_id"), j.anonymous_id.alias("anonymous_id"), "ip_address", "date_key")


def session_clicks_from_log(pixels: DataFrame, dates=None, bot_agents=DEFAULT_BOT_AGENTS) -> DataFrame:
    """Filter, deduplicate, decode and parse the raw log in one plan."""
    return session_clicks(pixel_decode(pixel_dedup(pixel_filter(pixels, dates, bot_agents))))


def click_bursts(clicks: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Groups of (day, session, flight, creative, zone) with more than ``cap`` clicks; NULLs group together."""
    return (clicks.groupBy(*BURST_KEY).agg(F.count(F.lit(1)).alias("clicks"))
                  .where(F.col("clicks") > cap))


def _capped_order() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in CAPPED_COLUMNS]


def _keyed(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """The keys renamed with a prefix, so a join with the table they came from stays unambiguous."""
    return df.select(*[F.col(k).alias(prefix + k) for k in keys],
                     *[c for c in df.columns if c not in keys])


def _same_key(keys: list[str], prefix: str) -> Column:
    """Equality on every key against its prefixed copy, NULLs equal (as grouping treats them)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(prefix + k))
    return cond


def _whole_rows(df: DataFrame) -> DataFrame:
    """The same rows; all steps that read them share one shuffle.

    Unpacked from a one-element list, the rows keep all their columns, and every
    filter of a later step or join stays above the shuffle that made them.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def capped_clicks(clicks: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Billable clicks as the burst join of the original report produces them.

    Per day and (session, flight, creative, zone, region) group of n rows,
    with m bursts of the same day, session, flight and creative (any zone;
    a burst matches only with all keys non-NULL): the first ``cap`` of the
    group's rows repeated m times, plus the n rows themselves unless the
    group's own (non-NULL) zone is a burst.  A session with 7 clicks in zone 1
    and 2 in zone 2 gives 5 + 4 rows.

    Equal rows are counted first, and every step reads those counts with all
    their columns: so Spark parses each click once and shares one shuffle.  No
    step holds a whole session: bursts come from a sum that is combined
    map-side, and one join tells each click which zones of its session, flight
    and creative are bursts.  Only clicks beside a burst are ordered, in a
    top-``cap`` window that Spark trims per partition before the shuffle.
    """
    k4 = ["date_key", "session_id", "flight_id", "creative_id"]
    rows = _whole_rows(clicks.groupBy("session_id", *CAPPED_COLUMNS).agg(F.count(F.lit(1)).alias("_n")))
    keys_ok = F.col("session_id").isNotNull() & F.col("flight_id").isNotNull() & F.col("creative_id").isNotNull()
    bursts = rows.groupBy(*BURST_KEY).agg(F.sum(F.when(keys_ok, F.col("_n"))).alias("_clicks")).where(F.col("_clicks") > cap)
    # m: bursts per (day, session, flight, creative), NULL zone included; the list holds the zones that are not NULL.
    m = _whole_rows(_keyed(bursts.groupBy(*k4).agg(F.count(F.lit(1)).alias("_m"), F.collect_list("zone_id").alias("_zones")), k4, "_m_"))
    # Rows of a burst with a non-NULL zone are billed only through the repeated top rows.
    own_burst = F.coalesce(F.array_contains("_zones", F.col("zone_id")), F.lit(False))
    # Unpacked after the join as well, so that later filters don't give each of the two joins a shuffle of its own.
    beside = lambda how: _whole_rows(rows.join(m, _same_key(k4, "_m_"), how).select(*rows.columns, "_m", "_zones"))
    kept = beside("left").where(~own_burst)
    w = Window.partitionBy(*k4, "zone_id", "region_id").orderBy(*_capped_order())
    top = (beside("inner")
               .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= cap)
               .withColumn("_last", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    # The i-th click of a group fills positions (i-1)*m+1 .. i*m of the repeated list, which ends at the cap.
    filled = lambda clicks_before: F.least(F.lit(cap), clicks_before * F.col("_m"))
    repeated = top.withColumn("_n", filled(F.col("_last")) - filled(F.col("_last") - F.col("_n")))
    billed = kept.select(*CAPPED_COLUMNS, "_n").unionByName(repeated.select(*CAPPED_COLUMNS, "_n")).where(F.col("_n") > 0)
    return billed.select(*CAPPED_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_k")).drop("_k")


def capped_clicks_zone_exact(clicks: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Billable clicks with at most ``cap`` clicks per burst key, other clicks unchanged.

    A group at or under the cap keeps all its rows, so one bounded top-k per
    burst key (NULLs group together) is the whole rule.
    """
    w = Window.partitionBy(*BURST_KEY).orderBy(*_capped_order())
    return (clicks.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= cap)
                  .select(*CAPPED_COLUMNS))


def served_flight_rows(served: DataFrame) -> DataFrame:
    """Distinct served flights over their identifying and validity columns.

    A renamed flight keeps two rows here, so its events are attributed twice.
    """
    return served.select("flight_id", "flight_name", "campaign_id", "campaign_name", "advertiser_id",
                         "advertiser_name", "rate_type_id", "start_date", "end_date").distinct()


def attribute_delivery(impressions: DataFrame, capped: DataFrame, served: DataFrame, zones: DataFrame,
                       zone_date: str = DEFAULT_ZONE_DATE) -> DataFrame:
    """Impressions and capped clicks matched to served flights valid that day and to a zone snapshot.

    Validity is start_date <= date_key <= end_date on ISO text (a NULL end
    never matches).  The zone snapshot is a fixed-size table and broadcast.
    Revenue: impression spend for impressions of rate 1, click spend for
    clicks of rate 2, otherwise 0.
    """
    imp = impressions.select(F.lit("impression").alias("event"), "flight_id", "campaign_id", "creative_id",
                             "zone_id", "region_id", F.lit(None).cast("double").alias("click_spend"),
                             "impression_spend", "date_key")
    clk = capped.select(F.lit("click").alias("event"), "flight_id", "campaign_id", "creative_id", "zone_id",
                        "region_id", "click_spend", "impression_spend", "date_key")
    ev = imp.unionByName(clk).alias("e")
    fl = served_flight_rows(served).alias("f")
    z = F.broadcast(zones.where(F.col("date_key") == zone_date)
                    .select("zone_id", F.col("name").alias("zone_name")).dropDuplicates(["zone_id"]))
    cond = ((F.col("e.flight_id") == F.col("f.flight_id")) & (F.col("e.campaign_id") == F.col("f.campaign_id"))
            & (F.col("e.date_key") >= F.col("f.start_date")) & (F.col("e.date_key") <= F.col("f.end_date")))
    j = ev.join(fl, cond, "inner").join(z, F.col("e.zone_id") == z.zone_id, "inner")
    rate = F.col("f.rate_type_id").try_cast("int")
    revenue = (F.when((F.col("event") == "impression") & (rate == 1), F.col("e.impression_spend"))
                .when((F.col("event") == "click") & (rate == 2), F.col("e.click_spend"))
                .otherwise(F.lit(0.0)))
    return j.select("event", F.col("e.flight_id").alias("flight_id"), "f.flight_name",
                    F.col("e.campaign_id").alias("campaign_id"), "f.campaign_name", "f.advertiser_id",
                    "f.advertiser_name", "e.creative_id", rate.alias("rate_type"), "e.region_id",
                    F.col("e.zone_id").alias("zone_id"), "zone_name", revenue.alias("revenue"),
                    F.col("e.date_key").alias("date_key"))


def _exact_sum(value: Column) -> Column:
    """Sum of doubles by way of decimals, in any order the same; by way of doubles if one doesn't fit."""
    exact = value.try_cast("decimal(30,12)")
    return F.when(F.bool_and(value.isNull() | exact.isNotNull()), F.try_sum(exact).cast("double")).otherwise(F.sum(value))


def daily_delivery(delivery: DataFrame) -> DataFrame:
    """Impressions, clicks and revenue per day and delivery grain; revenue is summed exactly."""
    return delivery.groupBy(*DAILY_GRAIN).agg(
        F.count(F.when(F.col("event") == "impression", 1)).alias("impressions"),
        F.count(F.when(F.col("event") == "click", 1)).alias("clicks"),
        _exact_sum(F.col("revenue")).alias("revenue"))


def _head_columns() -> list[Column]:
    return [F.col("flight_id"), F.col("flight_name"), F.col("campaign_id"), F.col("campaign_name"),
            F.col("advertiser_id"), F.col("advertiser_name"), F.col("creative_id"),
            F.lit("").alias("creative_name"), F.lit("").alias("creative_link"), F.col("rate_type"),
            F.col("region_id"), F.col("zone_id"), F.col("zone_name")]


def row_key(source: str) -> Column:
    """Upper-case hex MD5 of flight, campaign, advertiser, creative and source; NULL if any is NULL."""
    return F.upper(F.md5(F.concat(F.col("flight_id"), F.col("campaign_id"), F.col("advertiser_id"),
                                  F.col("creative_id"), F.lit(source))))


def revenue_daily(daily: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Daily delivery rows with blank creative columns, a source tag and a hashed key."""
    return daily.select(*_head_columns(), "impressions", "clicks", "revenue", F.lit(source).alias("source"),
                        row_key(source).alias("row_key"), "date_key")


def revenue_kpis_daily(daily: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Daily delivery with click-through rate and revenue per thousand impressions (0 without impressions)."""
    has = F.col("impressions") > 0
    ctr = F.when(has, F.round(100 * F.col("clicks") / (F.col("impressions") + 0.0001), 4)).otherwise(0.0)
    ecpm = F.when(has, 1000 * F.col("revenue") / F.col("impressions")).otherwise(0.0)
    return daily.select(*_head_columns(), "impressions", "clicks", ctr.alias("ctr"), "revenue",
                        ecpm.alias("ecpm"), F.lit(source).alias("source"), "date_key")


def custom_daily_report(kpis: DataFrame) -> DataFrame:
    """Daily KPIs rolled up to (day, campaign, flight, flight name, rate type, zone, region)."""
    g = kpis.groupBy("date_key", "campaign_id", "flight_id", "flight_name", "rate_type", "zone_id", "region_id") \
            .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
                 _exact_sum(F.col("revenue")).alias("revenue"))
    has = F.col("impressions") > 0
    ctr = F.when(has, F.expr("(100 * clicks) div impressions")).otherwise(F.lit(0).cast("long"))
    ecpm = F.when(has, 1000 * F.col("revenue") / F.col("impressions")).otherwise(0.0)
    zeros = [F.lit(0).cast("long").alias(f"z{i}") for i in range(1, 8)]
    return g.select(F.lit("0").alias("report_id"), "campaign_id", "flight_id", "flight_name", "rate_type",
                    "revenue", "zone_id", F.lit(1).alias("version"), "region_id",
                    F.col("impressions").cast("long").alias("impressions"),
                    F.col("clicks").cast("long").alias("clicks"), *zeros, ctr.cast("long").alias("ctr"),
                    F.col("revenue").alias("spend"), ecpm.alias("ecpm"), "date_key")


def drop_reasons(pixels: DataFrame, dates=None, bot_agents=DEFAULT_BOT_AGENTS) -> DataFrame:
    """Count of hits of the days dropped at each filter step, in one pass over the log."""
    p = _day_filter(pixels, dates)
    h = F.col("http")
    not_click = ~F.coalesce(h.url.contains(CLICK_MARK), F.lit(False))
    bad_status = ~not_click & ~F.coalesce(h.status_code == REDIRECT_STATUS, F.lit(False))
    no_agent = ~not_click & ~bad_status & h.useragent.isNull()
    bot = ~not_click & ~bad_status & ~no_agent & h.useragent.isin(*bot_agents)
    counts = p.groupBy("date_key").agg(
        F.count(F.when(not_click, 1)).alias("not_click"), F.count(F.when(bad_status, 1)).alias("bad_status"),
        F.count(F.when(no_agent, 1)).alias("no_agent"), F.count(F.when(bot, 1)).alias("bot_agent"))
    return counts.select("date_key", F.inline(F.array(*[
        F.struct(F.lit(r).alias("reason"), F.col(r).alias("hits"))
        for r in ("not_click", "bad_status", "no_agent", "bot_agent")])))


def daily_sessions_approx(clicks: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct non-NULL sessions per (day, flight) from mergeable HLL sketches.

    The sketch keeps small counts exact and stays within about 1% (lg_k=14)
    for large ones; sketches per day can be unioned for longer periods.
    """
    return (clicks.groupBy("date_key", "flight_id")
                  .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col("session_id"), lg_k)),
                                  F.lit(0)).cast("double").alias("sessions")))


def decode_losses(pixels: DataFrame, dates=None, bot_agents=DEFAULT_BOT_AGENTS) -> DataFrame:
    """Per day, click hits lost as proxy retries and as undecodable payloads."""
    hits = pixel_filter(pixels, dates, bot_agents)
    dedup = pixel_dedup(hits)
    decoded = dedup.select("date_key", payload_text(F.col("url")).alias("_p"))
    per_day_hits = hits.groupBy("date_key").agg(F.count(F.lit(1)).alias("_h"))
    per_day = decoded.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("_d"),
        F.count(F.when(F.col("_p").isNull() | (F.col("_p") == ""), 1)).alias("undecodable"))
    j = per_day_hits.join(per_day, "date_key", "left")
    return j.select("date_key", F.inline(F.array(
        F.struct(F.lit("proxy_retry").alias("reason"), (F.col("_h") - F.col("_d")).alias("hits")),
        F.struct(F.lit("undecodable").alias("reason"), F.col("undecodable").alias("hits")))))


def click_refunds(log: DataFrame, served: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Billed clicks and revenue per day and flight with and without the burst cap, and the refund due.

    Of a burst only the ``cap`` clicks with the smallest ids are billed; clicks
    without a session or zone are no burst.  Whether a click is billable depends
    on its day, flight and campaign alone, so it is settled after aggregation.
    """
    group = ["date_key", "flight_id", "campaign_id"]
    in_burst = F.col("session_id").isNotNull() & F.col("zone_id").isNotNull()
    burst = Window.partitionBy("date_key", "session_id", "flight_id", "creative_id", "zone_id").orderBy("click_id")
    capped = (log.where(in_burst).withColumn("_n", F.row_number().over(burst)).where(F.col("_n") <= cap)
              .drop("_n").unionByName(log.where(~in_burst)))
    spend = F.coalesce("click_spend", F.lit(0.0))
    rows = (log.select(*group, spend.alias("_before"), F.lit(None).cast("double").alias("_after"))
            .unionByName(capped.select(*group, F.lit(None).cast("double").alias("_before"), spend.alias("_after"))))
    sums = rows.groupBy(*group).agg(
        F.count("_before").alias("clicks_before"), F.count("_after").alias("clicks_after"),
        F.coalesce(F.sum("_before"), F.lit(0.0)).alias("_before"),
        F.coalesce(F.sum("_after"), F.lit(0.0)).alias("_after"))
    per_click = served.where(F.col("rate_type_id") == "2").select("flight_id", "campaign_id", "start_date", "end_date")
    s, f = sums.alias("s"), per_click.alias("f")
    billable = s.join(f, (F.col("s.flight_id") == F.col("f.flight_id"))
                      & (F.col("s.campaign_id") == F.col("f.campaign_id"))
                      & (F.col("f.start_date") <= F.col("s.date_key"))
                      & (F.col("s.date_key") <= F.col("f.end_date")), "left_semi")
    return billable.select(*group, "clicks_before", "clicks_after", F.round("_before", 6).alias("revenue_before"),
                           F.round("_after", 6).alias("revenue_after"),
                           F.round(F.col("_before") - F.col("_after"), 6).alias("refund"))


def revenue_gap_daily(impressions: DataFrame, capped: DataFrame, served: DataFrame, flights: DataFrame,
                      deltas: DataFrame) -> DataFrame:
    """Revenue of the logged events per day and flight, beside the revenue accrued, and the gap between them.

    Whether an event earns anything depends on its kind, day, flight and campaign
    alone, so events are summed before they meet the served flights.  Deltas of
    unknown flights stand under a NULL flight.
    """
    group = ["date_key", "flight_id", "campaign_id", "rate_type_id"]
    events = (impressions.select("date_key", "flight_id", "campaign_id", F.lit("1").alias("rate_type_id"), F.col("impression_spend").alias("spend"))
              .unionByName(capped.select("date_key", "flight_id", "campaign_id", F.lit("2").alias("rate_type_id"), F.col("click_spend").alias("spend"))))
    e = events.groupBy(*group).agg(_exact_sum(F.coalesce("spend", F.lit(0.0))).alias("logged")).alias("e")
    f = served.alias("f")
    same = [F.col(f"e.{k}") == F.col(f"f.{k}") for k in group[1:]]
    logged = e.join(f, [*same, F.col("f.start_date") <= F.col("e.date_key"), F.col("e.date_key") <= F.col("f.end_date")], "left_semi")

    per_day = deltas.groupBy("flight_id", F.to_date("created_at").cast("string").alias("date_key")).agg(dollars_sum(F.col("revenue")).alias("accrued"))
    names = flights.select("flight_id", F.col("external_id").cast("string").alias("_external"))
    accrued = per_day.join(names, "flight_id", "left").select("date_key", F.col("_external").alias("flight_id"), "accrued")

    rows = logged.select("date_key", "flight_id", "logged").unionByName(accrued, allowMissingColumns=True)
    sums = rows.groupBy("date_key", "flight_id").agg(F.coalesce(_exact_sum(F.col("logged")), F.lit(0.0)).alias("logged"),
                                                     F.coalesce(dollars_sum(F.col("accrued")), F.lit(0)).cast(DOLLAR_SUM).alias("accrued"))
    return sums.select("date_key", "flight_id", F.round("logged", 6).alias("logged"), "accrued",
                       F.round(F.col("accrued").cast("double") - F.col("logged"), 6).alias("gap"))
