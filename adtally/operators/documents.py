"""Ad-server documents and exports flattened into tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_line(text: Column) -> Column:
    """NULL to empty, outer blanks/tabs/CR/LF removed, each inner CR LF or LF written as backslash n."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    return F.regexp_replace(trimmed, r"\r?\n", r"\\n")


def targeting_summary(served: DataFrame) -> DataFrame:
    """Per served flight: ids, priority, active flag, targeting and keywords as one-line text.

    A flight exported with differing rows takes the row with the greatest
    flight name (then the greatest remaining fields, so the pick is stable).
    """
    pick = F.max(F.struct("flight_name", "campaign_id", "advertiser_id", "priority_id", "is_active",
                          "custom_targeting", "keywords")).alias("r")
    g = served.groupBy("flight_id").agg(pick)
    return g.select("flight_id", F.col("r.campaign_id").alias("campaign_id"),
                    F.col("r.advertiser_id").alias("advertiser_id"), F.col("r.priority_id").alias("priority_id"),
                    F.col("r.is_active").alias("active"), one_line(F.col("r.custom_targeting")).alias("targeting"),
                    one_line(F.col("r.keywords")).alias("keywords"))


def csv_line(fields: list[Column], quote_all: bool = False) -> Column:
    """The fields as one line of CSV; NULL is empty, and a field is quoted if asked or if it needs to be."""
    def cell(c: Column) -> Column:
        text = F.coalesce(c.cast("string"), F.lit(""))
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return quoted if quote_all else F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text)
    return F.concat_ws(",", *[cell(c) for c in fields])


def text_reports(campaigns: DataFrame, organizations: DataFrame, campaign_balances: DataFrame, org_balances: DataFrame,
                 targeting: DataFrame) -> DataFrame:
    """Lines of the campaign balance, organization balance and targeting reports: report, id, line.

    Ids of the customer and ad-server systems stand beside the ledger's own.
    """
    org = organizations.select("org_id", "crm_id", "server_advertiser_id", F.col("external_id").alias("org_external_id"))
    campaign = campaigns.select("campaign_id", F.col("external_id").alias("campaign_external_id"))

    def lines(rows: DataFrame, report: str, id_name: str, fields: list[str], quote_all: bool = False) -> DataFrame:
        return rows.select(F.lit(report).alias("report"), F.col(id_name).cast("string").alias("id"),
                           csv_line([F.col(c) for c in fields], quote_all).alias("line"))
    owner, money = ["org_id", "crm_id", "server_advertiser_id", "org_external_id"], ["cash_dollars", "promo_dollars"]
    by_campaign = campaign_balances.join(org, "org_id", "left").join(campaign, "campaign_id", "left")
    return (lines(by_campaign, "campaigns", "campaign_id", ["region_id", *owner, "campaign_id", "campaign_external_id", *money])
            .unionByName(lines(org_balances.join(org, "org_id", "left"), "organizations", "org_id", [*owner, *money]))
            .unionByName(lines(targeting, "targeting", "flight_id", ["flight_id", "priority_id", "active", "targeting", "keywords"], quote_all=True)))


# Schemas of the ad server's exported documents, each held as JSON text in a
# ``body`` column next to a ``doc_id``.  Every document is parsed once.
REPORT_SCHEMA = ("struct<Result: struct<Records: array<struct<Details: array<struct<"
                 "Grouping: struct<CampaignId: bigint>, TrueRevenue: decimal(18,6)>>>>>>")
COUNTS_SCHEMA = "struct<flights: map<string, struct<revenue: decimal(18,6)>>>"
REQUEST_SCHEMA = ("struct<placements: array<struct<divName: string, networkId: bigint, siteId: bigint, "
                  "adTypes: array<int>, zoneIds: array<int>, properties: map<string,string>, count: int>>, "
                  "keywords: array<string>>")
RESPONSE_SCHEMA = ("struct<uuid: string, decisions: map<string, array<struct<adId: bigint, creativeId: bigint, "
                   "flightId: bigint, campaignId: bigint, advertiserId: bigint, priorityId: bigint, clickUrl: string, "
                   "impressionUrl: string, contents: array<struct<type: string, data: map<string,string>>>, "
                   "pricing: struct<rateType: int>, creativeName: string, advertiserName: string, "
                   "campaignName: string, flightName: string>>>>")


def report_revenue(reports: DataFrame) -> DataFrame:
    """Revenue in truncated cents per campaign from the first record of each report document.

    When a campaign repeats within the record's details, the last one wins.
    """
    doc = reports.select("doc_id", F.from_json("body", REPORT_SCHEMA).alias("d"))
    first = doc.select("doc_id", F.get(F.col("d.Result.Records"), 0).alias("rec"))
    det = first.select("doc_id", F.posexplode("rec.Details").alias("pos", "x"))
    last = (det.groupBy("doc_id", F.col("x.Grouping.CampaignId").alias("campaign_id"))
               .agg(F.max_by(F.col("x.TrueRevenue"), F.col("pos")).alias("_rev")))
    return last.where(F.col("campaign_id").isNotNull()).select(
        "doc_id", "campaign_id", (F.col("_rev") * 100).cast("long").alias("revenue_cents"))


def instant_count_revenue(documents: DataFrame) -> DataFrame:
    """Revenue per flight, rounded to cents, from live-counter documents keyed by external flight id."""
    d = documents.select("doc_id", F.explode(F.from_json("body", COUNTS_SCHEMA).flights).alias("flight", "v"))
    return d.select("doc_id", F.col("flight").try_cast("long").alias("external_id"),
                    F.round(F.col("v.revenue"), 2).cast("decimal(18,2)").alias("revenue"))


def flatten_ad_requests(requests: DataFrame) -> DataFrame:
    """One row per placement and zone of each ad request.

    ``key:value`` keywords, split at the first colon, become a map from key to
    its values and bare keywords a sorted list of flags (the set of keys is
    open, so it is a map, not columns).
    """
    d = requests.select("doc_id", F.from_json("body", REQUEST_SCHEMA).alias("r"))
    kws = F.coalesce(F.col("r.keywords"), F.array().cast("array<string>"))
    pairs = F.filter(kws, lambda k: k.contains(":"))
    flags = F.array_sort(F.array_distinct(F.filter(kws, lambda k: ~k.contains(":"))))
    key = lambda k: F.substring_index(k, ":", 1)
    keys = F.array_distinct(F.transform(pairs, key))
    values = F.map_from_arrays(keys, F.transform(keys, lambda name: F.transform(
        F.filter(pairs, lambda k: key(k) == name), lambda k: F.substring(k, F.length(name) + 2, F.length(k)))))
    d = d.select("doc_id", F.posexplode("r.placements").alias("placement", "p"),
                 values.alias("keyword_values"), flags.alias("keyword_flags"))
    d = d.select("doc_id", "placement", "p", "keyword_values", "keyword_flags",
                 F.posexplode_outer("p.zoneIds").alias("zone_position", "zone_id"))
    return d.select("doc_id", F.col("placement").cast("int").alias("placement"),
                    F.col("p.divName").alias("div_name"), F.col("p.networkId").alias("network_id"),
                    F.col("p.siteId").alias("site_id"), F.array_sort("p.adTypes").alias("ad_types"),
                    F.col("zone_position").cast("int").alias("zone_position"), "zone_id",
                    F.col("p.count").alias("count"), F.col("p.properties").alias("properties"),
                    "keyword_values", "keyword_flags")


def flatten_ad_decisions(responses: DataFrame) -> DataFrame:
    """One row per slot, decision and content of each ad-server response, with the decoded tracking payload."""
    from .clicks import payload_text
    d = responses.select("doc_id", F.from_json("body", RESPONSE_SCHEMA).alias("r"))
    d = d.select("doc_id", F.col("r.uuid").alias("uuid"), F.explode("r.decisions").alias("slot", "ds"))
    d = d.select("doc_id", "uuid", "slot", F.posexplode("ds").alias("decision", "x"))
    d = d.select("*", F.posexplode_outer("x.contents").alias("content", "c"))
    return d.select("doc_id", "uuid", "slot", F.col("decision").cast("int").alias("decision"),
                    F.col("content").cast("int").alias("content"), F.col("x.adId").alias("ad_id"),
                    F.col("x.creativeId").alias("creative_id"), F.col("x.flightId").alias("flight_id"),
                    F.col("x.campaignId").alias("campaign_id"), F.col("x.advertiserId").alias("advertiser_id"),
                    F.col("x.priorityId").alias("priority_id"), F.col("x.pricing.rateType").alias("rate_type"),
                    F.col("x.flightName").alias("flight_name"), F.col("c.type").alias("content_type"),
                    F.col("c.data").alias("content_data"), F.col("x.clickUrl").alias("click_url"),
                    payload_text(F.col("x.clickUrl")).alias("tracking_payload"))
