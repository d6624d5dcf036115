"""Daily click jobs: ingest the pixel log, bill clicks and impressions, backfill past days.

Each job runs all requested days in one Spark plan and writes day-partitioned
tables (``date_key=...``).  A requested day is always replaced whole, and a
day that now yields nothing is emptied, so reruns and restarts after a
failure leave the same tables.  Default output folders live under the
cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clicks as C
from ..session import ensure_checkpoint_dir, work_dir
from ..sources.sinks import overwrite_days, read_days
from ..sources.tables import Tables

STAGES = ("session_clicks", "capped_clicks", "revenue_daily", "revenue_kpis_daily", "custom_daily_report")


def log_days(t: Tables) -> list[str]:
    """All days present in the pixel log (one value per calendar day)."""
    return sorted(r[0] for r in t.pixel_hits.select("date_key").distinct().collect())


def _days(t: Tables, dates) -> list[str]:
    return sorted(set(dates)) if dates is not None else log_days(t)


def drop_report(pixels: DataFrame, days, bot_agents=C.DEFAULT_BOT_AGENTS) -> DataFrame:
    """Hits dropped per day and reason: not a click, wrong status, no agent, monitor, retry, undecodable."""
    return C.drop_reasons(pixels, days, bot_agents).unionByName(C.decode_losses(pixels, days, bot_agents))


def click_ingest_job(spark: SparkSession, tables_dir: str, dates=None, bot_agents=C.DEFAULT_BOT_AGENTS,
                     out_path: str | None = None, report_path: str | None = None) -> DataFrame:
    """Raw pixel log -> session click table stored by date_key, for the requested days."""
    t = Tables(spark, tables_dir)
    days = _days(t, dates)
    out_path = out_path or work_dir(spark, "session_clicks")
    clicks = C.session_clicks_from_log(t.pixel_hits, days, bot_agents)
    overwrite_days(clicks, out_path, days)
    if report_path:
        drop_report(t.pixel_hits, days, bot_agents).write.mode("overwrite").parquet(report_path)
    return read_days(spark, out_path, C.SESSION_CLICK_SCHEMA, days)


CAPPED_SCHEMA = "flight_id string, campaign_id string, creative_id string, zone_id int, click_spend double, " \
                "impression_spend double, region_id int, date_key string"


def billing_outputs(capped: DataFrame, impressions: DataFrame, served: DataFrame, zones: DataFrame,
                    zone_date: str, source: str) -> dict[str, DataFrame]:
    """The three daily revenue tables from one shared daily aggregate."""
    daily = C.daily_delivery(C.attribute_delivery(impressions, capped, served, zones, zone_date))
    kpis = C.revenue_kpis_daily(daily, source)
    return {"revenue_daily": C.revenue_daily(daily, source), "revenue_kpis_daily": kpis,
            "custom_daily_report": C.custom_daily_report(kpis)}


def click_billing_job(spark: SparkSession, tables_dir: str, dates=None, cap: int = C.DEFAULT_CAP,
                      zone_date: str = C.DEFAULT_ZONE_DATE, source: str = C.DEFAULT_SOURCE,
                      clicks_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Session clicks and impressions -> capped clicks and the three revenue tables, per requested day.

    Reads the stored session click table when ``clicks_path`` is given, else
    derives the clicks from the log.  The daily aggregate is checkpointed once
    and feeds all three revenue tables.  Returns revenue_daily for the days.
    """
    t = Tables(spark, tables_dir)
    days = _days(t, dates)
    out_dir = out_dir or work_dir(spark, "billing")
    if clicks_path:
        clicks = read_days(spark, clicks_path, C.SESSION_CLICK_SCHEMA, days)
    else:
        clicks = C.session_clicks_from_log(t.pixel_hits, days)
    capped_path = f"{out_dir}/capped_clicks"
    overwrite_days(C.capped_clicks(clicks, cap), capped_path, days)
    capped = read_days(spark, capped_path, _schema(spark, CAPPED_SCHEMA), days)
    imps = t.ad_impressions.where(F.col("date_key").isin(days))
    daily = C.daily_delivery(C.attribute_delivery(imps, capped, t.served_flights, t.ad_zones, zone_date))
    ensure_checkpoint_dir(spark)
    daily = daily.checkpoint(eager=True)
    kpis = C.revenue_kpis_daily(daily, source)
    outs = {"revenue_daily": C.revenue_daily(daily, source), "revenue_kpis_daily": kpis,
            "custom_daily_report": C.custom_daily_report(kpis)}
    for name, df in outs.items():
        overwrite_days(df, f"{out_dir}/{name}", days)
    return read_days(spark, f"{out_dir}/revenue_daily", outs["revenue_daily"].schema, days)


def _schema(spark, ddl):
    return spark.createDataFrame([], ddl).schema


def stage_output(t: Tables, stage: str, days, cap: int = C.DEFAULT_CAP, zone_date: str = C.DEFAULT_ZONE_DATE,
                 source: str = C.DEFAULT_SOURCE) -> DataFrame:
    """Rows one click-pipeline stage yields for the days, computed from the raw tables."""
    if stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; expected one of {', '.join(STAGES)}")
    clicks = C.session_clicks_from_log(t.pixel_hits, days)
    if stage == "session_clicks":
        return clicks
    capped = C.capped_clicks(clicks, cap)
    if stage == "capped_clicks":
        return capped
    imps = t.ad_impressions.where(F.col("date_key").isin(days))
    return billing_outputs(capped, imps, t.served_flights, t.ad_zones, zone_date, source)[stage]


def click_backfill(spark: SparkSession, tables_dir: str, stage: str = "revenue_daily", dates=None,
                   execute: bool = False, out_path: str | None = None, cap: int = C.DEFAULT_CAP,
                   zone_date: str = C.DEFAULT_ZONE_DATE, source: str = C.DEFAULT_SOURCE) -> DataFrame:
    """Recompute one stage for past days; rows per requested day (0 included).  Writes only with execute."""
    if stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; expected one of {', '.join(STAGES)}")
    t = Tables(spark, tables_dir)
    days = _days(t, dates)
    out = stage_output(t, stage, days, cap, zone_date, source)
    if execute:
        if not out_path:
            raise ValueError("execute needs an out_path")
        overwrite_days(out, out_path, days)
        out = read_days(spark, out_path, out.schema, days)
    counts = out.groupBy("date_key").agg(F.count(F.lit(1)).alias("rows"))
    requested = spark.createDataFrame([(d,) for d in days], "date_key string")
    return (requested.join(counts, "date_key", "left")
                     .select("date_key", F.coalesce(F.col("rows"), F.lit(0).cast("long")).alias("rows")))


def click_drop_reasons(spark: SparkSession, tables_dir: str, dates=None,
                       bot_agents=C.DEFAULT_BOT_AGENTS) -> DataFrame:
    """Hits of the pixel log dropped per day and reason, as the ingest job reports them."""
    t = Tables(spark, tables_dir)
    return drop_report(t.pixel_hits, dates, bot_agents)
