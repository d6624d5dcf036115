"""Click-pipeline reports over a folder of tables, one function per stage.

Each stage composes the earlier ones lazily, so asking for a late stage runs
the whole chain as one plan.  ``dates`` selects days (all days when None).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import clicks as C
from ..sources.tables import Tables


def _hits(t: Tables, dates, bot_agents) -> DataFrame:
    return C.pixel_filter(t.pixel_hits, dates, bot_agents)


def sessions(t: Tables, dates=None, bot_agents=C.DEFAULT_BOT_AGENTS) -> DataFrame:
    return C.session_clicks_from_log(t.pixel_hits, dates, bot_agents)


def delivery(t: Tables, dates=None, cap=C.DEFAULT_CAP, zone_date=C.DEFAULT_ZONE_DATE, zone_exact=False):
    clicks = sessions(t, dates)
    capped = C.capped_clicks_zone_exact(clicks, cap) if zone_exact else C.capped_clicks(clicks, cap)
    imps = t.ad_impressions if dates is None else t.ad_impressions.where(
        t.ad_impressions.date_key.isin(sorted(set(dates))))
    return C.attribute_delivery(imps, capped, t.served_flights, t.ad_zones, zone_date)


def pixel_filter(spark: SparkSession, tables_dir: str, dates=None, bot_agents=C.DEFAULT_BOT_AGENTS) -> DataFrame:
    return _hits(Tables(spark, tables_dir), dates, bot_agents)


def pixel_dedup(spark: SparkSession, tables_dir: str, dates=None, bot_agents=C.DEFAULT_BOT_AGENTS) -> DataFrame:
    return C.pixel_dedup(_hits(Tables(spark, tables_dir), dates, bot_agents))


def pixel_decode(spark: SparkSession, tables_dir: str, dates=None, bot_agents=C.DEFAULT_BOT_AGENTS) -> DataFrame:
    return C.pixel_decode(C.pixel_dedup(_hits(Tables(spark, tables_dir), dates, bot_agents)))


def session_clicks(spark: SparkSession, tables_dir: str, dates=None,
                   bot_agents=C.DEFAULT_BOT_AGENTS) -> DataFrame:
    return sessions(Tables(spark, tables_dir), dates, bot_agents)


def click_bursts(spark: SparkSession, tables_dir: str, dates=None, cap: int = C.DEFAULT_CAP) -> DataFrame:
    return C.click_bursts(sessions(Tables(spark, tables_dir), dates), cap)


def capped_clicks(spark: SparkSession, tables_dir: str, dates=None, cap: int = C.DEFAULT_CAP) -> DataFrame:
    return C.capped_clicks(sessions(Tables(spark, tables_dir), dates), cap)


def capped_clicks_zone_exact(spark: SparkSession, tables_dir: str, dates=None,
                             cap: int = C.DEFAULT_CAP) -> DataFrame:
    return C.capped_clicks_zone_exact(sessions(Tables(spark, tables_dir), dates), cap)


def attribute_delivery(spark: SparkSession, tables_dir: str, dates=None, cap: int = C.DEFAULT_CAP,
                       zone_date: str = C.DEFAULT_ZONE_DATE) -> DataFrame:
    return delivery(Tables(spark, tables_dir), dates, cap, zone_date)


def revenue_daily(spark: SparkSession, tables_dir: str, dates=None, cap: int = C.DEFAULT_CAP,
                  zone_date: str = C.DEFAULT_ZONE_DATE, source: str = C.DEFAULT_SOURCE) -> DataFrame:
    d = delivery(Tables(spark, tables_dir), dates, cap, zone_date)
    return C.revenue_daily(C.daily_delivery(d), source)


def revenue_kpis_daily(spark: SparkSession, tables_dir: str, dates=None, cap: int = C.DEFAULT_CAP,
                       zone_date: str = C.DEFAULT_ZONE_DATE, source: str = C.DEFAULT_SOURCE) -> DataFrame:
    d = delivery(Tables(spark, tables_dir), dates, cap, zone_date)
    return C.revenue_kpis_daily(C.daily_delivery(d), source)


def custom_daily_report(spark: SparkSession, tables_dir: str, dates=None, cap: int = C.DEFAULT_CAP,
                        zone_date: str = C.DEFAULT_ZONE_DATE, source: str = C.DEFAULT_SOURCE) -> DataFrame:
    d = delivery(Tables(spark, tables_dir), dates, cap, zone_date)
    return C.custom_daily_report(C.revenue_kpis_daily(C.daily_delivery(d), source))


def daily_sessions_approx(spark: SparkSession, tables_dir: str, dates=None) -> DataFrame:
    return C.daily_sessions_approx(sessions(Tables(spark, tables_dir), dates))


def click_refund_report(spark: SparkSession, tables_dir: str, cap: int = C.DEFAULT_CAP) -> DataFrame:
    """What click bursts overcharged per day and flight."""
    t = Tables(spark, tables_dir)
    return C.click_refunds(t.click_log, t.served_flights, cap)


def revenue_gap_daily(spark: SparkSession, tables_dir: str, cap: int = C.DEFAULT_CAP) -> DataFrame:
    """Which flights and days earned money that the logs don't explain."""
    t = Tables(spark, tables_dir)
    return C.revenue_gap_daily(t.ad_impressions, C.capped_clicks_zone_exact(sessions(t), cap), t.served_flights, t.flights, t.revenue_deltas)
