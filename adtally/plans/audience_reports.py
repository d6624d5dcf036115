"""Audience category reports over a folder of tables.

The per-advertiser reports default to the advertiser with the most
exposures (smallest id on ties), found by one small aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audience as A
from ..operators.clicks import session_clicks_from_log
from ..sources.tables import Tables


def counts(t: Tables) -> DataFrame:
    return A.category_impressions(t.audience_exposures)


def ranked(t: Tables) -> DataFrame:
    return A.category_rank(counts(t), t.category_tree)


def busiest_advertiser(t: Tables) -> int:
    """The advertiser with the most exposures; the smallest id wins a tie."""
    row = (t.audience_exposures.groupBy("advertiser_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("advertiser_id")).first())
    return row[0] if row else None


def affinity_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.affinity_explode(Tables(spark, tables_dir).audience_exposures)


def category_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts(Tables(spark, tables_dir))


def focus_category_impressions(spark: SparkSession, tables_dir: str, focus_ids=A.DEFAULT_FOCUS_IDS) -> DataFrame:
    return A.focus_category_impressions(counts(Tables(spark, tables_dir)), focus_ids)


def focus_category_share(spark: SparkSession, tables_dir: str, focus_ids=A.DEFAULT_FOCUS_IDS) -> DataFrame:
    return A.focus_category_share(counts(Tables(spark, tables_dir)), focus_ids)


def category_family_share(spark: SparkSession, tables_dir: str, focus_ids=A.DEFAULT_FOCUS_IDS) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.category_family_share(counts(t), t.category_tree, focus_ids)


def subcategory_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.subcategory_impressions(counts(t), t.category_tree)


def category_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranked(Tables(spark, tables_dir))


def top_categories_bucketed(spark: SparkSession, tables_dir: str, focus_ids=A.DEFAULT_FOCUS_IDS,
                            focus_names=None, k: int = A.DEFAULT_TOP_K) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.top_categories_bucketed(ranked(t), t.category_tree, focus_ids, focus_names, k)


def root_bucket_totals(spark: SparkSession, tables_dir: str, advertiser_id=None, focus_ids=A.DEFAULT_FOCUS_IDS,
                       focus_names=None, k: int = A.DEFAULT_TOP_K) -> DataFrame:
    t = Tables(spark, tables_dir)
    adv = advertiser_id if advertiser_id is not None else busiest_advertiser(t)
    return A.root_bucket_totals(A.top_categories_bucketed(ranked(t), t.category_tree, focus_ids, focus_names, k), adv)


def child_bucket_totals(spark: SparkSession, tables_dir: str, advertiser_id=None, focus_ids=A.DEFAULT_FOCUS_IDS,
                        focus_names=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    adv = advertiser_id if advertiser_id is not None else busiest_advertiser(t)
    return A.child_bucket_totals(ranked(t), t.category_tree, adv, focus_ids, focus_names)


def top_subcategories(spark: SparkSession, tables_dir: str, advertiser_id=None, focus_ids=A.DEFAULT_FOCUS_IDS,
                      focus_names=None, k: int = A.DEFAULT_TOP_K) -> DataFrame:
    t = Tables(spark, tables_dir)
    adv = advertiser_id if advertiser_id is not None else busiest_advertiser(t)
    return A.top_subcategories(A.top_categories_bucketed(ranked(t), t.category_tree, focus_ids, focus_names, k), adv)


def category_insights(spark: SparkSession, tables_dir: str, focus_ids=A.DEFAULT_FOCUS_IDS,
                      focus_names=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.category_insights(ranked(t), t.category_tree, focus_ids, focus_names)


def audience_reach_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.audience_reach_approx(Tables(spark, tables_dir).audience_exposures)


def category_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which categories' users click, per advertiser."""
    t = Tables(spark, tables_dir)
    return A.category_response(t.audience_exposures, t.category_tree, session_clicks_from_log(t.pixel_hits),
                               t.served_flights)


def audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which advertisers reach the same people."""
    return A.audience_overlap(Tables(spark, tables_dir).audience_exposures)
