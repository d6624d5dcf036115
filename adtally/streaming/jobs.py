"""Structured Streaming versions of click ingestion, daily revenue and flight revenue.

Sources are file streams (new Parquet files of the log tables arrive over
time).  Each micro-batch is first added to stores that nothing ever clears:
its rows stand under the number of the batch, and a repeated batch replaces
only itself.  What readers use is derived from those stores:

* session clicks and daily revenue are recomputed for the days that the batch
  touches; proxy retries that arrive in different batches still collapse to one
  row with the greatest address;
* flight revenue is the sum of small per-batch totals, added up on reading.

Progress lives in the checkpoint location.  A batch that was stopped at any
point runs again under its number, stores the same rows and derives the same
days anew, so a restarted query neither loses nor double-counts a hit.

Each batch recomputes whole days, so fewer and larger batches cost less:
``max_files_per_trigger`` bounds how many new files one batch takes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import clicks as C
from ..session import work_dir
from ..sources.sinks import overwrite_days, read_batches, read_days, store_batch, stored_days
from ..sources.tables import SCHEMAS, Tables

DEDUP_SCHEMA = T.StructType([T.StructField("hit_time", T.TimestampNTZType()), T.StructField("url", T.StringType()),
                             T.StructField("ip_address", T.StringType()), T.StructField("date_key", T.StringType())])
IMPRESSION_STORE = "flight_id string, campaign_id string, creative_id string, zone_id int, region_id int, " \
                   "impression_spend double, date_key string"
FILES_PER_TRIGGER = 1000


def add_hits(spark: SparkSession, hits: DataFrame, store: str, batch_id: int) -> list[str]:
    """Add a batch of filtered click hits to the hit store; return the touched days."""
    store_batch(C.pixel_dedup(hits.select("hit_time", "url", "forwarded_for", "date_key")), store, batch_id)
    return stored_days(spark, store, DEDUP_SCHEMA, batch_id)


def _stored_session_clicks(spark: SparkSession, hit_store: str, days) -> DataFrame:
    """Session clicks of the given days; retries stored by different batches collapse here."""
    hits = read_batches(spark, hit_store, DEDUP_SCHEMA).where(F.col("date_key").isin(days)).drop("batch_id")
    return C.session_clicks(C.pixel_decode(C.pixel_dedup(hits.withColumnRenamed("ip_address", "forwarded_for"))))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def click_stream_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        bot_agents=C.DEFAULT_BOT_AGENTS, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Stream the pixel log into the session click table; return the table once the stream is drained."""
    out_dir = out_dir or work_dir(spark, "click-stream")
    hit_store, clicks_path = os.path.join(out_dir, "hits"), os.path.join(out_dir, "session_clicks")
    stream = C.pixel_filter(Tables(spark, tables_dir).stream("pixel_hits", max_files_per_trigger), None, bot_agents)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        days = add_hits(spark, batch, hit_store, batch_id)
        if days:
            overwrite_days(_stored_session_clicks(spark, hit_store, days), clicks_path, days)

    _run(stream.writeStream.foreachBatch(upsert)
               .option("checkpointLocation", os.path.join(out_dir, "_progress"))
               .trigger(availableNow=True).start())
    return read_days(spark, clicks_path, C.SESSION_CLICK_SCHEMA)


def revenue_stream_daily(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         cap: int = C.DEFAULT_CAP, zone_date: str = C.DEFAULT_ZONE_DATE,
                         source: str = C.DEFAULT_SOURCE, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Stream clicks and impressions into the daily revenue table, replacing each touched day."""
    out_dir = out_dir or work_dir(spark, "revenue-stream")
    hit_store = os.path.join(out_dir, "hits")
    imp_store = os.path.join(out_dir, "impressions")
    daily_path = os.path.join(out_dir, "revenue_daily")
    t = Tables(spark, tables_dir)
    hits = C.pixel_filter(t.stream("pixel_hits", max_files_per_trigger)).select(
        F.lit("hit").alias("kind"), "hit_time", "url", "forwarded_for", "date_key")
    imps = t.stream("ad_impressions", max_files_per_trigger).select(F.lit("impression").alias("kind"), "*")
    events = hits.unionByName(imps, allowMissingColumns=True)
    imp_schema = spark.createDataFrame([], IMPRESSION_STORE).schema
    served, zones = t.served_flights, t.ad_zones

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Hits are stored as they come, without the address that no revenue depends on:
        # retries collapse when their day is derived.
        store_batch(batch.where(F.col("kind") == "hit").select("hit_time", "url", "date_key"), hit_store, batch_id)
        hit_days = stored_days(spark, hit_store, DEDUP_SCHEMA, batch_id)
        store_batch(batch.where(F.col("kind") == "impression").select(*imp_schema.fieldNames()), imp_store, batch_id)
        days = sorted(set(hit_days) | set(stored_days(spark, imp_store, imp_schema, batch_id)))
        if not days:
            return
        clicks = _stored_session_clicks(spark, hit_store, days)
        stored_imps = read_batches(spark, imp_store, imp_schema).where(F.col("date_key").isin(days))
        daily = C.daily_delivery(C.attribute_delivery(stored_imps.drop("batch_id"), C.capped_clicks(clicks, cap),
                                                      served, zones, zone_date))
        overwrite_days(C.revenue_daily(daily, source), daily_path, days)

    _run(events.writeStream.foreachBatch(upsert)
               .option("checkpointLocation", os.path.join(out_dir, "_progress"))
               .trigger(availableNow=True).start())
    schema = C.revenue_daily(C.daily_delivery(C.attribute_delivery(
        spark.createDataFrame([], imp_schema),
        spark.createDataFrame([], C.SESSION_CLICK_SCHEMA).select(*C.CAPPED_COLUMNS), served, zones)), source).schema
    return read_days(spark, daily_path, schema)


FLIGHT_REVENUE_SCHEMA = "flight_id bigint, revenue_cents decimal(38,6), deltas bigint"


def streamed_flight_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accrued revenue per flight over all batches that the delta stream has stored."""
    schema = spark.createDataFrame([], FLIGHT_REVENUE_SCHEMA).schema
    parts = read_batches(spark, os.path.join(out_dir, "flight_revenue"), schema)
    return parts.groupBy("flight_id").agg(F.sum("revenue_cents").cast("decimal(38,6)").alias("revenue_cents"),
                                          F.sum("deltas").alias("deltas"))


def delta_stream_flight_revenue(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Stream revenue deltas into per-flight totals of each batch; return the accrued revenue per flight."""
    out_dir = out_dir or work_dir(spark, "delta-stream")
    deltas = Tables(spark, tables_dir).stream("revenue_deltas", max_files_per_trigger)

    def add(batch: DataFrame, batch_id: int) -> None:
        dollars = F.sum("revenue").cast("decimal(28,6)")
        totals = batch.groupBy("flight_id").agg(
            (dollars * F.lit(100).cast("decimal(3,0)")).cast("decimal(38,6)").alias("revenue_cents"),
            F.count(F.lit(1)).alias("deltas"))
        store_batch(totals, os.path.join(out_dir, "flight_revenue"), batch_id)

    _run(deltas.writeStream.foreachBatch(add)
               .option("checkpointLocation", os.path.join(out_dir, "_progress"))
               .trigger(availableNow=True).start())
    return streamed_flight_revenue(spark, out_dir)


__all__ = ["click_stream_ingest", "revenue_stream_daily", "delta_stream_flight_revenue", "SCHEMAS"]
