"""Charging clicks live: each click once, and a session only a few times for the same ad.

Deliveries repeat and come late.  A delivery more than ``ALLOWED_LATENESS`` after
its click is set aside and charges nothing.  Repeats are dropped by keyed state
that a watermark keeps small: it forgets a click once no timely repeat can come.

Charges are kept as a log.  Every batch adds, for the ads and sessions it
touches, how many new clicks there were and the earliest few of them; readers
add the counts up and pick the earliest clicks overall.  So the order in which
clicks arrive doesn't matter, no earlier charge is read or rewritten, and a batch
that was stopped replaces only its own rows when it runs again.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..sources.sinks import read_batches, store_batch

ALLOWED_LATENESS = dt.timedelta(hours=2)
KEYS = ["day", "session_id", "flight_id", "creative_id", "zone_id"]
DELIVERY_SCHEMA = ("click_id bigint, clicked_at timestamp, delivered_at timestamp, session_id string, flight_id string, "
                   "creative_id string, zone_id int, click_spend double")
# ``clicks`` counts new clicks; rows with a click_id are clicks that can be charged.
LOG_SCHEMA = ("day date, session_id string, flight_id string, creative_id string, zone_id int, clicks bigint, "
              "clicked_at timestamp, click_id bigint, spend decimal(30,12)")


def _seconds(span: dt.timedelta) -> str:
    return f"{int(span.total_seconds())} seconds"


def _earliest(clicks: DataFrame, cap: int) -> DataFrame:
    """The first ``cap`` clicks of each session on an ad; Spark trims each task's rows to them before the shuffle."""
    order = Window.partitionBy(*KEYS).orderBy("clicked_at", "click_id")
    return clicks.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= cap).drop("_rank")


def _limited() -> Column:
    """Only clicks with a session and a zone are capped."""
    return F.col("session_id").isNotNull() & F.col("zone_id").isNotNull()


def charge_log(clicks: DataFrame, cap: int) -> DataFrame:
    """What a batch of new, distinct clicks adds to the log."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("clicked_at") / 86400).cast("int"))  # in UTC, whatever the session's zone
    c = clicks.select(day.alias("day"), *KEYS[1:], "clicked_at", "click_id",
                      F.coalesce(F.col("click_spend").cast("decimal(30,12)"), F.lit(0)).cast("decimal(30,12)").alias("spend"))
    # Without a cap the clicks' sum is enough; it stands in the row of the count.
    counts = c.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("clicks"),
                                  F.sum(F.when(~_limited(), F.col("spend"))).cast("decimal(30,12)").alias("spend"))
    return counts.unionByName(_earliest(c.where(_limited()), cap).withColumn("clicks", F.lit(0).cast("long")), allowMissingColumns=True)


def charges(log: DataFrame, cap: int) -> DataFrame:
    """Clicks, charged clicks and charge of each day, session, ad and zone, from the whole log."""
    kept = _earliest(log.where(F.col("click_id").isNotNull()), cap)
    totals = log.where(F.col("click_id").isNull()).unionByName(kept).groupBy(*KEYS).agg(
        F.sum("clicks").alias("clicks"), F.coalesce(F.sum("spend"), F.lit(0)).cast("double").alias("charge"))
    charged = F.when(_limited(), F.least(F.col("clicks"), F.lit(cap).cast("long"))).otherwise(F.col("clicks"))
    return totals.select(*KEYS, "clicks", charged.alias("charged"), "charge")


def stored_charges(spark: SparkSession, out_dir: str, cap: int = 5) -> DataFrame:
    """The charges after all batches stored so far."""
    schema = spark.createDataFrame([], LOG_SCHEMA).schema
    return charges(read_batches(spark, os.path.join(out_dir, "charge_log"), schema).drop("batch_id"), cap)


def charge_clicks(deliveries: DataFrame, out_dir: str, cap: int = 5, disorder: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """Charge a stream of click deliveries (``DELIVERY_SCHEMA``) until it is drained; return all charges.

    The feed comes in the order of delivery, give or take ``disorder``.  The
    deliveries that came too late are stored under ``late_clicks``.  Run again
    with the same ``out_dir`` to go on where the last run ended or was stopped.
    """
    spark = deliveries.sparkSession
    timely = F.col("delivered_at") <= F.col("clicked_at") + F.lit(ALLOWED_LATENESS)
    once = (deliveries.where(timely).withWatermark("clicked_at", _seconds(ALLOWED_LATENESS + disorder))
            .dropDuplicatesWithinWatermark(["click_id"]).withColumn("late", F.lit(False)))
    late = deliveries.where(~timely).withColumn("late", F.lit(True))

    def add(batch: DataFrame, batch_id: int) -> None:
        ensure_checkpoint_dir(spark)
        batch = batch.checkpoint(eager=True)  # also moves the state on, once
        store_batch(batch.where("late").drop("late"), os.path.join(out_dir, "late_clicks"), batch_id)
        store_batch(charge_log(batch.where("NOT late"), cap), os.path.join(out_dir, "charge_log"), batch_id)

    query = (once.unionByName(late).writeStream.foreachBatch(add).outputMode("append")
             .option("checkpointLocation", os.path.join(out_dir, "_progress")).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return stored_charges(spark, out_dir, cap)
