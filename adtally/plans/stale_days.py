"""Keeping the session click table current by redoing only the days whose logged hits changed.

Each run leaves a fingerprint of every day's hits.  The next run compares: a day
with the same hits, each as often, keeps its clicks, whatever the order of the
rows; edited, added and removed hits all count as changes.  Fingerprints are
recorded last, so a run that was stopped is made good by the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clicks as C
from ..sources.sinks import latest_version, overwrite_days, read_days, write_version

PRINT_SCHEMA = "date_key string, hits bigint, print_a decimal(38,0), print_b decimal(38,0)"


def day_prints(hits: DataFrame) -> DataFrame:
    """Number of hits and two order-free sums of their hashes for each day of the log."""
    values = [F.col(c) for c in ("hit_time", "http.url", "http.status_code", "http.useragent", "http.forwarded_for")]
    # Hashes pass over NULLs, so where they stand is hashed as well.
    missing = F.concat(*[F.when(v.isNull(), F.lit("0")).otherwise(F.lit("1")) for v in [F.col("http"), *values]])
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), missing, *values).cast("decimal(20,0)")).cast("decimal(38,0)")
    return hits.groupBy("date_key").agg(F.count(F.lit(1)).alias("hits"), total(1).alias("print_a"), total(2).alias("print_b"))


def refresh_stale_days(hits: DataFrame, out_dir: str, bot_agents=C.DEFAULT_BOT_AGENTS) -> DataFrame:
    """Bring the session clicks under ``out_dir`` up to date with the log; return what became of each day.

    status is ``new``, ``changed`` or ``unchanged``; hits and clicks are the
    day's rows in the log and in the table.  Days that vanished from the log are emptied.
    """
    spark: SparkSession = hits.sparkSession
    clicks_path, prints_path = os.path.join(out_dir, "session_clicks"), os.path.join(out_dir, "day_prints")
    before = latest_version(spark, prints_path, PRINT_SCHEMA)
    now = write_version(day_prints(hits), f"{prints_path}-seen")
    old = before.select("date_key", *[F.col(c).alias(f"_{c}") for c in ("hits", "print_a", "print_b")])
    same = (F.col("hits") == F.col("_hits")) & (F.col("print_a") == F.col("_print_a")) & (F.col("print_b") == F.col("_print_b"))
    days = now.join(old, "date_key", "full").select(
        "date_key", "hits", F.when(F.col("_hits").isNull(), "new").when(F.col("hits").isNull(), "gone")
        .when(same, "unchanged").otherwise("changed").alias("status"))
    judged = spark.createDataFrame(days.collect(), days.schema)  # one row a day
    stale = [r.date_key for r in judged.where("status <> 'unchanged'").collect()]
    if stale:
        overwrite_days(C.session_clicks_from_log(hits, stale, bot_agents), clicks_path, stale)
    write_version(now, prints_path)
    counts = read_days(spark, clicks_path, C.SESSION_CLICK_SCHEMA).groupBy("date_key").agg(F.count(F.lit(1)).alias("clicks"))
    return (judged.where("status <> 'gone'").join(counts, "date_key", "left")
            .select("date_key", "status", "hits", F.coalesce("clicks", F.lit(0).cast("long")).alias("clicks")))
