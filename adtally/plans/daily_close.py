"""Closing the books: daily balances of every account by business date, carried on from run to run.

A run reads only the journal lines created since the last one.  It keeps their
daily totals under its number and recomputes the closes from the first month that
they touch, starting from the balances carried into that month.  So a late line
corrects all later closes, and untouched months are neither read nor written.

Closes derive from the kept totals alone, and a run's cut-off is recorded last.  A
run that was stopped is therefore repeated under its number and counts no line twice.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import CENTS_ACC, CENTS_SUM, cents_sum, signed_amount
from ..session import work_dir
from ..sources.sinks import latest_version, overwrite_days, read_batches, read_days, store_batch, write_version
from ..sources.tables import Tables

# ``known`` is what first counted on that day: lines are known on their business date or, if later, when created.
TOTALS = f"account_id bigint, day date, lines bigint, credits {CENTS_ACC}, debits {CENTS_ACC}, known {CENTS_ACC}, date_key string"
CLOSES = (f"account_id bigint, entry_date date, opening {CENTS_SUM}, credits {CENTS_SUM}, debits {CENTS_SUM}, closing {CENTS_SUM}, "
          f"first_closing {CENTS_SUM}, restated {CENTS_SUM}, month string")
CARRIES = f"account_id bigint, closing {CENTS_ACC}, known {CENTS_ACC}, month string"


def daily_totals(lines: DataFrame) -> DataFrame:
    """Totals of the lines per account and day, with the month as ``date_key``."""
    sided = lines.where(F.col("side").isin("credit", "debit")).select(
        "account_id", "entry_date", F.greatest("entry_date", F.to_date("created_at")).alias("known_on"), "side", "amount")
    zero = F.lit(0).cast("decimal(20,10)")
    credit = F.when(F.col("side") == "credit", F.col("amount")).otherwise(zero)
    debit = F.when(F.col("side") == "debit", F.col("amount")).otherwise(zero)
    entry = F.struct(F.col("entry_date").alias("day"), F.lit(1).alias("n"), credit.alias("c"), debit.alias("d"), zero.alias("k"))
    known = F.struct(F.col("known_on").alias("day"), F.lit(0).alias("n"), zero.alias("c"), zero.alias("d"),
                     signed_amount(F.col("side"), F.col("amount")).cast("decimal(20,10)").alias("k"))
    rows = sided.select("account_id", F.inline(F.array(entry, known)))
    return (rows.groupBy("account_id", "day").agg(F.sum("n").alias("lines"), cents_sum(F.col("c")).alias("credits"),
                                                  cents_sum(F.col("d")).alias("debits"), cents_sum(F.col("k")).alias("known"))
            .withColumn("date_key", F.date_format("day", "yyyy-MM")))


def _sums(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.groupBy("account_id", *keys).agg(F.sum("lines").alias("lines"), *[cents_sum(F.col(c)).alias(c) for c in ("credits", "debits", "known")])


def close_days(totals: DataFrame, carried: DataFrame) -> DataFrame:
    """Cumulative closes of each account and day; ``carried`` holds the balances before the first day.

    An account has one row a day, however many lines it has, so its days fit one task.
    """
    through = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    start = carried.select("account_id", F.col("closing").alias("_closing"), F.col("known").alias("_known"))
    run = _sums(totals, "day").join(start, "account_id", "left")
    upto = lambda value, before: (F.sum(value).over(through).cast(CENTS_ACC) + F.coalesce(before, F.lit(0).cast(CENTS_ACC))).cast(CENTS_ACC)
    return run.select("account_id", "day", "lines", "credits", "debits", upto(F.col("credits") - F.col("debits"), F.col("_closing")).alias("closing"),
                      upto(F.col("known"), F.col("_known")).alias("known_closing"))


def close_books(lines: DataFrame, out_dir: str, until: dt.datetime) -> None:
    """Bring the ``closes`` under ``out_dir`` up to the lines created before ``until``."""
    spark: SparkSession = lines.sparkSession
    at = lambda name: os.path.join(out_dir, name)
    last = latest_version(spark, at("cut_offs"), "run bigint, until timestamp_ntz").first()
    run, since = (last.run + 1, last.until) if last else (1, None)
    new = lines.where(F.col("created_at") < F.lit(until).cast("timestamp_ntz"))
    if since is not None:
        new = new.where(F.col("created_at") >= F.lit(since).cast("timestamp_ntz"))
    schema = spark.createDataFrame([], TOTALS).schema
    store_batch(daily_totals(new), at("totals"), run)
    totals = read_batches(spark, at("totals"), schema)
    months = sorted(r[0] for r in totals.where(F.col("batch_id") <= run).select("date_key").distinct().collect())
    touched = totals.where(F.col("batch_id") == run).agg(F.min("date_key")).first()[0]
    if touched is not None:
        stale = [m for m in months if m >= touched]
        carried = read_days(spark, at("carries"), spark.createDataFrame([], CARRIES).schema, [touched], "month")
        if carried.isEmpty():  # nothing was carried into this month yet
            carried = _sums(totals.where(F.col("date_key") < touched)).select("account_id", (F.col("credits") - F.col("debits")).cast(CENTS_ACC).alias("closing"), "known")
        closed = write_version(close_days(totals.where(F.col("date_key") >= touched), carried), at("working"))
        wide = lambda c: c.cast(CENTS_SUM)
        closes = closed.where("lines > 0").select(
            "account_id", F.col("day").alias("entry_date"), wide(F.col("closing") - F.col("credits") + F.col("debits")).alias("opening"),
            wide(F.col("credits")).alias("credits"), wide(F.col("debits")).alias("debits"), wide(F.col("closing")).alias("closing"),
            wide(F.col("known_closing")).alias("first_closing"), wide(F.col("closing") - F.col("known_closing")).alias("restated"),
            F.date_format("day", "yyyy-MM").alias("month"))
        overwrite_days(closes, at("closes"), stale, "month")
        _carry_on(closed, carried, at("carries"), [m for m in months if m > touched])
    write_version(spark.createDataFrame([(run, until)], "run bigint, until timestamp_ntz"), at("cut_offs"))


def _carry_on(closed: DataFrame, carried: DataFrame, path: str, months: list[str]) -> None:
    """Write the balances with which each of the months starts, for all accounts seen before it."""
    if not months:
        return
    balances = closed.select("account_id", "day", "closing", F.col("known_closing").alias("known")).unionByName(
        carried.select("account_id", F.lit(None).cast("date").alias("day"), "closing", "known"))
    later = F.filter(F.array(*[F.lit(m) for m in months]), lambda m: F.col("day").isNull() | (m > F.date_format("day", "yyyy-MM")))
    latest = balances.select("*", F.explode(later).alias("month")).groupBy("account_id", "month").agg(F.max(F.struct("day", "closing", "known")).alias("b"))
    overwrite_days(latest.select("account_id", "b.closing", "b.known", "month"), path, months, "month")


def daily_close_run(spark: SparkSession, tables_dir: str, until: dt.datetime | None = None, out_dir: str | None = None) -> DataFrame:
    """Close the books on the journal lines created before ``until`` (by default all) and return all closes.

    ``first_closing`` is what was known when a day ended, ``restated`` what later lines changed.
    """
    lines = Tables(spark, tables_dir).journal_lines
    if until is None:
        newest = lines.agg(F.max("created_at")).first()[0]
        until = newest + dt.timedelta(microseconds=1) if newest else dt.datetime(1970, 1, 1)
    out_dir = out_dir or work_dir(spark, "daily-close")
    close_books(lines, out_dir, until)
    return read_days(spark, os.path.join(out_dir, "closes"), spark.createDataFrame([], CLOSES).schema, None, "month").drop("month")
