"""Streaming jobs: several files, retries split across batches, and a restart."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import click_url, data_root, hit, table
from test_clicks import parses, payload
import oracle
from adtally.operators import clicks as C
from adtally.plans import click_reports
from adtally.sources.tables import SCHEMAS, Tables
from adtally.streaming import jobs as S


DAYS = ["2024-02-01", "2024-02-02", "2024-02-03"]


def split_copy(spark, src, dst, name, parts):
    """Write a table as ``parts`` files (by a hash of all columns) into a table folder."""
    df = Tables(spark, src).__getattr__(name)
    df = df.withColumn("_p", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    folder = os.path.join(dst, f"{name}.parquet")
    for p in range(parts):
        df.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_click_stream_matches_batch_across_batches_and_restart(spark, scratch):
    src = os.path.join(data_root(), "sf0.001")
    staged = os.path.join(scratch, "staged")
    split_copy(spark, src, staged, "pixel_hits", 4)
    live = os.path.join(scratch, "live")
    os.makedirs(os.path.join(live, "pixel_hits.parquet"))
    files = sorted(f for f in os.listdir(os.path.join(staged, "pixel_hits.parquet")) if f.endswith(".parquet"))
    out = os.path.join(scratch, "out")
    for i, f in enumerate(files):
        os.link(os.path.join(staged, "pixel_hits.parquet", f), os.path.join(live, "pixel_hits.parquet", f))
        if i in (1, len(files) - 1):
            got = S.click_stream_ingest(spark, live, out_dir=out, max_files_per_trigger=1)
    want = C.session_clicks_from_log(Tables(spark, src).pixel_hits)
    assert oracle.normalise(oracle.spark_rows(got)) == oracle.normalise(oracle.spark_rows(want))


def test_delta_stream_counts_each_row_once_after_restart(spark, scratch):
    src = os.path.join(data_root(), "sf0.001")
    staged = split_copy(spark, src, os.path.join(scratch, "staged"), "revenue_deltas", 3)
    live = os.path.join(scratch, "live", "revenue_deltas.parquet")
    os.makedirs(live)
    out = os.path.join(scratch, "out")
    for f in sorted(x for x in os.listdir(staged) if x.endswith(".parquet")):
        os.link(os.path.join(staged, f), os.path.join(live, f))
        got = S.delta_stream_flight_revenue(spark, os.path.dirname(live), out_dir=out)
    d = Tables(spark, src).revenue_deltas
    want = d.groupBy("flight_id").agg((F.sum("revenue") * 100).cast("decimal(38,6)").alias("revenue_cents"),
                                      F.count(F.lit(1)).alias("deltas"))
    assert oracle.normalise(oracle.spark_rows(got)) == oracle.normalise(oracle.spark_rows(want))
    assert set(SCHEMAS) >= {"revenue_deltas"}


def staged_tables(spark, scratch, streamed):
    """A folder of small tables in which those that are streamed hold three days, dealt over three files."""
    src = Tables(spark, os.path.join(data_root(), "sf0.001"))
    staged = os.path.join(scratch, "staged")
    for name in streamed:
        df = getattr(src, name)
        if "date_key" in df.columns:
            df = df.where(F.col("date_key").isin(DAYS))
        df.repartition(3).write.parquet(os.path.join(staged, f"{name}.parquet"))
    for name in ("served_flights", "ad_zones"):
        getattr(src, name).write.parquet(os.path.join(staged, f"{name}.parquet"))
    return staged


def stop_once(monkeypatch, name, at_call):
    """Make a writer of the streams do its work and then fail, as a job that is stopped before it reports success."""
    write, calls = getattr(S, name), []

    def stopped(df, *args):
        calls.append(name)
        if len(calls) == at_call:
            write(df.limit(0) if name == "overwrite_days" else df, *args)
            raise RuntimeError("stopped by the test")
        write(df, *args)
    monkeypatch.setattr(S, name, stopped)


def same_rows(got, want):
    assert sorted(got.columns) == sorted(want.columns) and want.count() > 0
    assert oracle.normalise(oracle.spark_rows(got.select(*want.columns))) == oracle.normalise(oracle.spark_rows(want))


@pytest.mark.parametrize("writer", ["overwrite_days", "store_batch"])
def test_click_stream_stopped_while_writing_loses_nothing(spark, scratch, monkeypatch, writer):
    staged = staged_tables(spark, scratch, ["pixel_hits"])
    out = os.path.join(scratch, "out")
    stop_once(monkeypatch, writer, 2)
    with pytest.raises(Exception, match="stopped by the test"):
        S.click_stream_ingest(spark, staged, out_dir=out, max_files_per_trigger=1)
    got = S.click_stream_ingest(spark, staged, out_dir=out, max_files_per_trigger=1)
    same_rows(got, C.session_clicks_from_log(Tables(spark, staged).pixel_hits))


def test_revenue_stream_stopped_while_writing_equals_the_daily_report(spark, scratch, monkeypatch):
    staged = staged_tables(spark, scratch, ["pixel_hits", "ad_impressions"])
    out = os.path.join(scratch, "out")
    stop_once(monkeypatch, "overwrite_days", 2)
    with pytest.raises(Exception, match="stopped by the test"):
        S.revenue_stream_daily(spark, staged, out_dir=out, max_files_per_trigger=1)
    same_rows(S.revenue_stream_daily(spark, staged, out_dir=out, max_files_per_trigger=1),
              click_reports.revenue_daily(spark, staged))


def test_revenue_stream_parses_stored_clicks_once(spark, scratch, monkeypatch):
    """The branches of the capping rule share one parsing of the stored hits."""
    rows = {"pixel_hits": [hit(click_url(payload()))]}  # a click made up for the test
    for name in ("pixel_hits", "ad_impressions", "served_flights", "ad_zones"):
        table(spark, name, rows.get(name, [])).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    plans, write = [], S.overwrite_days

    def noted(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().initialPlan())
        write(df, *args)
    monkeypatch.setattr(S, "overwrite_days", noted)
    S.revenue_stream_daily(spark, scratch, out_dir=os.path.join(scratch, "out"))
    found = parses(plans[0])
    assert len(plans) == 1 and len(found) > 1 and len(set(found)) == 1


def test_delta_stream_stopped_after_writing_counts_no_row_twice(spark, scratch, monkeypatch):
    staged = staged_tables(spark, scratch, ["revenue_deltas"])
    out = os.path.join(scratch, "out")
    stop_once(monkeypatch, "store_batch", 2)
    with pytest.raises(Exception, match="stopped by the test"):
        S.delta_stream_flight_revenue(spark, staged, out_dir=out, max_files_per_trigger=1)
    got = S.delta_stream_flight_revenue(spark, staged, out_dir=out, max_files_per_trigger=1)
    d = Tables(spark, staged).revenue_deltas
    same_rows(got, d.groupBy("flight_id").agg((F.sum("revenue") * 100).cast("decimal(38,6)").alias("revenue_cents"),
                                              F.count(F.lit(1)).alias("deltas")))
