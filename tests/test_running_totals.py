"""Running totals go by the time as written, also where the session's clock jumps."""

import datetime as dt

from adtally.functions.cumulative import running_totals


def test_totals_do_not_depend_on_the_sessions_zone(spark):
    times = [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 3, 10), dt.datetime(2024, 3, 10, 3, 10, 0, 1)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(1, t, 10 ** i) for i, t in enumerate(times)], "k int, t timestamp_ntz, v long")
        got = {r.v: r.v_le for r in running_totals(df, ["k"], "t", ["v"]).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {1: 1, 10: 11, 100: 111}
