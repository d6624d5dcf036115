"""Cumulative as-of totals over a per-key timeline, safe for hot keys.

"Sum of everything on this key created at or before (or strictly before) t"
is a RANGE window over the key's timeline.  A plain ``partitionBy(key)``
window sorts a whole key in one task, and one flight can hold a tenth of all
rows.  So the timeline is cut into time buckets:

1. totals per (key, bucket) are aggregated (map-side partial aggregation),
2. a window over those small bucket totals gives what each bucket carries in,
3. a window partitioned by (key, bucket) gives the running sum inside a bucket,
4. the two are added after an equi-join on (key, bucket).

Ties on the timestamp always fall in the same bucket, so RANGE semantics hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _acc_type(t: T.DataType) -> T.DataType:
    """Sum type that stays narrow enough for exact arithmetic afterwards."""
    if isinstance(t, T.DecimalType):
        return T.DecimalType(min(38, max(t.precision + 10, 30 if t.scale >= 10 else 28)), t.scale)
    if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return T.LongType()
    return T.DoubleType()


def _add_nullable(a: Column, b: Column) -> Column:
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def _micros(df: DataFrame, ts: str) -> Column:
    """Microseconds since 1970 of a time; one without a zone is taken as written, whatever the session's zone."""
    t = F.col(ts)
    if not isinstance(df.schema[ts].dataType, T.TimestampNTZType):
        return F.unix_micros(t.cast("timestamp"))
    seconds = F.unix_date(F.to_date(t)).cast("long") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")


def running_totals(df: DataFrame, keys: list[str], ts: str, values: list[str], *,
                   inclusive: bool = True, bucket: str = "hour",
                   suffix: str | None = None, strict_values: list[str] = ()) -> DataFrame:
    """Add ``<value><suffix>`` = sum of ``value`` over rows of the same key with
    ``ts`` <= this row's (``inclusive``) or < it (strict).  NULL values add
    nothing; the total is NULL when no row in the frame has a value.

    ``strict_values`` are summed strictly before the row (as ``<value>_lt``)
    in the same pass, so one timeline can carry both kinds of total without
    being read and shuffled twice.
    """
    suffix = suffix if suffix is not None else ("_le" if inclusive else "_lt")
    strict_values = [v for v in strict_values if v not in values]
    out_suffix = {v: suffix for v in values}
    out_suffix.update({v: "_lt" for v in strict_values})
    frame_end = {v: (0 if inclusive else -1) for v in values}
    frame_end.update({v: -1 for v in strict_values})
    values = list(values) + strict_values
    tl = df.withColumn("_micros", _micros(df, ts))
    tl = tl.withColumn("_bucket", F.date_trunc(bucket, F.timestamp_micros("_micros")))
    w_in = {end: (Window.partitionBy(*keys, "_bucket").orderBy("_micros")
                  .rangeBetween(Window.unboundedPreceding, end)) for end in (0, -1)}
    acc = {v: _acc_type(df.schema[v].dataType) for v in values}
    for v in values:
        tl = tl.withColumn(f"_in_{v}", F.sum(v).over(w_in[frame_end[v]]).cast(acc[v]))

    bucket_tot = tl.groupBy(*keys, "_bucket").agg(*[F.sum(v).cast(acc[v]).alias(f"_bt_{v}") for v in values])
    w_carry = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = bucket_tot.select(*keys, "_bucket",
                              *[F.sum(f"_bt_{v}").over(w_carry).cast(acc[v]).alias(f"_cr_{v}") for v in values])
    out = tl.join(carry, on=[*keys, "_bucket"], how="inner")
    for v in values:
        out = out.withColumn(f"{v}{out_suffix[v]}",
                             _add_nullable(F.col(f"_cr_{v}"), F.col(f"_in_{v}")).cast(acc[v]))
    drop = ["_bucket", "_micros"] + [f"_in_{v}" for v in values] + [f"_cr_{v}" for v in values]
    return out.drop(*drop)
