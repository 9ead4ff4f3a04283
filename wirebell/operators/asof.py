"""As-of join: for each left row, the latest right row at or before its time.

Spark has no as-of join, and an equi-join on the key followed by a filter
would pair every request with every fetch of the same URL.  This operator
avoids both the pairs and the hot-key task:

1. Left and right rows are unioned and bucketed by ``(key, hour)``.  Inside a
   bucket a running ``max`` over ``(time, side)`` gives each left row the best
   right row of the same hour.  A hot URL is spread over its hours; a finer
   ``bucket_micros`` splits it further.
2. For buckets without an earlier right row, the best right row of earlier
   buckets comes from a per-key running ``max`` over one summary row per
   ``(key, bucket)``; per key that table is bounded by the buckets in the span.
3. The two candidates are combined with ``coalesce``: an in-bucket match is
   always later than any earlier bucket's.

Right rows with a time equal to the left time count ("at or before").
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600 * 1_000_000


def _bucket(ts: Column, bucket_micros: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_micros))


def asof_latest(left: DataFrame, right: DataFrame, left_key: str, left_time: str,
                right_key: str, right_time: str, right_order: list[str],
                match_col: str = "match", bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Left rows plus ``match``: the greatest ``struct(*right_order)`` among right
    rows with the same key and ``right_time <= left_time`` (null if none).

    ``right_order`` should start with ``right_time`` so that the struct order is
    the time order, followed by tie-breakers.  The left input is read once.
    """
    l = (left.withColumn("_k", F.col(left_key)).withColumn("_t", F.col(left_time))
         .withColumn("_b", _bucket(F.col(left_time), bucket_micros)))
    r = right.select(F.col(right_key).alias("_k"), F.col(right_time).alias("_t"),
                     F.struct(*right_order).alias("_m"))
    r = r.withColumn("_b", _bucket(F.col("_t"), bucket_micros))
    m_type = r.schema["_m"].dataType

    both = (l.withColumn("_side", F.lit(1)).withColumn("_m", F.lit(None).cast(m_type))
            .unionByName(r.withColumn("_side", F.lit(0)), allowMissingColumns=True))
    in_bucket = Window.partitionBy("_k", "_b").orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, 0)
    scanned = both.withColumn("_in", F.max("_m").over(in_bucket))

    # one row per (key, day) seen on either side, with that day's best right row.
    # It is taken from the window's running max, so it reads the window's output
    # (same partitioning, shared exchange) instead of re-reading the inputs.
    grid = scanned.groupBy("_k", "_b").agg(F.max("_in").alias("_best"))
    earlier = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = grid.select("_k", "_b", F.max("_best").over(earlier).alias("_carry"))

    lefts = scanned.where(F.col("_side") == 1)
    out = lefts.join(carry, ["_k", "_b"], "left")
    return (out.withColumn(match_col, F.coalesce("_in", "_carry"))
            .drop("_k", "_t", "_b", "_side", "_m", "_in", "_carry"))
