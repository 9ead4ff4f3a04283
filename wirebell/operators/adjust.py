"""Prices and volumes adjusted for splits and share issues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirebell.operators.bars import PRICE_COLS


def effective_actions(actions: DataFrame) -> DataFrame:
    """``(code, ex_date, ratio)``: the latest announcement of each action; a cancelled one has a ratio of 1.

    An action is cancelled by a ratio that is missing, not finite or not above zero.
    """
    ratio = F.max_by("ratio", "announced_at")
    usable = (F.col("ratio") > 0) & (F.col("ratio") < float("inf"))
    return (actions.groupBy("code", "ex_date").agg(ratio.alias("ratio"))
            .withColumn("ratio", F.when(usable, F.col("ratio")).otherwise(1.0)))


def adjusted_bars(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Clean bars in terms of the shares of each code's latest bar.

    ``factor`` is the product of the ratios that took effect after the bar, up
    to the code's latest bar.  Prices are divided by it, volumes multiplied.
    A code has at most one action a day, so its actions fit in one array, and
    the bars themselves are joined without being sorted.
    """
    latest = bars.groupBy("code").agg(F.max("trade_date").alias("latest"))
    steps = (effective_actions(actions).join(latest, "code").where(F.col("ex_date") <= F.col("latest"))
             .groupBy("code").agg(F.array_sort(F.collect_list(F.struct("ex_date", "ratio"))).alias("steps")))
    later = F.filter("steps", lambda s: s["ex_date"] > F.col("trade_date"))
    factor = F.coalesce(F.aggregate(later, F.lit(1.0), lambda product, s: product * s["ratio"]), F.lit(1.0))
    return (bars.join(steps, "code", "left").withColumn("factor", factor)
            .select("code", "trade_date", *[(F.col(c) / F.col("factor")).alias(c) for c in PRICE_COLS],
                    (F.col("volume") * F.col("factor")).alias("volume"), "factor"))
