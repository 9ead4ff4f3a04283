"""Run-date look-backs over the per-bar features.

A run on ``as_of`` sees each code's clean bars dated ``as_of - days`` through
``as_of`` (122 calendar days by default).  ``attach_runs`` is that range join.
It is planned as an equi-join on a seven-day bucket: each bar is expanded to
the at most ``days / 7 + 2`` buckets its runs can fall in, joined to the runs
of those buckets, and the exact date range is applied as a residual filter.
Runs are unique per date, so a bar meets at most ``days + 1`` runs and the
expansion is bounded whatever the number of runs.

``run_profile`` needs no such pairs.  It joins each run to every code's latest
bar only, which already carries what the screen tests: values over the whole
history, checked against the look-back start by their frame-start dates, and
the dates and volumes of the days before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirebell.functions.time import week_bucket
from wirebell.operators.bars import DEFAULT, IndicatorParams

LOOKBACK_DAYS = 121  # as_of minus 121 days through as_of: 122 calendar days


def attach_runs(bars: DataFrame, runs: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Every (run, bar) pair with ``as_of - days <= trade_date <= as_of``."""
    run_keys = runs.select("as_of", week_bucket(F.col("as_of")).alias("_wk"))
    expanded = bars.withColumn(
        "_wk", F.explode(F.sequence(week_bucket(F.col("trade_date")),
                                    week_bucket(F.date_add("trade_date", days)))))
    joined = expanded.join(run_keys, "_wk")
    return joined.where(
        (F.col("trade_date") <= F.col("as_of"))
        & (F.col("trade_date") >= F.date_sub("as_of", days))).drop("_wk")


def attach_latest(bars: DataFrame, runs: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Each run with every code's latest bar of the look-back; ``next_date`` is the date of the code's next bar.

    A bar is only expanded to the weeks in which it is the latest one, so the
    join makes about one row per run and code.
    """
    last = F.least(F.date_add("trade_date", days), F.date_sub("next_date", 1))
    expanded = bars.withColumn("_last", last).withColumn(
        "_wk", F.explode(F.sequence(week_bucket(F.col("trade_date")), week_bucket(F.col("_last")))))
    joined = expanded.join(runs.select("as_of", week_bucket(F.col("as_of")).alias("_wk")), "_wk")
    return joined.where(F.col("as_of").between(F.col("trade_date"), F.col("_last"))).drop("_wk", "_last")


def lookback_rows(bars: DataFrame, runs: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Look-back bars of every run with ``age``: later bars in the same window.

    Groups are ``(as_of, code)``; a group holds at most ``days + 1`` bars
    because clean bars are unique per code and date.
    """
    pairs = attach_runs(bars, runs, days)
    w = Window.partitionBy("as_of", "code").orderBy(F.col("trade_date").desc())
    return pairs.withColumn("age", (F.row_number().over(w) - 1).cast("int"))


def lookback_bars(bars: DataFrame, runs: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    return lookback_rows(bars.select("code", "trade_date", "high", "low", "close", "volume"), runs, days).select(
        "as_of", "code", "trade_date", "age", "high", "low", "close", "volume")


def last_bars(bars: DataFrame, runs: DataFrame, n: int = 90, days: int = LOOKBACK_DAYS) -> DataFrame:
    """The latest n look-back bars per run and code (all of them when fewer)."""
    rows = lookback_rows(bars.select("code", "trade_date", "close", "volume"), runs, days)
    return rows.where(F.col("age") < n).select("as_of", "code", "trade_date", "age", "close", "volume")


def run_profile(features: DataFrame, runs: DataFrame, p: IndicatorParams = DEFAULT,
                days: int = LOOKBACK_DAYS) -> DataFrame:
    """One row per run and code with look-back bars: every screen input.

    Columns: ``as_of``, ``code``, ``n_bars``, ``avg_volume``, ``max_volume``,
    ``has_cross``, ``last_date``, ``close`` (age 0), ``cloud1``, ``cloud2``
    (spans at age ``displacement``), and the forward closes of the age-0 bar.
    """
    lead_cols = [f"close_next_{k}" for k in p.leads]
    w = Window.partitionBy("code").orderBy("trade_date")
    # a code has at most one bar a day, so the last days + 1 bars hold the whole look-back
    bars = features.select(
        "code", "trade_date", "close", "recent_cross_start", "cloud1", "cloud2", "cloud1_start", "cloud2_start", *lead_cols,
        F.lead("trade_date").over(w).alias("next_date"),
        F.collect_list(F.struct("trade_date", "volume")).over(w.rowsBetween(-days, 0)).alias("seen"))
    start = F.date_sub("as_of", days)
    latest = attach_latest(bars, runs, days).withColumn("seen", F.filter("seen", lambda b: b["trade_date"] >= start))
    n_bars = F.size("seen")
    recent = F.slice("seen", F.greatest(n_bars - p.recent_volume + 1, F.lit(1)), p.recent_volume)
    volumes = F.filter(F.transform(recent, lambda b: b["volume"]), lambda v: v.isNotNull())
    total = F.aggregate("volumes", F.lit(0).cast("long"), lambda total, v: total + v)
    return latest.withColumn("volumes", volumes).select(
        "as_of", "code", n_bars.cast("long").alias("n_bars"),
        F.when(F.size("volumes") > 0, total / F.size("volumes")).alias("avg_volume"),
        F.array_max("volumes").alias("max_volume"),
        F.coalesce(F.col("recent_cross_start") >= start, F.lit(False)).alias("has_cross"),
        F.col("trade_date").alias("last_date"), "close",
        F.when(F.col("cloud1_start") >= start, F.col("cloud1")).alias("cloud1"),
        F.when(F.col("cloud2_start") >= start, F.col("cloud2")).alias("cloud2"),
        *lead_cols)
