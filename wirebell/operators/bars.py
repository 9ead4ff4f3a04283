"""Clean bars and per-bar indicators over each symbol's whole history.

Raw deliveries repeat and revise bars.  ``clean_bars`` keeps the newest
delivery per ``(code, trade_date)`` with a grouped ``max_by``, which Spark
pre-aggregates on the map side, so even a bar delivered millions of times
shuffles once per map task.

``bar_features`` computes every windowed indicator in one pass: one shuffle on
``code`` and one sort by ``trade_date``, then a few stacked ``Window`` nodes
that reuse that ordering.  Frames count bars, not days, and include the
current bar.  A frame value is null unless all of its bars exist with non-null
inputs (rolling-window semantics, not Spark's partial frames).

Besides the indicators, each bar carries the dates of the bars that start its
frames (``d20``, ``d50`` ...).  A run date's look-back restricts the series to
bars dated on or after a start date; a frame value computed over the whole
history equals the restricted one exactly when its first bar is on or after
that start, and is null otherwise.  That lets look-back queries reuse these
features without re-sorting the bars once per run date.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRICE_COLS = ("open", "high", "low", "close")


@dataclass(frozen=True)
class IndicatorParams:
    """Window lengths of the screen; the defaults define the standard screen."""

    fast: int = 5            # fast moving average (bars)
    slow: int = 20           # slow moving average (bars)
    conversion: int = 9      # Ichimoku conversion line
    base: int = 26           # Ichimoku base line
    span2: int = 52          # Ichimoku leading span 2
    displacement: int = 25   # the cloud over a bar is the spans of this many bars earlier
    recent_volume: int = 90  # volume statistics use the latest bars
    cross_bars: int = 6      # a golden cross must land on one of the latest bars
    leads: tuple = (1, 5, 20)


DEFAULT = IndicatorParams()


def clean_bars(raw: DataFrame) -> DataFrame:
    """One row per ``(code, trade_date)``: the delivery with the greatest ``loaded_at``.

    NaN prices become null; null prices and volumes are kept.  Rows equal in
    ``(code, trade_date, loaded_at)`` are identical copies, so any of them wins.
    """
    value_cols = [c for c in ("open", "high", "low", "close", "volume", "loaded_at") if c in raw.columns]
    prices = [F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) if c in PRICE_COLS else F.col(c)
              for c in value_cols]
    rows = raw.select("code", "trade_date", *prices)
    latest = rows.groupBy("code", "trade_date").agg(
        *[F.max_by(c, "loaded_at").alias(c) for c in value_cols if c != "loaded_at"],
        F.max("loaded_at").alias("loaded_at"))
    return latest.select("code", "trade_date", *value_cols)


def _by_code() -> Window:
    return Window.partitionBy("code").orderBy("trade_date")


def _frame(n: int) -> Window:
    return _by_code().rowsBetween(1 - n, 0)


def full_mean(col: str, n: int) -> Column:
    """Mean of ``col`` over the n bars ending here; null unless all n are present."""
    w = _frame(n)
    return F.when(F.count(col).over(w) == n, F.sum(col).over(w) / F.lit(n))


def channel_midpoint(n: int) -> Column:
    """(highest high + lowest low) / 2 over n bars; null unless all are present."""
    w = _frame(n)
    complete = (F.count("high").over(w) == n) & (F.count("low").over(w) == n)
    return F.when(complete, (F.max("high").over(w) + F.min("low").over(w)) / F.lit(2.0))


def frame_start(n: int) -> Column:
    """Date of the first bar of an n-bar frame ending here (null if fewer bars)."""
    return F.lag("trade_date", n - 1).over(_by_code())


def bar_features(bars: DataFrame, p: IndicatorParams = DEFAULT) -> DataFrame:
    """Indicators for every clean bar, computed once over each code's history.

    Columns: the bar, ``rn`` (1-based position in the code's history), ``ma_fast``,
    ``ma_slow``, ``conversion_line``, ``base_line``, ``leading_span1``,
    ``leading_span2``, ``is_cross``, ``cloud1``, ``cloud2``, forward closes,
    and the frame-start dates used to restrict values to a look-back window.
    """
    w = _by_code()
    step1 = bars.select(
        "*",
        F.row_number().over(w).alias("rn"),
        full_mean("close", p.fast).alias("ma_fast"),
        full_mean("close", p.slow).alias("ma_slow"),
        channel_midpoint(p.conversion).alias("conversion_line"),
        channel_midpoint(p.base).alias("base_line"),
        channel_midpoint(p.span2).alias("leading_span2"),
        # previous bar's slow frame starts p.slow bars back
        F.lag("trade_date", p.slow).over(w).alias("cross_start"),
        # the displaced spans' frames start displacement + length - 1 bars back
        F.lag("trade_date", p.displacement + p.base - 1).over(w).alias("cloud1_start"),
        F.lag("trade_date", p.displacement + p.span2 - 1).over(w).alias("cloud2_start"),
        *[F.lead("close", k).over(w).alias(f"close_next_{k}") for k in p.leads],
    )
    step2 = step1.select(
        "*",
        ((F.col("conversion_line") + F.col("base_line")) / F.lit(2.0)).alias("leading_span1"),
        F.coalesce((F.lag("ma_fast").over(w) <= F.lag("ma_slow").over(w))
                   & (F.col("ma_fast") > F.col("ma_slow")), F.lit(False)).alias("is_cross"),
    )
    step3 = step2.select(
        "*",
        F.lag("leading_span1", p.displacement).over(w).alias("cloud1"),
        F.lag("leading_span2", p.displacement).over(w).alias("cloud2"),
        # latest frame-start date among crosses on the last cross_bars bars
        F.max(F.when(F.col("is_cross"), F.col("cross_start")))
         .over(w.rowsBetween(1 - p.cross_bars, 0)).alias("recent_cross_start"),
    )
    return step3


def moving_averages(features: DataFrame) -> DataFrame:
    return features.select("code", "trade_date", "close",
                           F.col("ma_fast").alias("ma5"), F.col("ma_slow").alias("ma20"))


def golden_crosses(features: DataFrame) -> DataFrame:
    """Bars where the fast average rises above the slow one."""
    return features.where("is_cross").select(
        "code", "trade_date", F.col("ma_fast").alias("ma5"), F.col("ma_slow").alias("ma20"))


def ichimoku_lines(features: DataFrame) -> DataFrame:
    return features.select("code", "trade_date", "conversion_line", "base_line",
                           "leading_span1", "leading_span2")


def displaced_cloud(features: DataFrame) -> DataFrame:
    return features.select("code", "trade_date", "cloud1", "cloud2")


def cloud_positions(features: DataFrame) -> DataFrame:
    """Cloud colour and the close's position relative to the cloud, per bar."""
    c1, c2, close = F.col("cloud1"), F.col("cloud2"), F.col("close")
    color = (F.when(c1.isNull() | c2.isNull(), F.lit(None))
              .when(c1 < c2, "bearish").when(c1 > c2, "bullish").otherwise("flat"))
    position = (F.when(close.isNull() | c1.isNull() | c2.isNull(), F.lit(None))
                 .when((close < c1) & (close < c2), "below")
                 .when((close > c1) & (close > c2), "above").otherwise("inside"))
    return features.select("code", "trade_date", color.alias("color"), position.alias("position"))


def indicator_snapshot(features: DataFrame) -> DataFrame:
    """Latest bar of every code with its averages, lines and the cloud over it.

    The grouping is on ``code``, which the window shuffle already partitioned
    by, so it adds no exchange.
    """
    cols = ["close", "ma_fast", "ma_slow", "conversion_line", "base_line", "cloud1", "cloud2"]
    latest = features.groupBy("code").agg(
        F.max("trade_date").alias("trade_date"),
        *[F.max_by(c, "trade_date").alias(c) for c in cols])
    return latest.select("code", "trade_date", "close", F.col("ma_fast").alias("ma5"),
                         F.col("ma_slow").alias("ma20"), "conversion_line", "base_line",
                         "cloud1", "cloud2")


ANOMALY_REASONS = ("missing_price", "missing_volume", "zero_volume", "high_below_low", "close_outside_range")


def bar_anomalies(bars: DataFrame, late_days: int = 2) -> DataFrame:
    """One row per clean bar and validation rule it breaks; nothing is removed.

    ``late`` marks deliveries more than ``late_days`` after the trade date's
    midnight UTC.
    """
    o, h, l, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    checks = F.array(
        F.when(o.isNull() | h.isNull() | l.isNull() | c.isNull(), F.lit("missing_price")),
        F.when(v.isNull(), F.lit("missing_volume")),
        F.when(v == 0, F.lit("zero_volume")),
        F.when(h < l, F.lit("high_below_low")),
        F.when(h.isNotNull() & l.isNotNull() & ((c < l) | (c > h)), F.lit("close_outside_range")),
    )
    midnight_micros = F.unix_date("trade_date").cast("long") * F.lit(86_400_000_000)
    late = (F.unix_micros("loaded_at") - midnight_micros) > F.lit(late_days * 86_400_000_000)
    return (bars.select("code", "trade_date", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("reason"),
                        late.alias("late")))


def bar_gaps(bars: DataFrame) -> DataFrame:
    """Market trading days missing from each code's history.

    Market days are the distinct trade dates of all codes.  Each date gets its
    ordinal among market days; the ordinal is computed per year and offset by
    the counts of earlier years, so no step gathers the calendar into one
    window partition larger than a year-count table.
    """
    days = bars.select("trade_date").distinct().withColumn("yr", F.year("trade_date"))
    per_year = days.groupBy("yr").agg(F.count("*").alias("n"))
    offsets = per_year.select(
        "yr", (F.sum("n").over(Window.orderBy("yr").rowsBetween(Window.unboundedPreceding, -1))).alias("off"))
    ordinals = (days.join(F.broadcast(offsets), "yr")
                .select("trade_date",
                        (F.coalesce(F.col("off"), F.lit(0))
                         + F.row_number().over(Window.partitionBy("yr").orderBy("trade_date"))).alias("day_no")))
    code_days = bars.select("code", "trade_date").distinct().join(F.broadcast(ordinals), "trade_date")
    w = Window.partitionBy("code").orderBy("trade_date")
    gaps = code_days.withColumn("gap", F.col("day_no") - F.lag("day_no").over(w) - 1)
    return gaps.groupBy("code").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count("*").alias("n_bars"),
        (F.max("day_no") - F.min("day_no") + 1 - F.count("*")).alias("n_missing"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("long").alias("longest_gap"),
    )


#: How each column of a bar delivered as text is read; a volume may be written with a decimal point, as 100.0.
BAR_VALUES = {
    "trade_date": "try_cast(trade_date AS date)",
    **{price: f"try_cast({price} AS double)" for price in ("open", "high", "low", "close")},
    "volume": "coalesce(try_cast(volume AS bigint), try_cast(regexp_extract(trim(volume), '^([0-9]+)[.]0*$', 1) AS bigint))",
    "loaded_at": "try_cast(loaded_at AS timestamp)",
}


def drop_bad_symbols(raw_text: DataFrame) -> DataFrame:
    """Type bars delivered as text; a symbol with any unparsable value is removed whole.

    One symbol's bad data removes that symbol and nothing else.  A non-empty
    value that does not parse, or a missing trade date, marks its code, and
    marked codes are removed with an anti-join.  ``NaN`` parses (it becomes
    null later in ``clean_bars``).
    """
    typed = raw_text.select("code", *[F.struct(F.expr(how).alias("value"), F.col(c).alias("raw")).alias(c)
                                      for c, how in BAR_VALUES.items()])
    failed = F.col("trade_date.value").isNull()
    for c in BAR_VALUES:
        failed = failed | (F.coalesce(F.trim(f"{c}.raw"), F.lit("")) != "") & F.col(f"{c}.value").isNull()
    bad_codes = typed.where(failed).select("code").distinct()
    kept = typed.join(bad_codes, "code", "left_anti")
    return kept.select("code", *[F.col(f"{c}.value").alias(c) for c in BAR_VALUES])
