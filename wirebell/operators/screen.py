"""The stock screen: tests over run profiles, the listed universe, digests.

Tests are stated as rejections: a symbol passes unless a test rejects it, so a
missing mean or peak volume does not reject, and a missing latest close does
not reject.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirebell.functions.time import kst_clock_text
from wirebell.operators.bars import DEFAULT, IndicatorParams
from wirebell.operators.lookback import attach_latest


@dataclass(frozen=True)
class ScreenParams:
    min_bars: int = 78
    volume_threshold: int = 1_000_000


DEFAULT_SCREEN = ScreenParams()


def history_ok(p: ScreenParams = DEFAULT_SCREEN) -> Column:
    return F.col("n_bars") >= p.min_bars


def volume_ok(p: ScreenParams = DEFAULT_SCREEN) -> Column:
    """Mean volume below the threshold while some bar reached it; missing passes."""
    t = F.lit(p.volume_threshold)
    return F.coalesce(F.col("avg_volume") < t, F.lit(True)) & F.coalesce(F.col("max_volume") >= t, F.lit(True))


def cross_ok() -> Column:
    return F.col("has_cross")


def bearish_ok() -> Column:
    """Both spans exist and span 1 is strictly below span 2 (nulls fail)."""
    return F.coalesce(F.col("cloud1") < F.col("cloud2"), F.lit(False))


def below_ok() -> Column:
    """Latest close strictly below the cloud bottom; a missing close passes."""
    return F.coalesce(F.col("close") < F.least("cloud1", "cloud2"), F.lit(True))


def screen_passes(p: ScreenParams = DEFAULT_SCREEN) -> Column:
    return history_ok(p) & volume_ok(p) & cross_ok() & bearish_ok() & below_ok()


def listed_codes(universe: DataFrame) -> DataFrame:
    return universe.select("code").distinct()


def restrict_to_codes(bars: DataFrame, codes: DataFrame) -> DataFrame:
    """Semi-join bars to a set of codes before the window work."""
    return bars.join(codes, "code", "left_semi")


def attach_listing(profile: DataFrame, universe: DataFrame) -> DataFrame:
    """Join listing rows onto per-code results; a code listed twice appears twice."""
    return profile.join(universe.select("code", "name"), "code")


def matches(profile: DataFrame, universe: DataFrame, p: ScreenParams = DEFAULT_SCREEN) -> DataFrame:
    """``(as_of, code, name, close)`` of every listed symbol that passes."""
    passed = profile.where(screen_passes(p))
    return attach_listing(passed, universe).select("as_of", "code", "name", "close")


def funnel(profile: DataFrame, universe: DataFrame, runs: DataFrame,
           p: ScreenParams = DEFAULT_SCREEN) -> DataFrame:
    """Per run: candidates surviving each successive test."""
    listed = attach_listing(profile, universe)
    h = history_ok(p)
    v = h & volume_ok(p)
    c = v & cross_ok()
    b = c & bearish_ok()
    m = b & below_ok()
    counts = listed.groupBy("as_of").agg(
        *[F.count(F.when(cond, 1)).alias(name) for name, cond in
          (("n_history", h), ("n_volume", v), ("n_cross", c), ("n_bearish", b), ("n_matched", m))])
    n_listed = universe.select(F.count("*")).scalar()
    out = runs.select("as_of").join(counts, "as_of", "left")
    return out.select("as_of", n_listed.alias("n_listed"),
                      *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n)
                        for n in ("n_history", "n_volume", "n_cross", "n_bearish", "n_matched")])


def backtest(profile: DataFrame, universe: DataFrame, leads=(1, 5, 20),
             p: ScreenParams = DEFAULT_SCREEN) -> DataFrame:
    """Returns k trading bars after each match: close of the k-th later bar / close - 1."""
    passed = attach_listing(profile.where(screen_passes(p)), universe)

    def ret(k):
        nxt = F.col(f"close_next_{k}")
        return F.when((F.col("close") != 0), nxt / F.col("close") - F.lit(1.0)).alias(f"ret_{k}")

    return passed.select("as_of", "code", "name", "close", *[ret(k) for k in leads])


def performance(adjusted: DataFrame, runs: DataFrame, matched: DataFrame, horizons=(1, 5, 20)) -> DataFrame:
    """Per run and horizon: the mean return of the matches and of all codes in ``adjusted``.

    ``adjusted`` holds the split-adjusted bars of the market, ``matched`` the
    distinct ``(as_of, code)`` of the screen's matches.
    """
    w = Window.partitionBy("code").orderBy("trade_date")
    ends = adjusted.select("code", "trade_date", "close", F.lead("trade_date").over(w).alias("next_date"),
                           *[F.lead("close", k).over(w).alias(f"end_{k}") for k in horizons])
    gains = F.array(*[F.struct(F.lit(k).alias("horizon"), F.when(
        F.col("close") != 0, F.col(f"end_{k}") / F.col("close") - 1).alias("gain")) for k in horizons])
    measured = (attach_latest(ends, runs).join(matched.withColumn("hit", F.lit(True)), ["as_of", "code"], "left")
                .select("as_of", "hit", F.inline(gains)))
    means = measured.groupBy("as_of", "horizon").agg(
        F.count(F.when(F.col("hit"), F.col("gain"))).alias("n_measured"),
        F.avg(F.when(F.col("hit"), F.col("gain"))).alias("match_return"), F.avg("gain").alias("market_return"))
    counts = matched.groupBy("as_of").agg(F.count("*").alias("n_matches"))
    rows = runs.select("as_of", F.explode(F.array(*map(F.lit, horizons))).alias("horizon"))
    return (rows.join(counts, "as_of", "left").join(means, ["as_of", "horizon"], "left")
            .select("as_of", "horizon", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_matches", "n_measured")],
                    "match_return", "market_return"))


def screen_header(p: ScreenParams = DEFAULT_SCREEN, i: IndicatorParams = DEFAULT) -> str:
    """What a match has to meet, in words, from the parameters in use."""
    return (f"종목 선별 기준\n"
            f"1. 직전 {i.recent_volume}개 봉의 거래량: 평균은 {p.volume_threshold:,}주 미만, 최대는 그 이상\n"
            f"2. 직전 {i.cross_bars}개 봉 안에서 {i.fast}봉 평균이 {i.slow}봉 평균 위로 올라섬\n"
            f"3. 종가가 하락 구름대보다 낮음\n")


# Digest wording of the screen notification: match count, no matches, run time.
SCREEN_HEADER = screen_header()
SCREEN_COUNT_PREFIX, SCREEN_COUNT_SUFFIX = "선별된 종목 수: ", ""
SCREEN_NO_MATCH = "이번에는 선별된 종목이 없음"
SCREEN_FOOTER_PREFIX, SCREEN_FOOTER_SUFFIX = "기준 시각(한국): ", ""
PRICE_SUFFIX = "원"


def price_text(close: Column) -> Column:
    """Whole-won price with thousands separators, half-to-even; ``nan`` if missing."""
    return F.coalesce(F.format_number(close, 0), F.lit("nan"))


def match_line(name: Column, code: Column, close: Column) -> Column:
    return F.concat(F.lit("• "), name, F.lit(" ("), code, F.lit(") - "), price_text(close), F.lit(PRICE_SUFFIX))


def screen_digest(found: DataFrame, runs: DataFrame) -> DataFrame:
    """One message per run, also for runs without matches.

    A run's matches are bounded by the listed universe, so collecting its lines
    into one array is bounded too.
    """
    lines = found.groupBy("as_of").agg(
        F.array_sort(F.collect_list(F.struct("code", "name", "close",
                                             match_line(F.col("name"), F.col("code"), F.col("close")).alias("line"))))
         .alias("rows"))
    joined = runs.join(lines, "as_of", "left")
    rows = F.coalesce(F.col("rows"), F.array())
    n = F.size(rows)
    line_list = F.transform(rows, lambda r: r["line"])
    run_time = kst_clock_text(F.col("run_ts"))
    count_line = F.concat(F.lit(SCREEN_COUNT_PREFIX), n.cast("string"), F.lit(SCREEN_COUNT_SUFFIX))
    body = F.when(n > 0, F.concat(count_line, F.lit("\n\n"), F.array_join(line_list, "\n"))).otherwise(F.lit(SCREEN_NO_MATCH))
    content = F.concat(F.lit(SCREEN_HEADER), F.lit("\n"), body,
                       F.lit("\n\n" + SCREEN_FOOTER_PREFIX), run_time, F.lit(SCREEN_FOOTER_SUFFIX))
    return joined.select(
        F.concat(F.lit("screen:"), F.date_format("as_of", "yyyy-MM-dd")).alias("message_id"),
        "as_of", n.cast("int").alias("n_matches"), line_list.alias("lines"),
        run_time.alias("run_time_kst"), content.alias("content"))
