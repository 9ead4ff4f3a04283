"""Stock jobs: bar ingest, indicators, run-date screens, digests and the outbox."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirebell.operators import adjust, backfill
from wirebell.operators import bars as bar_ops
from wirebell.operators import listings as listing_ops
from wirebell.operators import lookback, screen
from wirebell.operators.outbox import outbox_rows, queue_messages, read_outbox
from wirebell.session import checkpoint_root, scratch_path
from wirebell.sources import tables


def clean_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw bar deliveries reduced to one clean bar per (code, trade_date): the newest delivery, NaN prices as null."""
    return bar_ops.clean_bars(tables.read_bars(spark, tables_dir))


def features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-bar indicators over each code's whole clean history (see ``operators.bars.bar_features``)."""
    return bar_ops.bar_features(clean_bars(spark, tables_dir))


def bars_ingest(spark: SparkSession, tables_dir: str, target: str | None = None,
                text_source: str | None = None) -> DataFrame:
    """Write the clean bars table to a new folder and return it read back.

    The table is built whole from the raw deliveries, so a rerun over the same
    input produces the same table.  An existing target is an error; nothing is
    overwritten.  With ``text_source``, CSV deliveries in that folder are loaded
    instead; a symbol with values that do not parse is left out whole.
    """
    target = target or scratch_path(spark, "clean_bars")
    bars = (bar_ops.clean_bars(bar_ops.drop_bad_symbols(tables.read_bars_csv(spark, text_source))) if text_source
            else clean_bars(spark, tables_dir))
    bars.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def moving_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5- and 20-bar simple moving averages of close for every clean bar; null until the frame is complete."""
    return bar_ops.moving_averages(features(spark, tables_dir))


def golden_crosses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars where the 5-bar average rises above the 20-bar average after being at or below it on the previous bar."""
    return bar_ops.golden_crosses(features(spark, tables_dir))


def ichimoku_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion line, base line and the two unshifted leading spans for every clean bar."""
    return bar_ops.ichimoku_lines(features(spark, tables_dir))


def displaced_cloud(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cloud over every clean bar: the two leading spans of the bar 25 bars earlier."""
    return bar_ops.displaced_cloud(features(spark, tables_dir))


def cloud_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cloud colour (bearish, bullish, flat) and the close's position (below, inside, above) for every clean bar."""
    return bar_ops.cloud_positions(features(spark, tables_dir))


def indicator_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per code: its latest clean bar with averages, Ichimoku lines and the cloud over it."""
    return bar_ops.indicator_snapshot(features(spark, tables_dir))


def bar_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean bar with each validation rule it breaks (missing or zero values, inverted ranges), and late deliveries."""
    return bar_ops.bar_anomalies(clean_bars(spark, tables_dir))


def bar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per code: market trading days missing between its first and last bar, and the longest such run."""
    return bar_ops.bar_gaps(tables.read_bars(spark, tables_dir).select("code", "trade_date"))


def market_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The screenable universe: KOSPI listings plus KOSDAQ listings, duplicates kept."""
    return listing_ops.market_universe(tables.read_listings(spark, tables_dir))


def duplicate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes listed more than once, with their distinct markets and names."""
    return listing_ops.duplicate_listings(tables.read_listings(spark, tables_dir))


def _span_bars(spark, tables_dir, runs):
    start, end = run_span(runs)
    return bar_ops.clean_bars(tables.read_bars(spark, tables_dir, start=start, end=end))


def lookback_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run date's 122-day look-back bars of every code, numbered by age (0 is the latest)."""
    runs = tables.read_runs(spark, tables_dir)
    return lookback.lookback_bars(_span_bars(spark, tables_dir, runs), runs)


def last_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest 90 look-back bars per run date and code (all of them when fewer)."""
    runs = tables.read_runs(spark, tables_dir)
    return lookback.last_bars(_span_bars(spark, tables_dir, runs), runs)


def run_span(runs: DataFrame, days: int = lookback.LOOKBACK_DAYS):
    """Literal trade-date bounds that cover every run's look-back: ``(start, end)``.

    One aggregate row over the runs (two dates) is read on the driver so that
    the bounds reach the bars scan as pushed filters; a range join against the
    runs table would not.  ``(None, None)`` when there are no runs.
    """
    first, last = runs.agg(F.min("as_of"), F.max("as_of")).first()
    if first is None:
        return None, None
    return first - dt.timedelta(days=days), last


def run_profile(spark: SparkSession, tables_dir: str, runs: DataFrame | None = None,
                universe: DataFrame | None = None, later_bars: bool = False) -> DataFrame:
    """Per-run screen inputs for every code, or only the listed codes of ``universe``.

    Only bars inside the runs' span are read; bars before the earliest
    look-back never enter a run's frames, so the values are unchanged.  With
    ``later_bars`` the span stays open at the end (forward returns need them).
    """
    runs = runs if runs is not None else tables.read_runs(spark, tables_dir)
    start, end = run_span(runs)
    clean = bar_ops.clean_bars(tables.read_bars(spark, tables_dir, start=start, end=None if later_bars else end))
    if universe is not None:
        clean = screen.restrict_to_codes(clean, screen.listed_codes(universe))
    return lookback.run_profile(bar_ops.bar_features(clean), runs)


def volume_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date and code: look-back bar count, and mean and peak volume over the latest 90 bars."""
    return run_profile(spark, tables_dir).select("as_of", "code", "n_bars", "avg_volume", "max_volume")


def history_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date: codes with at least 78 clean bars in the look-back."""
    return run_profile(spark, tables_dir).where(screen.history_ok()).select("as_of", "code", "n_bars")


def volume_spike(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date: codes whose mean volume is under one million while some bar reached one million."""
    return (run_profile(spark, tables_dir).where(screen.volume_ok())
            .select("as_of", "code", "avg_volume", "max_volume"))


def recent_cross(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date and code: whether a golden cross landed on one of the latest six look-back bars."""
    return run_profile(spark, tables_dir).select("as_of", "code", "has_cross")


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date and code: the latest look-back bar's date and close, and the cloud over it."""
    return run_profile(spark, tables_dir).select("as_of", "code", "last_date", "close", "cloud1", "cloud2")


def bearish_cloud(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date: codes whose current cloud is bearish (span 1 strictly below span 2)."""
    return run_profile(spark, tables_dir).where(screen.bearish_ok()).select("as_of", "code", "cloud1", "cloud2")


def below_cloud(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date: codes with a bearish cloud whose latest close is strictly below it (or missing)."""
    return (run_profile(spark, tables_dir).where(screen.bearish_ok() & screen.below_ok())
            .select("as_of", "code", "close", "cloud1", "cloud2"))


def _universe(spark, tables_dir):
    return listing_ops.market_universe(tables.read_listings(spark, tables_dir))


def stock_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed KOSPI/KOSDAQ symbols passing every test, for every run date in one job."""
    universe = _universe(spark, tables_dir)
    return screen.matches(run_profile(spark, tables_dir, universe=universe), universe)


def screen_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The screen backfilled for every trading date present in the clean bars."""
    universe = _universe(spark, tables_dir)
    dates = tables.read_bars(spark, tables_dir).select(F.col("trade_date").alias("as_of")).distinct()
    return screen.matches(run_profile(spark, tables_dir, runs=dates, universe=universe), universe)


def screen_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date: how many listed candidates survive each successive screen test."""
    universe = _universe(spark, tables_dir)
    runs = tables.read_runs(spark, tables_dir)
    return screen.funnel(run_profile(spark, tables_dir, runs=runs, universe=universe), universe, runs)


def screen_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each screen match with the returns 1, 5 and 20 trading bars after its run date."""
    universe = _universe(spark, tables_dir)
    return screen.backtest(run_profile(spark, tables_dir, universe=universe, later_bars=True), universe)


def adjusted_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean bars adjusted for splits and share issues, with the factor used."""
    return adjust.adjusted_bars(clean_bars(spark, tables_dir), tables.read_table(spark, tables_dir, "corporate_actions"))


def screen_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date and horizon: split-adjusted returns of the screen's matches against the whole market."""
    checkpoint_root(spark)
    matched = stock_screen(spark, tables_dir).select("as_of", "code").distinct().checkpoint(eager=True)
    market = screen.restrict_to_codes(adjusted_bars(spark, tables_dir), screen.listed_codes(_universe(spark, tables_dir)))
    return screen.performance(market, tables.read_runs(spark, tables_dir), matched)


def history_backfill(spark: SparkSession, tables_dir: str, target: str | None = None,
                     quarantine_path: str | None = None) -> DataFrame:
    """Load the newest text history of every symbol into a new bars table and return it read back.

    A symbol whose file can't be read goes to quarantine whole, with its file's id.
    """
    target = target or scratch_path(spark, "history_bars")
    quarantine_path = quarantine_path or scratch_path(spark, "history_quarantine")
    checkpoint_root(spark)
    files = tables.read_table(spark, tables_dir, "history_files")
    parsed = backfill.parse_histories(backfill.latest_files(files)).checkpoint(eager=True)
    parsed.where("not good").select("code", "file_id").write.mode("errorifexists").parquet(quarantine_path)
    backfill.history_bars(parsed).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def screen_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rendered digest per run date: the match lines, count and run time, or a no-match message."""
    return screen.screen_digest(stock_screen(spark, tables_dir), tables.read_runs(spark, tables_dir))


def screen_notify(spark: SparkSession, tables_dir: str, outbox_path: str | None = None) -> DataFrame:
    """Screen all runs, render digests and queue them once per run date.

    Returns the outbox rows of topic ``screen`` after the job.
    """
    outbox_path = outbox_path or scratch_path(spark, "outbox")
    digests = screen_digest(spark, tables_dir)
    queue_messages(outbox_rows(digests, "screen"), outbox_path)
    return read_outbox(spark, outbox_path).where(F.col("topic") == "screen")
