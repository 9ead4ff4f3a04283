"""The stock screen kept current while bar deliveries stream in.

Each micro-batch upserts its clean bars into the clean-bars log, then
re-screens only what the batch can change: a bar dated ``d`` is inside the
look-back of runs dated ``d`` through ``d + 121`` for its own code.  Verdicts
for those ``(as_of, code)`` pairs (passed or not, with the close) are stored
under the batch id; the screen is the latest verdict per pair that passed,
joined with the static listings.  Runs and listings are static tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wirebell.operators import bars as bar_ops
from wirebell.operators import listings as listing_ops
from wirebell.operators import lookback, screen
from wirebell.sources import schemas
from wirebell.sources.sinks import compact_batches, latest_rows, read_batches, write_batch
from wirebell.streaming.common import read_stream, run_available
from wirebell.streaming.ingest import clean_bars_table, compact_bars


def stream_screen(spark: SparkSession, source: str, runs: DataFrame, listings: DataFrame,
                  bars_table: str, verdicts_table: str, checkpoint: str, files_per_trigger: int | None = 1) -> None:
    universe = listing_ops.market_universe(listings)
    codes = screen.listed_codes(universe)

    def batch(df: DataFrame, batch_id: int) -> None:
        changed = bar_ops.clean_bars(df)
        write_batch(changed, bars_table, batch_id)
        touched = changed.select("code", "trade_date")
        # runs whose look-back holds a changed bar, per changed code
        affected = (lookback.attach_runs(touched, runs.select("as_of"))
                    .select("as_of", "code").distinct()
                    .join(codes, "code", "left_semi"))
        affected_codes = affected.select("code").distinct()
        current = clean_bars_table(spark, bars_table).join(affected_codes, "code", "left_semi")
        profile = lookback.run_profile(bar_ops.bar_features(current), runs.select("as_of").join(
            affected.select("as_of").distinct(), "as_of", "left_semi"))
        verdicts = (profile.join(affected, ["as_of", "code"], "left_semi")
                    .select("as_of", "code", screen.screen_passes().alias("passed"), "close"))
        # pairs that lost all their bars cannot occur: bars are only added or revised
        write_batch(verdicts, verdicts_table, batch_id)
        compact_bars(spark, bars_table, batch_id)
        compact_batches(latest_verdicts(spark, verdicts_table), verdicts_table, batch_id)

    run_available(read_stream(spark, source, schemas.BARS, files_per_trigger), batch, checkpoint)


def latest_verdicts(spark: SparkSession, verdicts_table: str) -> DataFrame:
    """The latest verdict per ``(as_of, code)``."""
    return latest_rows(read_batches(spark, verdicts_table, schemas.SCREEN_VERDICTS), ["as_of", "code"])


def screen_table(spark: SparkSession, verdicts_table: str, listings: DataFrame) -> DataFrame:
    """Current screen: the latest verdict per ``(as_of, code)`` that passed, with names."""
    passed = latest_verdicts(spark, verdicts_table).where("passed").select("as_of", "code", "close")
    return screen.attach_listing(passed, listing_ops.market_universe(listings)).select("as_of", "code", "name", "close")
