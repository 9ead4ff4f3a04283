"""Stock jobs against reference SQL: sf0.01 and the odd tables (nulls, copies, repeated keys)."""

import pytest

from tests.compare import assert_same, data_dir, duck
from wirebell.plans import stock, stock_sql

CASES = [
    ("bars_ingest", stock_sql.BARS_INGEST_SQL),
    ("bar_anomalies", stock_sql.BAR_ANOMALIES_SQL),
    ("bar_gaps", stock_sql.BAR_GAPS_SQL),
    ("lookback_bars", stock_sql.LOOKBACK_BARS_SQL),
    ("last_bars", stock_sql.LAST_BARS_SQL),
    ("volume_profile", stock_sql.VOLUME_PROFILE_SQL),
    ("moving_averages", stock_sql.MOVING_AVERAGES_SQL),
    ("golden_crosses", stock_sql.GOLDEN_CROSSES_SQL),
    ("recent_cross", stock_sql.RECENT_CROSS_SQL),
    ("ichimoku_lines", stock_sql.ICHIMOKU_LINES_SQL),
    ("displaced_cloud", stock_sql.DISPLACED_CLOUD_SQL),
    ("latest_snapshot", stock_sql.LATEST_SNAPSHOT_SQL),
    ("indicator_snapshot", stock_sql.INDICATOR_SNAPSHOT_SQL),
    ("cloud_positions", stock_sql.CLOUD_POSITIONS_SQL),
    ("market_universe", stock_sql.MARKET_UNIVERSE_SQL),
    ("duplicate_listings", stock_sql.DUPLICATE_LISTINGS_SQL),
    ("history_check", stock_sql.HISTORY_CHECK_SQL),
    ("volume_spike", stock_sql.VOLUME_SPIKE_SQL),
    ("bearish_cloud", stock_sql.BEARISH_CLOUD_SQL),
    ("below_cloud", stock_sql.BELOW_CLOUD_SQL),
    ("stock_screen", stock_sql.STOCK_SCREEN_SQL),
    ("screen_history", stock_sql.SCREEN_HISTORY_SQL),
    ("screen_funnel", stock_sql.SCREEN_FUNNEL_SQL),
    ("screen_backtest", stock_sql.SCREEN_BACKTEST_SQL),
    ("screen_digest", stock_sql.SCREEN_DIGEST_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf, name, sql):
    tables_dir = data_dir(sf)
    assert_same(getattr(stock, name)(spark, tables_dir), duck(sql, tables_dir))


SF01_CASES = [c for c in CASES if c[0] in ("stock_screen", "screen_history", "screen_funnel", "screen_backtest",
                                         "volume_profile", "latest_snapshot", "bar_gaps")]


@pytest.mark.parametrize("name,sql", SF01_CASES, ids=[c[0] for c in SF01_CASES])
def test_screen_jobs_at_sf01_match_reference_sql(spark, name, sql):
    tables_dir = data_dir("sf0.1")
    assert_same(getattr(stock, name)(spark, tables_dir), duck(sql, tables_dir))
