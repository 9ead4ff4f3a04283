"""Hand-worked screen cases on one synthetic symbol.

Base series: 80 consecutive weekday bars with high = low = close.  The price is
200 on bars 0-19, 100 on 20-49, 50 on 50-78 and 55 on bar 79; volume is
100,000 except 1,000,000 on bar 40.  That gives a mean volume of 111,250, a
golden cross on the last bar and a bearish cloud of 75 / 125 over it.
"""

import datetime as dt

import pytest

from wirebell.operators import bars as bar_ops
from wirebell.operators import lookback, screen
from wirebell.sources import schemas

START = dt.date(2024, 1, 1)  # a Monday


def weekdays(n):
    out, d = [], START
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


DATES = weekdays(80)
AS_OF = DATES[79]


def base():
    price = [200.0] * 20 + [100.0] * 30 + [50.0] * 29 + [55.0]
    volume = [100_000] * 80
    volume[40] = 1_000_000
    return [{"i": i, "high": p, "low": p, "close": p, "volume": v} for i, (p, v) in enumerate(zip(price, volume))]


def set_price(rows, idx, p):
    for i in idx:
        rows[i].update(high=p, low=p, close=p)
    return rows


def cross_at_age_5():
    return set_price(base(), range(74, 80), 55.0)


def case(name):
    rows = base()
    if name == "base":
        return rows, True
    if name == "cross_at_age_5":
        return cross_at_age_5(), True
    if name == "cross_at_age_6":
        return set_price(rows, range(73, 80), 55.0), False
    if name == "exactly_78_bars":
        return rows[2:], True
    if name == "only_77_bars":
        return rows[3:], False
    if name == "peak_below_threshold":
        rows[40]["volume"] = 999_999
        return rows, False
    if name == "mean_at_threshold":
        for r in rows:
            r["volume"] = 1_000_000
        return rows, False
    if name == "close_at_cloud_bottom":
        return set_price(rows, [79], 75.0), False
    if name == "equal_spans_at_lag_25":
        set_price(rows, range(0, 20), 100.0)
        return set_price(rows, [2], 200.0), False
    if name == "incomplete_high_frame":
        rows[30]["high"] = None
        return rows, False
    if name == "all_volumes_missing":
        for r in rows:
            r["volume"] = None
        return rows, True
    if name == "cross_at_age_5_close_missing":
        rows = cross_at_age_5()
        rows[79]["close"] = None
        return rows, True
    raise KeyError(name)


def run_screen(spark, rows):
    loaded = dt.datetime(2024, 6, 1)
    bars = spark.createDataFrame(
        [("000001", DATES[r["i"]], r["close"], r["high"], r["low"], r["close"], r["volume"], loaded) for r in rows],
        schemas.BARS)
    runs = spark.createDataFrame([(AS_OF, dt.datetime(2024, 6, 1))], schemas.RUNS)
    universe = spark.createDataFrame([("000001", "가나", "KOSPI")], schemas.LISTINGS)
    profile = lookback.run_profile(bar_ops.bar_features(bar_ops.clean_bars(bars)), runs)
    return profile, screen.matches(profile, universe)


@pytest.mark.parametrize("name", ["base", "cross_at_age_5", "cross_at_age_6", "exactly_78_bars", "only_77_bars",
                                  "peak_below_threshold", "mean_at_threshold", "close_at_cloud_bottom",
                                  "equal_spans_at_lag_25", "incomplete_high_frame", "all_volumes_missing",
                                  "cross_at_age_5_close_missing"])
def test_golden_screen(spark, name):
    rows, expected = case(name)
    _profile, found = run_screen(spark, rows)
    assert (found.count() == 1) == expected


def test_base_profile_values(spark):
    profile, _ = run_screen(spark, base())
    p = profile.collect()[0]
    assert p["n_bars"] == 80
    assert p["avg_volume"] == pytest.approx(111_250.0)
    assert p["max_volume"] == 1_000_000
    assert p["has_cross"] is True
    assert (p["cloud1"], p["cloud2"]) == (75.0, 125.0)


def test_bars_after_as_of_change_nothing(spark):
    rows = base()
    _p, before = run_screen(spark, rows)
    later = [dict(r, i=r["i"]) for r in rows]
    extra_dates = [d for d in weekdays(90)[80:]]
    loaded = dt.datetime(2024, 6, 1)
    bars = spark.createDataFrame(
        [("000001", DATES[r["i"]], r["close"], r["high"], r["low"], r["close"], r["volume"], loaded) for r in later]
        + [("000001", d, 1.0, 1.0, 1.0, 1.0, 5_000_000, loaded) for d in extra_dates], schemas.BARS)
    runs = spark.createDataFrame([(AS_OF, dt.datetime(2024, 6, 1))], schemas.RUNS)
    universe = spark.createDataFrame([("000001", "가나", "KOSPI")], schemas.LISTINGS)
    after = screen.matches(lookback.run_profile(bar_ops.bar_features(bar_ops.clean_bars(bars)), runs), universe)
    assert sorted(before.collect()) == sorted(after.collect())


def test_screen_ignores_partitioning(spark):
    import os
    from wirebell.plans import stock
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    a = sorted(stock.stock_screen(spark, tables_dir).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        b = sorted(stock.stock_screen(spark, tables_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert a == b


def test_bad_values_drop_only_their_symbol(spark, work):
    # made-up text deliveries for the test: code 000002 has one unparsable close
    rows = [("000001", "2024-01-02", "10", "11", "9", "10", "100", "2024-01-02 08:00:00"),
            ("000001", "2024-01-03", "NaN", "11", "9", "10", "", "2024-01-03 08:00:00"),
            ("000002", "2024-01-02", "10", "11", "9", "n/a", "100", "2024-01-02 08:00:00"),
            ("000002", "2024-01-03", "10", "11", "9", "10", "100", "2024-01-03 08:00:00"),
            ("000003", "2024-01-02", "5", "6", "4", "5", None, "2024-01-02 08:00:00")]
    import csv
    path = f"{work}/bars.csv"
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow([f.name for f in schemas.BARS.fields])
        w.writerows(rows)
    from wirebell.sources.tables import read_bars_csv
    typed = bar_ops.drop_bad_symbols(read_bars_csv(spark, path))
    assert typed.schema == schemas.BARS
    got = sorted((r["code"], r["trade_date"].isoformat()) for r in typed.collect())
    assert got == [("000001", "2024-01-02"), ("000001", "2024-01-03"), ("000003", "2024-01-02")]
    clean = {(r["code"], r["trade_date"].isoformat()): r for r in bar_ops.clean_bars(typed).collect()}
    assert clean[("000001", "2024-01-03")]["open"] is None
