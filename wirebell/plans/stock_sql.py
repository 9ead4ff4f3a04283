"""Reference SQL for the stock queries, for checking the jobs against DuckDB.

The SQL states each result directly from its definition: the look-back is a
plain range join and every indicator is a window over each run's own bars.
The jobs compute the same values from whole-history windows, so agreement
checks that rewrite.  Tables are registered as views under their names.
"""

from wirebell.operators import screen

CLEAN_BARS = """
clean AS (
  SELECT code, trade_date,
         CASE WHEN lower(CAST(open AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE open END AS open,
         CASE WHEN lower(CAST(high AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE high END AS high,
         CASE WHEN lower(CAST(low AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE low END AS low,
         CASE WHEN lower(CAST(close AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE close END AS close,
         volume, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY code, trade_date ORDER BY loaded_at DESC) AS rk FROM bars)
  WHERE rk = 1
)"""

# per-run indicators over each run's own look-back bars
LOOKBACK_INDICATORS = CLEAN_BARS + """,
lb AS (
  SELECT r.as_of, c.* FROM runs r JOIN clean c
    ON c.trade_date BETWEEN r.as_of - 121 AND r.as_of
),
w1 AS (
  SELECT *,
    row_number() OVER (PARTITION BY as_of, code ORDER BY trade_date DESC) - 1 AS age,
    CASE WHEN count(close) OVER f5 = 5 THEN avg(close) OVER f5 END AS ma5,
    CASE WHEN count(close) OVER f20 = 20 THEN avg(close) OVER f20 END AS ma20,
    CASE WHEN count(high) OVER f9 = 9 AND count(low) OVER f9 = 9 THEN (max(high) OVER f9 + min(low) OVER f9) / 2 END AS mid9,
    CASE WHEN count(high) OVER f26 = 26 AND count(low) OVER f26 = 26 THEN (max(high) OVER f26 + min(low) OVER f26) / 2 END AS mid26,
    CASE WHEN count(high) OVER f52 = 52 AND count(low) OVER f52 = 52 THEN (max(high) OVER f52 + min(low) OVER f52) / 2 END AS mid52
  FROM lb
  WINDOW o AS (PARTITION BY as_of, code ORDER BY trade_date),
         f5 AS (o ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         f9 AS (o ROWS BETWEEN 8 PRECEDING AND CURRENT ROW),
         f20 AS (o ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         f26 AS (o ROWS BETWEEN 25 PRECEDING AND CURRENT ROW),
         f52 AS (o ROWS BETWEEN 51 PRECEDING AND CURRENT ROW)
),
w2 AS (
  SELECT *, (mid9 + mid26) / 2 AS span1, mid52 AS span2,
    coalesce(lag(ma5) OVER o <= lag(ma20) OVER o AND ma5 > ma20, false) AS is_cross
  FROM w1 WINDOW o AS (PARTITION BY as_of, code ORDER BY trade_date)
),
prof AS (
  SELECT as_of, code, count(*) AS n_bars,
    avg(volume) FILTER (WHERE age < 90) AS avg_volume,
    max(volume) FILTER (WHERE age < 90) AS max_volume,
    coalesce(bool_or(is_cross) FILTER (WHERE age < 6), false) AS has_cross,
    max(trade_date) AS last_date,
    max(close) FILTER (WHERE age = 0) AS close,
    max(span1) FILTER (WHERE age = 25) AS cloud1,
    max(span2) FILTER (WHERE age = 25) AS cloud2
  FROM w2 GROUP BY as_of, code
)"""

UNIVERSE = """
universe AS (SELECT code, name, market FROM listings WHERE market IN ('KOSPI', 'KOSDAQ'))"""

SCREEN_PASSES = """
  n_bars >= 78
  AND coalesce(avg_volume < 1000000, true) AND coalesce(max_volume >= 1000000, true)
  AND has_cross
  AND coalesce(cloud1 < cloud2, false)
  AND coalesce(close < least(cloud1, cloud2), true)"""

STOCK_SCREEN_SQL = ("WITH " + LOOKBACK_INDICATORS + "," + UNIVERSE + """
SELECT p.as_of, p.code, u.name, p.close
FROM prof p JOIN universe u ON u.code = p.code
WHERE""" + SCREEN_PASSES)

VOLUME_PROFILE_SQL = "WITH " + LOOKBACK_INDICATORS + """
SELECT as_of, code, n_bars, avg_volume, max_volume FROM prof"""

HISTORY_CHECK_SQL = "WITH " + LOOKBACK_INDICATORS + """
SELECT as_of, code, n_bars FROM prof WHERE n_bars >= 78"""

VOLUME_SPIKE_SQL = "WITH " + LOOKBACK_INDICATORS + """
SELECT as_of, code, avg_volume, max_volume FROM prof
WHERE coalesce(avg_volume < 1000000, true) AND coalesce(max_volume >= 1000000, true)"""

RECENT_CROSS_SQL = "WITH " + LOOKBACK_INDICATORS + """
SELECT as_of, code, has_cross FROM prof"""

LATEST_SNAPSHOT_SQL = "WITH " + LOOKBACK_INDICATORS + """
SELECT as_of, code, last_date, close, cloud1, cloud2 FROM prof"""

BEARISH_CLOUD_SQL = "WITH " + LOOKBACK_INDICATORS + """
SELECT as_of, code, cloud1, cloud2 FROM prof WHERE cloud1 < cloud2"""

BELOW_CLOUD_SQL = "WITH " + LOOKBACK_INDICATORS + """
SELECT as_of, code, close, cloud1, cloud2 FROM prof
WHERE cloud1 < cloud2 AND coalesce(close < cloud1, true)"""

SCREEN_FUNNEL_SQL = ("WITH " + LOOKBACK_INDICATORS + "," + UNIVERSE + """,
cand AS (SELECT p.* FROM prof p JOIN universe u ON u.code = p.code),
t AS (
  SELECT as_of,
    n_bars >= 78 AS h,
    coalesce(avg_volume < 1000000, true) AND coalesce(max_volume >= 1000000, true) AS v,
    has_cross AS c, coalesce(cloud1 < cloud2, false) AS b,
    coalesce(close < least(cloud1, cloud2), true) AS m
  FROM cand
)
SELECT r.as_of, (SELECT count(*) FROM universe) AS n_listed,
  count(*) FILTER (WHERE h) AS n_history,
  count(*) FILTER (WHERE h AND v) AS n_volume,
  count(*) FILTER (WHERE h AND v AND c) AS n_cross,
  count(*) FILTER (WHERE h AND v AND c AND b) AS n_bearish,
  count(*) FILTER (WHERE h AND v AND c AND b AND m) AS n_matched
FROM runs r LEFT JOIN t ON t.as_of = r.as_of
GROUP BY r.as_of""")

LOOKBACK_BARS_SQL = "WITH " + CLEAN_BARS + """
SELECT r.as_of, c.code, c.trade_date,
  CAST(row_number() OVER (PARTITION BY r.as_of, c.code ORDER BY c.trade_date DESC) - 1 AS INTEGER) AS age,
  c.high, c.low, c.close, c.volume
FROM runs r JOIN clean c ON c.trade_date BETWEEN r.as_of - 121 AND r.as_of"""

LAST_BARS_SQL = "WITH " + CLEAN_BARS + """,
lb AS (
  SELECT r.as_of, c.code, c.trade_date,
    CAST(row_number() OVER (PARTITION BY r.as_of, c.code ORDER BY c.trade_date DESC) - 1 AS INTEGER) AS age,
    c.close, c.volume
  FROM runs r JOIN clean c ON c.trade_date BETWEEN r.as_of - 121 AND r.as_of
)
SELECT * FROM lb WHERE age < 90"""

# whole-history indicators per code
HISTORY_INDICATORS = CLEAN_BARS + """,
h1 AS (
  SELECT *,
    CASE WHEN count(close) OVER f5 = 5 THEN avg(close) OVER f5 END AS ma5,
    CASE WHEN count(close) OVER f20 = 20 THEN avg(close) OVER f20 END AS ma20,
    CASE WHEN count(high) OVER f9 = 9 AND count(low) OVER f9 = 9 THEN (max(high) OVER f9 + min(low) OVER f9) / 2 END AS mid9,
    CASE WHEN count(high) OVER f26 = 26 AND count(low) OVER f26 = 26 THEN (max(high) OVER f26 + min(low) OVER f26) / 2 END AS mid26,
    CASE WHEN count(high) OVER f52 = 52 AND count(low) OVER f52 = 52 THEN (max(high) OVER f52 + min(low) OVER f52) / 2 END AS mid52
  FROM clean
  WINDOW o AS (PARTITION BY code ORDER BY trade_date),
         f5 AS (o ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         f9 AS (o ROWS BETWEEN 8 PRECEDING AND CURRENT ROW),
         f20 AS (o ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         f26 AS (o ROWS BETWEEN 25 PRECEDING AND CURRENT ROW),
         f52 AS (o ROWS BETWEEN 51 PRECEDING AND CURRENT ROW)
),
h2 AS (
  SELECT *, (mid9 + mid26) / 2 AS span1, mid52 AS span2,
    lag(ma5) OVER o AS prev_ma5, lag(ma20) OVER o AS prev_ma20,
    row_number() OVER (PARTITION BY code ORDER BY trade_date DESC) AS back
  FROM h1 WINDOW o AS (PARTITION BY code ORDER BY trade_date)
),
h3 AS (
  SELECT *, lag(span1, 25) OVER o AS cloud1, lag(span2, 25) OVER o AS cloud2
  FROM h2 WINDOW o AS (PARTITION BY code ORDER BY trade_date)
)"""

MOVING_AVERAGES_SQL = "WITH " + HISTORY_INDICATORS + """
SELECT code, trade_date, close, ma5, ma20 FROM h3"""

GOLDEN_CROSSES_SQL = "WITH " + HISTORY_INDICATORS + """
SELECT code, trade_date, ma5, ma20 FROM h3 WHERE prev_ma5 <= prev_ma20 AND ma5 > ma20"""

ICHIMOKU_LINES_SQL = "WITH " + HISTORY_INDICATORS + """
SELECT code, trade_date, mid9 AS conversion_line, mid26 AS base_line,
       span1 AS leading_span1, span2 AS leading_span2 FROM h3"""

DISPLACED_CLOUD_SQL = "WITH " + HISTORY_INDICATORS + """
SELECT code, trade_date, cloud1, cloud2 FROM h3"""

INDICATOR_SNAPSHOT_SQL = "WITH " + HISTORY_INDICATORS + """
SELECT code, trade_date, close, ma5, ma20, mid9 AS conversion_line, mid26 AS base_line, cloud1, cloud2
FROM h3 WHERE back = 1"""

CLOUD_POSITIONS_SQL = "WITH " + HISTORY_INDICATORS + """
SELECT code, trade_date,
  CASE WHEN cloud1 IS NULL OR cloud2 IS NULL THEN NULL
       WHEN cloud1 < cloud2 THEN 'bearish' WHEN cloud1 > cloud2 THEN 'bullish' ELSE 'flat' END AS color,
  CASE WHEN close IS NULL OR cloud1 IS NULL OR cloud2 IS NULL THEN NULL
       WHEN close < cloud1 AND close < cloud2 THEN 'below'
       WHEN close > cloud1 AND close > cloud2 THEN 'above' ELSE 'inside' END AS position
FROM h3"""

BARS_INGEST_SQL = "WITH " + CLEAN_BARS + """
SELECT code, trade_date, open, high, low, close, volume, loaded_at FROM clean"""

BAR_ANOMALIES_SQL = "WITH " + CLEAN_BARS + """,
r AS (
  SELECT code, trade_date, loaded_at, unnest([
    CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'missing_price' END,
    CASE WHEN volume IS NULL THEN 'missing_volume' END,
    CASE WHEN volume = 0 THEN 'zero_volume' END,
    CASE WHEN high < low THEN 'high_below_low' END,
    CASE WHEN high IS NOT NULL AND low IS NOT NULL AND (close < low OR close > high) THEN 'close_outside_range' END]) AS reason
  FROM clean
)
SELECT code, trade_date, reason,
  epoch_us(loaded_at) - epoch_us(CAST(trade_date AS TIMESTAMP)) > 2 * 86400000000 AS late
FROM r WHERE reason IS NOT NULL"""

BAR_GAPS_SQL = """
WITH days AS (SELECT DISTINCT trade_date FROM bars),
cd AS (SELECT DISTINCT code, trade_date FROM bars),
span AS (SELECT code, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS n_bars FROM cd GROUP BY code),
miss AS (
  SELECT s.code, d.trade_date FROM span s JOIN days d ON d.trade_date BETWEEN s.first_date AND s.last_date
  WHERE NOT EXISTS (SELECT 1 FROM cd WHERE cd.code = s.code AND cd.trade_date = d.trade_date)
),
runs_of AS (
  SELECT code, trade_date,
    row_number() OVER (PARTITION BY code ORDER BY trade_date) AS rn_missing
  FROM miss
),
mk AS (
  SELECT m.code, m.trade_date,
    (SELECT count(*) FROM days d2 WHERE d2.trade_date <= m.trade_date) - m.rn_missing AS grp
  FROM runs_of m
),
longest AS (SELECT code, max(n) AS longest_gap FROM (SELECT code, grp, count(*) AS n FROM mk GROUP BY code, grp) GROUP BY code),
nmiss AS (SELECT code, count(*) AS n_missing FROM miss GROUP BY code)
SELECT s.code, s.first_date, s.last_date, s.n_bars,
  coalesce(n.n_missing, 0) AS n_missing, coalesce(l.longest_gap, 0) AS longest_gap
FROM span s LEFT JOIN nmiss n ON n.code = s.code LEFT JOIN longest l ON l.code = s.code"""

MARKET_UNIVERSE_SQL = """
SELECT code, name, market FROM listings WHERE market IN ('KOSPI', 'KOSDAQ')"""

DUPLICATE_LISTINGS_SQL = """
SELECT code, count(*) AS n_rows, list_sort(list_distinct(list(market))) AS markets,
       list_sort(list_distinct(list(name))) AS names
FROM listings GROUP BY code HAVING count(*) > 1"""

# the screen for every trading date present in the clean bars
SCREEN_HISTORY_SQL = ("WITH " + LOOKBACK_INDICATORS.replace(
    "FROM runs r JOIN clean c", "FROM (SELECT DISTINCT trade_date AS as_of FROM clean) r JOIN clean c")
    + "," + UNIVERSE + """
SELECT p.as_of, p.code, u.name, p.close
FROM prof p JOIN universe u ON u.code = p.code
WHERE""" + SCREEN_PASSES)

SCREEN_BACKTEST_SQL = ("WITH " + LOOKBACK_INDICATORS + "," + UNIVERSE + """,
screen AS (
  SELECT p.as_of, p.code, u.name, p.close FROM prof p JOIN universe u ON u.code = p.code
  WHERE""" + SCREEN_PASSES + """
),
later AS (
  SELECT s.as_of, s.code, c.close,
    row_number() OVER (PARTITION BY s.as_of, s.code ORDER BY c.trade_date) AS k
  FROM (SELECT DISTINCT as_of, code FROM screen) s
  JOIN clean c ON c.code = s.code AND c.trade_date > s.as_of
)
SELECT s.as_of, s.code, s.name, s.close,
  CASE WHEN s.close <> 0 THEN l1.close / s.close - 1 END AS ret_1,
  CASE WHEN s.close <> 0 THEN l5.close / s.close - 1 END AS ret_5,
  CASE WHEN s.close <> 0 THEN l20.close / s.close - 1 END AS ret_20
FROM screen s
LEFT JOIN later l1 ON l1.as_of = s.as_of AND l1.code = s.code AND l1.k = 1
LEFT JOIN later l5 ON l5.as_of = s.as_of AND l5.code = s.code AND l5.k = 5
LEFT JOIN later l20 ON l20.as_of = s.as_of AND l20.code = s.code AND l20.k = 20""")

def _sql_text(value: str) -> str:
    """A SQL string literal (single quotes doubled; newlines via chr(10))."""
    parts = value.split("\n")
    quoted = ["'" + p.replace("'", "''") + "'" for p in parts]
    return " || chr(10) || ".join(quoted)


# one digest per run: match lines ordered by code, name and close, then the
# message text built from the digest wording
_SCREEN_DIGEST_TEMPLATE = ("WITH " + LOOKBACK_INDICATORS + "," + UNIVERSE + """,
screen AS (
  SELECT p.as_of, p.code, u.name, p.close FROM prof p JOIN universe u ON u.code = p.code
  WHERE""" + SCREEN_PASSES + """
),
ln AS (
  SELECT as_of, count(*) AS n,
    list('• ' || name || ' (' || code || ') - ' || coalesce(format('{:,.0f}', close), 'nan') || '원'
         ORDER BY code, name, close) AS lines
  FROM screen GROUP BY as_of
),
d AS (
  SELECT r.as_of, CAST(coalesce(ln.n, 0) AS INTEGER) AS n_matches,
    coalesce(ln.lines, CAST([] AS VARCHAR[])) AS lines,
    strftime(timezone('Asia/Seoul', r.run_ts), '%Y-%m-%d %H:%M:%S') AS run_time_kst
  FROM runs r LEFT JOIN ln ON ln.as_of = r.as_of
)
SELECT 'screen:' || strftime(as_of, '%Y-%m-%d') AS message_id, as_of, n_matches, lines, run_time_kst,
  $header$ || chr(10) ||
  CASE WHEN n_matches > 0
       THEN $count_prefix$ || n_matches || $count_suffix$ || chr(10) || chr(10) || array_to_string(lines, chr(10))
       ELSE $no_match$ END
  || chr(10) || chr(10) || $footer_prefix$ || run_time_kst || $footer_suffix$ AS content
FROM d""")


def _with_digest_wording(template: str) -> str:
    wording = {"header": screen.SCREEN_HEADER, "count_prefix": screen.SCREEN_COUNT_PREFIX,
               "count_suffix": screen.SCREEN_COUNT_SUFFIX, "no_match": screen.SCREEN_NO_MATCH,
               "footer_prefix": screen.SCREEN_FOOTER_PREFIX, "footer_suffix": screen.SCREEN_FOOTER_SUFFIX}
    for name, value in wording.items():
        template = template.replace(f"${name}$", "(" + _sql_text(value) + ")")
    return template


SCREEN_DIGEST_SQL = _with_digest_wording(_SCREEN_DIGEST_TEMPLATE)

#: Clean bars with the product of the ratios that took effect later, up to the code's latest bar.
ADJUSTED = """
acts AS (
  SELECT code, ex_date, CASE WHEN isfinite(r) AND r > 0 THEN r ELSE 1 END AS ratio
  FROM (SELECT code, ex_date, first(ratio ORDER BY announced_at DESC) AS r FROM corporate_actions GROUP BY ALL)),
factors AS (
  SELECT b.code, b.trade_date, product(a.ratio) AS f
  FROM clean b JOIN acts a ON a.code = b.code AND a.ex_date > b.trade_date
   AND a.ex_date <= (SELECT max(trade_date) FROM clean m WHERE m.code = b.code)
  GROUP BY ALL),
adjusted AS (
  SELECT b.code, b.trade_date, open / coalesce(f, 1) AS open, high / coalesce(f, 1) AS high, low / coalesce(f, 1) AS low,
         close / coalesce(f, 1) AS close, volume * coalesce(f, 1) AS volume, coalesce(f, 1) AS factor
  FROM clean b LEFT JOIN factors USING (code, trade_date))"""

ADJUSTED_BARS_SQL = "WITH " + CLEAN_BARS + "," + ADJUSTED + """
SELECT * FROM adjusted"""

SCREEN_PERFORMANCE_SQL = ("WITH " + LOOKBACK_INDICATORS + "," + UNIVERSE + "," + ADJUSTED + """,
hits AS (
  SELECT DISTINCT p.as_of, p.code FROM prof p JOIN universe u ON u.code = p.code
  WHERE""" + SCREEN_PASSES + """),
numbered AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY trade_date) AS no FROM adjusted),
starts AS (
  SELECT r.as_of, n.code, max(n.no) AS no
  FROM runs r JOIN numbered n ON n.trade_date BETWEEN r.as_of - 121 AND r.as_of
  WHERE n.code IN (SELECT code FROM universe) GROUP BY ALL),
gains AS (
  SELECT s.as_of, s.code, h.horizon, CASE WHEN a.close <> 0 THEN b.close / a.close - 1 END AS gain
  FROM starts s CROSS JOIN (VALUES (1), (5), (20)) h(horizon)
  JOIN numbered a ON a.code = s.code AND a.no = s.no
  LEFT JOIN numbered b ON b.code = s.code AND b.no = s.no + h.horizon)
SELECT r.as_of, h.horizon, (SELECT count(*) FROM hits WHERE hits.as_of = r.as_of) AS n_matches,
       count(g.gain) FILTER (hits.code IS NOT NULL) AS n_measured,
       avg(g.gain) FILTER (hits.code IS NOT NULL) AS match_return, avg(g.gain) AS market_return
FROM runs r CROSS JOIN (VALUES (1), (5), (20)) h(horizon)
LEFT JOIN gains g ON g.as_of = r.as_of AND g.horizon = h.horizon
LEFT JOIN hits ON hits.as_of = g.as_of AND hits.code = g.code
GROUP BY r.as_of, h.horizon""")
