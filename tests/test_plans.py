"""Plan shape: what the optimizer must keep true at any scale."""

import contextlib
import datetime as dt
import io
import re

from tests.compare import data_dir
from wirebell.plans import quiz as quiz_plans
from wirebell.plans import stock
from wirebell.sources import tables


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_screen_plan_stays_on_the_jvm_and_shuffles_bars_twice(spark):
    text = plan_text(stock.stock_screen(spark, data_dir("sf0.01")))
    for python_node in ("MapInPandas", "BatchEvalPython", "ArrowEvalPython"):
        assert python_node not in text
    exchanges = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", text)
    bar_exchanges = [e for e in exchanges if "code" in e]
    # dedupe on (code, trade_date) after map-side partial aggregation, then the
    # per-code window; listing codes add one small exchange of their own
    assert sum(1 for e in bar_exchanges if "trade_date" in e) == 1
    assert not any("as_of" in e for e in exchanges), "run aggregation must reuse the code partitioning"
    assert "Window" in text


def test_bars_scan_prunes_columns_and_pushes_literal_bounds(spark):
    df = tables.read_bars(spark, data_dir("sf0.01"), start=dt.date(2024, 9, 1), end=dt.date(2024, 12, 31))
    text = plan_text(df.select("code", "close"))
    assert "GreaterThanOrEqual(trade_date,2024-09-01)" in text
    assert "LessThanOrEqual(trade_date,2024-12-31)" in text
    read_schema = re.search(r"ReadSchema: (struct<[^\n]*>)", text).group(1)
    assert "open" not in read_schema and "volume" not in read_schema
    screen_schema = re.search(r"ReadSchema: (struct<code:string,trade_date[^\n]*>)",
                              plan_text(stock.stock_screen(spark, data_dir("sf0.01")))).group(1)
    assert "open" not in screen_schema


def test_page_scans_read_only_the_needed_columns(spark):
    text = plan_text(quiz_plans.request_dates(spark, data_dir("sf0.01")))
    assert "html" not in text
    from wirebell.operators.quiz import fetch_log
    text = plan_text(fetch_log(tables.read_crawl(spark, data_dir("sf0.01"))))
    assert "EqualTo(status,200)" in text and "IsNotNull(html)" in text
    read_schema = re.search(r"ReadSchema: (struct<[^\n]*>)", text).group(1)
    assert "content_type" not in read_schema and "host" not in read_schema
    assert "Python" not in plan_text(quiz_plans.crawl_health(spark, data_dir("sf0.01")))


def test_screen_pushes_the_runs_span_into_the_bars_scan(spark):
    text = plan_text(stock.stock_screen(spark, data_dir("sf0.01")))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(trade_date,", text)
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(trade_date,", text)
    backtest = plan_text(stock.screen_backtest(spark, data_dir("sf0.01")))
    assert not re.search(r"LessThanOrEqual\(trade_date,", backtest), "forward returns need later bars"
