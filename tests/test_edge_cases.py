"""Odd inputs of ledger files, pages and bar deliveries; all of them made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from wirebell.functions.markup import scan
from wirebell.operators import bars as bar_ops
from wirebell.operators import pages
from wirebell.operators.delivery import parse_ledger_dumps, read_ledger_body
from wirebell.plans import quiz as quiz_plans
from tests.compare import data_dir


def test_ledger_files_are_read_strictly():
    good = '{"u": {"date": "7월 4일", "timestamp": "t"}}'
    assert read_ledger_body(good) == (None, [("u", "7월 4일", "t")])
    for bad in (good + " garbage", good + good, "{}}", "", '{"u": NaN}'):
        assert read_ledger_body(bad) == ("invalid_json", [])
    assert read_ledger_body('{"u": {"date": "a"}, "u": {"date": "b"}}') == (None, [("u", "b", None)])


def test_large_ledger_file_is_imported(spark):
    body = '{"u": {"date": "7월 4일"},' + " " * 140_000_000 + '"v": {}}'
    dumps = spark.range(1, 2).select(
        F.col("id").alias("dump_id"), F.lit("a.json").alias("file_name"), F.lit(dt.datetime(2024, 7, 5)).alias("dumped_at"),
        F.concat(F.lit('{"u": {"date": "7월 4일"},'), F.expr("repeat(' ', int(id * 140000000))"), F.lit('"v": {}}')).alias("body"))
    entries, quarantine = parse_ledger_dumps(dumps)
    assert read_ledger_body(body)[0] is None
    assert sorted(r["url"] for r in entries.collect()) == ["u", "v"] and quarantine.count() == 0


def test_query_strings_in_links_are_kept():
    page = scan('<a href="/view?id=1&section=2&copy=3&amp;x=&lt;">a</a>')
    assert page.anchor_rows() == [(0, "/view?id=1&section=2&copy=3&x=<", "a")]


def test_empty_elements_and_body_can_be_heading_or_container():
    page = scan('<title>T</title><img class="title"><input class="text"><article>in<h1>H</h1></article>')
    assert page.title() == "T"
    assert page.chosen_container()[0] == "body"
    page = scan('<body class="content"><p>x</p><article>y</article></body>')
    assert page.chosen_container()[1].text_value() == "xy"


def test_bold_text_after_the_end_of_the_body_counts():
    assert [row[1] for row in scan("<body><p>x</p></body><strong>late</strong></html>").block_rows()] == ["late"]


def test_one_bad_value_removes_only_its_symbol(spark):
    row = lambda code, day, volume: (code, day, "1", "1", "1", "1", volume, "2024-07-02 00:00:00")
    text = spark.createDataFrame(
        [row("A", "2024-07-01", "100.0"), row("B", "soon", "5"), row("B", "2024-07-01", "5"), row("C", "2024-07-01", "1.5")],
        "code string, trade_date string, open string, high string, low string, close string, volume string, loaded_at string")
    assert [(r["code"], r["volume"]) for r in bar_ops.drop_bad_symbols(text).collect()] == [("A", 100)]


def test_close_is_compared_only_with_a_whole_range(spark):
    bars = spark.createDataFrame([("A", dt.date(2024, 7, 1), 5.0, None, 5.0, 4.0, 1, dt.datetime(2024, 7, 1))],
                                 "code string, trade_date date, open double, high double, low double, close double, "
                                 "volume bigint, loaded_at timestamp")
    assert [r["reason"] for r in bar_ops.bar_anomalies(bars).collect()] == ["missing_price"]


def test_page_that_ends_in_a_line_break_is_whole(spark):
    crawl = spark.createDataFrame([(1, "u", "h", dt.datetime(2024, 7, 1), 200, "<html></html>\n")],
                                  "fetch_id bigint, url string, host string, fetched_at timestamp, status int, html string")
    assert pages.crawl_health(crawl).first()["n_truncated"] == 0


def test_second_run_sends_nothing_that_the_ledger_holds(spark, work):
    tables_dir = data_dir("sf0.01")
    first = quiz_plans.ledger_commit(spark, tables_dir, f"{work}/ledger", f"{work}/outbox").collect()
    assert first and all(row["processed_at"] and row["date_label"] for row in first)
    queued = quiz_plans.quiz_notify(spark, tables_dir, f"{work}/new_outbox", f"{work}/ledger").collect()
    assert not {row["url"] for row in first} & {row["message_id"] for row in queued}
