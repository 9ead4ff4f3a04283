"""Streams: final tables equal the batch jobs, and stops, restarts and replays add nothing."""

import datetime as dt
import os

import pyarrow.parquet as pq

from tests.compare import data_dir, spark_rows
from wirebell.operators import bars as bar_ops
from wirebell.operators import delivery
from wirebell.operators import pages as page_ops
from wirebell.plans import quiz as quiz_plans
from wirebell.plans import stock as stock_plans
from wirebell.plans import streams
from wirebell.sources import schemas, sinks, tables
from wirebell.streaming import ingest, notify
from wirebell.streaming import screen as screen_stream


def split_table(src: str, folder: str, parts: int) -> str:
    """Write a table's rows, in stored order, as ``parts`` files (oldest first)."""
    table = pq.read_table(src)
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
        os.utime(os.path.join(folder, f"part-{i:03d}.parquet"), (1_000_000 + i, 1_000_000 + i))
    return folder


def test_bars_stream_restart_equals_batch(spark, work):
    tables_dir = data_dir("sf0.01")
    src = split_table(tables.table_path(tables_dir, "bars"), f"{work}/src", 4)
    # first run sees half of the files, then the job stops and resumes on all
    half = f"{work}/half"
    os.makedirs(half)
    for name in sorted(os.listdir(src))[:2]:
        os.link(os.path.join(src, name), os.path.join(half, name))
    ingest.stream_bars(spark, half, f"{work}/t", f"{work}/ck")
    ingest.stream_bars(spark, src, f"{work}/t2", f"{work}/ck2")
    for name in sorted(os.listdir(src))[2:]:
        os.link(os.path.join(src, name), os.path.join(half, name))
    ingest.stream_bars(spark, half, f"{work}/t", f"{work}/ck")
    ingest.stream_bars(spark, half, f"{work}/t", f"{work}/ck")
    want = spark_rows(bar_ops.clean_bars(tables.read_bars(spark, tables_dir)))
    assert spark_rows(ingest.clean_bars_table(spark, f"{work}/t")) == want
    assert spark_rows(ingest.clean_bars_table(spark, f"{work}/t2")) == want


def test_replayed_batch_adds_nothing(spark, work):
    tables_dir = data_dir("sf0.01")
    raw = tables.read_receipts(spark, tables_dir)
    from wirebell.sources.sinks import write_batch
    parts = delivery.status_parts(raw)
    write_batch(parts, f"{work}/s", 0)
    write_batch(parts, f"{work}/s", 0)
    assert spark_rows(ingest.delivery_status_table(spark, f"{work}/s")) == spark_rows(delivery.delivery_status(raw))


def test_receipts_stream_out_of_order_equals_batch(spark, work):
    tables_dir = data_dir("odd")
    src = split_table(tables.table_path(tables_dir, "receipts"), f"{work}/src", 5)
    # stop after two files, then resume from the checkpoint with all five
    live = f"{work}/live"
    os.makedirs(live)
    names = sorted(os.listdir(src))
    for name in names[:2]:
        os.link(os.path.join(src, name), os.path.join(live, name))
    ingest.stream_receipts(spark, live, f"{work}/t", f"{work}/ck")
    for name in names[2:]:
        os.link(os.path.join(src, name), os.path.join(live, name))
    ingest.stream_receipts(spark, live, f"{work}/t", f"{work}/ck")
    ingest.stream_receipts(spark, live, f"{work}/t", f"{work}/ck")
    want = delivery.delivery_status(tables.read_receipts(spark, tables_dir))
    assert spark_rows(ingest.delivery_status_table(spark, f"{work}/t")) == spark_rows(want)


def test_pages_stream_equals_batch(spark, work):
    tables_dir = data_dir("odd")
    src = split_table(tables.table_path(tables_dir, "crawl"), f"{work}/src", 3)
    ingest.stream_pages(spark, src, f"{work}/t", f"{work}/ck")
    want = page_ops.current_pages(tables.read_crawl(spark, tables_dir))
    assert spark_rows(ingest.current_pages_table(spark, f"{work}/t")) == spark_rows(want)


def test_screen_stream_equals_batch(spark, work):
    tables_dir = data_dir("sf0.01")
    src = split_table(tables.table_path(tables_dir, "bars"), f"{work}/src", 3)
    runs = tables.read_runs(spark, tables_dir)
    listings = tables.read_listings(spark, tables_dir)
    screen_stream.stream_screen(spark, src, runs, listings, f"{work}/bars", f"{work}/v", f"{work}/ck")
    screen_stream.stream_screen(spark, src, runs, listings, f"{work}/bars", f"{work}/v", f"{work}/ck")
    got = spark_rows(screen_stream.screen_table(spark, f"{work}/v", listings))
    assert got == spark_rows(stock_plans.stock_screen(spark, tables_dir))


def test_quiz_stream_matches_batch_and_keeps_failures_pending(spark, work):
    tables_dir = data_dir("sf0.01")
    src = split_table(tables.table_path(tables_dir, "requests"), f"{work}/src", 3)
    crawl = tables.read_crawl(spark, tables_dir)
    receipts = tables.read_receipts(spark, tables_dir)
    ledger_path = f"{work}/ledger"
    tables.read_ledger(spark, tables_dir).write.parquet(ledger_path)
    notify.stream_quiz(spark, src, crawl, receipts, f"{work}/outbox", ledger_path, f"{work}/ck")
    notify.stream_quiz(spark, src, crawl, receipts, f"{work}/outbox", ledger_path, f"{work}/ck2")
    outbox = spark.read.schema(schemas.OUTBOX).parquet(f"{work}/outbox")
    ids = [r["message_id"] for r in outbox.collect()]
    assert len(ids) == len(set(ids))
    batch_ids = {r["message_id"] for r in quiz_plans.quiz_notify(spark, tables_dir, f"{work}/batch_outbox").collect()}
    assert set(ids) == batch_ids
    ledger = spark.read.schema(schemas.LEDGER).parquet(ledger_path)
    acked = {r["message_id"] for r in delivery.acknowledged_messages(receipts).collect()}
    new_urls = {r["url"] for r in ledger.join(tables.read_ledger(spark, tables_dir).select("url"), "url", "left_anti").collect()}
    assert new_urls == set(ids) & acked
    lurls = [r["url"] for r in ledger.join(tables.read_ledger(spark, tables_dir).select("url"), "url", "left_anti").collect()]
    assert len(lurls) == len(set(lurls))


def test_registered_stream_jobs_equal_batch(spark):
    tables_dir = data_dir("odd")
    assert spark_rows(streams.bars_stream_ingest(spark, tables_dir)) == spark_rows(stock_plans.bars_ingest(spark, tables_dir))
    assert spark_rows(streams.crawl_stream_ingest(spark, tables_dir)) == spark_rows(quiz_plans.crawl_ingest(spark, tables_dir))


def test_screen_stream_resumes_after_a_stop(spark, work):
    tables_dir = data_dir("sf0.01")
    src = split_table(tables.table_path(tables_dir, "bars"), f"{work}/src", 4)
    live = f"{work}/live"
    os.makedirs(live)
    names = sorted(os.listdir(src))
    runs = tables.read_runs(spark, tables_dir)
    listings = tables.read_listings(spark, tables_dir)
    for name in names[:1]:
        os.link(os.path.join(src, name), os.path.join(live, name))
    screen_stream.stream_screen(spark, live, runs, listings, f"{work}/bars", f"{work}/v", f"{work}/ck")
    for name in names[1:]:
        os.link(os.path.join(src, name), os.path.join(live, name))
    screen_stream.stream_screen(spark, live, runs, listings, f"{work}/bars", f"{work}/v", f"{work}/ck")
    got = screen_stream.screen_table(spark, f"{work}/v", listings)
    assert spark_rows(got) == spark_rows(stock_plans.stock_screen(spark, tables_dir))


def test_compacted_logs_keep_their_tables_and_bound_the_batches_read(spark, work, monkeypatch):
    monkeypatch.setattr(sinks, "COMPACT_EVERY", 2)
    tables_dir = data_dir("odd")
    bars = split_table(tables.table_path(tables_dir, "bars"), f"{work}/bars_src", 5)
    ingest.stream_bars(spark, bars, f"{work}/bars", f"{work}/bars_ck")
    assert spark_rows(ingest.clean_bars_table(spark, f"{work}/bars")) == spark_rows(
        bar_ops.clean_bars(tables.read_bars(spark, tables_dir)))
    # two compactions after four batches: the newest log holds the fifth only
    assert os.listdir(f"{work}/bars/log-2") and not os.path.exists(f"{work}/bars/log-3")
    receipts = split_table(tables.table_path(tables_dir, "receipts"), f"{work}/receipts_src", 4)
    ingest.stream_receipts(spark, receipts, f"{work}/status", f"{work}/status_ck")
    want = spark_rows(delivery.delivery_status(tables.read_receipts(spark, tables_dir)))
    assert spark_rows(ingest.delivery_status_table(spark, f"{work}/status")) == want
    # a batch replayed after its log was merged changes nothing
    last = sinks.read_batches(spark, f"{work}/status", schemas.STATUS_PARTS).where("batch_id = 3").drop("batch_id")
    sinks.write_batch(last, f"{work}/status", 3)
    assert spark_rows(ingest.delivery_status_table(spark, f"{work}/status")) == want


def tables_with(tables_dir: str, folder: str, name: str, parts: int) -> str:
    """A folder of tables whose table ``name`` is dealt over ``parts`` files."""
    os.makedirs(folder)
    for other in os.listdir(tables_dir):
        if other != f"{name}.parquet":
            os.symlink(os.path.join(tables_dir, other), os.path.join(folder, other))
    split_table(tables.table_path(tables_dir, name), tables.table_path(folder, name), parts)
    return folder


def test_quiz_requests_in_small_files_are_served_together(spark, work):
    tables_dir = tables_with(data_dir("sf0.001"), f"{work}/tables", "requests", 6)
    got = streams.quiz_stream_notify(spark, tables_dir, f"{work}/job")
    want = quiz_plans.quiz_notify(spark, tables_dir, f"{work}/batch_outbox")
    assert {r["message_id"] for r in got.collect()} == {r["message_id"] for r in want.collect()}
    assert not os.path.exists(f"{work}/job/checkpoint/commits/1")


def test_first_request_of_the_stream_labels_an_article_whatever_the_file_sizes(spark, work):
    # made-up site: one article that two requests find under different dates
    html = '<a href="/a">토스 행운퀴즈 정답 1월 5일 1월 6일</a>'
    at = dt.datetime(2025, 1, 7)
    crawl = spark.createDataFrame([(1, "http://s/q", "s", at, 200, "text/html", html),
                                   (2, "http://s/a", "s", at, 200, "text/html", "<h1>t</h1>")], schemas.CRAWL)
    request = lambda number, date: (number, "http://s/q", "http://s", date, at + dt.timedelta(days=1))
    files = [[request(9, "2025-01-05")], [request(n, "2025-01-06") for n in range(10, 3000)]]
    os.makedirs(f"{work}/src")
    for number, rows in enumerate(files):
        path = f"{work}/src/part-{number}.parquet"
        spark.createDataFrame(rows, schemas.REQUESTS).toPandas().to_parquet(path, coerce_timestamps="us")
        os.utime(path, (1_000_000 + number, 1_000_000 + number))
    spark.createDataFrame([], schemas.LEDGER).write.parquet(f"{work}/ledger")
    notify.stream_quiz(spark, f"{work}/src", crawl, spark.createDataFrame([], schemas.RECEIPTS), f"{work}/outbox",
                       f"{work}/ledger", f"{work}/ck", files_per_trigger=None)
    rows = spark.read.schema(schemas.OUTBOX).parquet(f"{work}/outbox").collect()
    assert [(r["message_id"], r["date_label"]) for r in rows] == [("http://s/a", "1월 5일")]


def test_receipts_in_small_files_share_a_batch(spark, work):
    tables_dir = tables_with(data_dir("odd"), f"{work}/tables", "receipts", 6)
    got = spark_rows(streams.receipts_stream_status(spark, tables_dir, f"{work}/job"))
    assert got == spark_rows(delivery.delivery_status(tables.read_receipts(spark, tables_dir)))
    assert not os.path.exists(f"{work}/job/checkpoint/commits/1")


def test_bars_in_small_files_are_screened_together(spark, work):
    tables_dir = tables_with(data_dir("sf0.01"), f"{work}/tables", "bars", 6)
    got = spark_rows(streams.screen_stream(spark, tables_dir, f"{work}/job"))
    assert got == spark_rows(stock_plans.stock_screen(spark, tables_dir))
    assert not os.path.exists(f"{work}/job/checkpoint/commits/1")


def test_pages_in_small_files_share_a_batch(spark, work):
    tables_dir = tables_with(data_dir("odd"), f"{work}/tables", "crawl", 6)
    got = spark_rows(streams.crawl_stream_ingest(spark, tables_dir, f"{work}/job"))
    assert got == spark_rows(page_ops.current_pages(tables.read_crawl(spark, tables_dir)))
    assert not os.path.exists(f"{work}/job/checkpoint/commits/1")


def test_merged_pages_are_stored_again_only_when_the_batches_have_doubled(spark, work, monkeypatch):
    monkeypatch.setattr(sinks, "COMPACT_EVERY", 1)
    src = split_table(tables.table_path(data_dir("odd"), "crawl"), f"{work}/src", 7)
    ingest.stream_pages(spark, src, f"{work}/t", f"{work}/ck")
    assert len([name for name in os.listdir(f"{work}/t") if name.startswith("merged-")]) == 3  # after 1, 2 and 4
    want = page_ops.current_pages(tables.read_crawl(spark, data_dir("odd")))
    assert spark_rows(ingest.current_pages_table(spark, f"{work}/t")) == spark_rows(want)
