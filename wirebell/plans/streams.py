"""Streaming jobs over a folder of tables, run until the input is consumed.

Each job reads its stream table's file(s) as a file stream, keeps its state
and output under a fresh folder of the checkpoint root (or under ``work_dir``
when given, which lets a stopped job resume), and returns the maintained
table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wirebell.session import scratch_path
from wirebell.sources import tables
from wirebell.sources.schemas import LEDGER, OUTBOX
from wirebell.sources.sinks import read_or_empty
from wirebell.streaming import ingest, notify
from wirebell.streaming import screen as screen_stream_ops


def _work(spark, name, work_dir):
    return work_dir or scratch_path(spark, name)


def bars_stream_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Bar deliveries as a stream, upserted into the clean bars table; returns the table."""
    work = _work(spark, "bars_stream", work_dir)
    ingest.stream_bars(spark, tables.table_path(tables_dir, "bars"), f"{work}/clean_bars", f"{work}/checkpoint",
                       files_per_trigger=None)
    return ingest.clean_bars_table(spark, f"{work}/clean_bars")


def crawl_stream_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The crawl log as a stream, upserting newer successful fetches into the current-page table."""
    work = _work(spark, "crawl_stream", work_dir)
    ingest.stream_pages(spark, tables.table_path(tables_dir, "crawl"), f"{work}/pages", f"{work}/checkpoint",
                        files_per_trigger=None)
    return ingest.current_pages_table(spark, f"{work}/pages")


def receipts_stream_status(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Send receipts as a stream, keeping per-message delivery status current."""
    work = _work(spark, "receipts_stream", work_dir)
    ingest.stream_receipts(spark, tables.table_path(tables_dir, "receipts"), f"{work}/status", f"{work}/checkpoint",
                           files_per_trigger=None)
    return ingest.delivery_status_table(spark, f"{work}/status")


def screen_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Bar deliveries as a stream, re-screening the run dates each batch can change; returns the screen."""
    work = _work(spark, "screen_stream", work_dir)
    runs = tables.read_runs(spark, tables_dir)
    listings = tables.read_listings(spark, tables_dir)
    screen_stream_ops.stream_screen(spark, tables.table_path(tables_dir, "bars"), runs, listings,
                                    f"{work}/clean_bars", f"{work}/verdicts", f"{work}/checkpoint",
                                    files_per_trigger=None)
    return screen_stream_ops.screen_table(spark, f"{work}/verdicts", listings)


def quiz_stream_notify(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Quiz requests as a stream: queue each new article once, record acknowledged sends; returns the quiz outbox."""
    work = _work(spark, "quiz_stream", work_dir)
    ledger_path = f"{work}/ledger"
    if read_or_empty(spark, ledger_path, LEDGER).isEmpty():
        tables.read_ledger(spark, tables_dir).write.mode("append").parquet(ledger_path)
    notify.stream_quiz(spark, tables.table_path(tables_dir, "requests"), tables.read_crawl(spark, tables_dir),
                       tables.read_receipts(spark, tables_dir), f"{work}/outbox", ledger_path, f"{work}/checkpoint",
                       files_per_trigger=None)
    return read_or_empty(spark, f"{work}/outbox", OUTBOX).where("topic = 'quiz'")
