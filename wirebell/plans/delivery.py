"""Delivery jobs: receipts summaries and the ledger's import, current view and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirebell.operators import delivery
from wirebell.session import scratch_path
from wirebell.sources import tables
from wirebell.sources.schemas import LEDGER


def acknowledged_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages with a successful send attempt under their topic's rule, with the first success time."""
    return delivery.acknowledged_messages(tables.read_receipts(spark, tables_dir))


def delivery_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message: attempts, failures, the last attempt's time and status, and whether it was delivered."""
    return delivery.delivery_status(tables.read_receipts(spark, tables_dir))


def failed_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The retry queue: messages none of whose send attempts succeeded."""
    return delivery.failed_deliveries(tables.read_receipts(spark, tables_dir))


def ledger_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current ledger entry per article URL, with the number of records."""
    return delivery.ledger_latest(tables.read_ledger(spark, tables_dir))


def ledger_export(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the current ledger as one JSON file in a new folder; returns ``(body, n_entries)``."""
    target = target or scratch_path(spark, "ledger_export")
    doc = delivery.ledger_document(delivery.ledger_latest(tables.read_ledger(spark, tables_dir)))
    doc.select("body").coalesce(1).write.mode("errorifexists").text(target)
    return doc


def ledger_import(spark: SparkSession, tables_dir: str, ledger_path: str | None = None,
                  quarantine_path: str | None = None) -> DataFrame:
    """Import legacy ledger files: entries go to the ledger, bad files to quarantine.

    Returns the parsed entries.  Ledger rows need a time, so an entry whose
    timestamp does not parse is recorded with its file's dump time: the URL
    stays marked as delivered and is never sent again.
    """
    ledger_path = ledger_path or scratch_path(spark, "ledger")
    quarantine_path = quarantine_path or scratch_path(spark, "ledger_quarantine")
    entries, quarantine = delivery.parse_ledger_dumps(tables.read_ledger_dumps(spark, tables_dir))
    quarantine.write.mode("append").parquet(quarantine_path)
    (entries.select("url", "date_label", F.coalesce("processed_at", "dumped_at").alias("processed_at"))
     .select(*LEDGER.fieldNames()).write.mode("append").parquet(ledger_path))
    return entries.select("dump_id", "url", "date_label", "raw_timestamp", "processed_at")


def pending_messages(spark: SparkSession, tables_dir: str, outbox_path: str | None = None) -> DataFrame:
    """Queue both jobs' digests, then list the outbox rows no receipt acknowledged.

    This is the send queue: messages never attempted have zero attempts, and
    messages whose attempts all failed stay in it until one succeeds.
    """
    from wirebell.operators.outbox import read_outbox
    from wirebell.plans import quiz, stock
    outbox_path = outbox_path or scratch_path(spark, "outbox")
    stock.screen_notify(spark, tables_dir, outbox_path)
    quiz.quiz_notify(spark, tables_dir, outbox_path)
    receipts = tables.read_receipts(spark, tables_dir)
    return delivery.pending_messages(read_outbox(spark, outbox_path), receipts)


def delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles sent but not recorded, recorded but never sent, recorded too early, or sent again."""
    return delivery.delivery_audit(tables.read_ledger(spark, tables_dir), tables.read_receipts(spark, tables_dir))
