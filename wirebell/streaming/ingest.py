"""Streaming upserts of clean bars, current pages and delivery status.

Each micro-batch is reduced to one row per key (partial aggregation) and
stored in its own ``batch_id`` partition; the table view merges batches with
the same rule, so the result after the whole stream equals the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirebell.operators import bars as bar_ops
from wirebell.operators import delivery
from wirebell.operators import pages as page_ops
from wirebell.sources import schemas
from wirebell.sources.sinks import compact_batches, latest_rows, read_batches, write_batch
from wirebell.streaming.common import read_stream, run_available

CLEAN_BARS_SCHEMA = schemas.BARS


def stream_bars(spark: SparkSession, source: str, table: str, checkpoint: str,
                files_per_trigger: int | None = 1) -> None:
    """Upsert raw bar deliveries into the clean bars log at ``table``."""
    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(bar_ops.clean_bars(df), table, batch_id)
        compact_bars(spark, table, batch_id)

    run_available(read_stream(spark, source, schemas.BARS, files_per_trigger), batch, checkpoint)


def clean_bars_table(spark: SparkSession, table: str) -> DataFrame:
    """Current clean bars: the greatest ``loaded_at`` per ``(code, trade_date)``."""
    log = read_batches(spark, table, CLEAN_BARS_SCHEMA).drop("batch_id")
    return bar_ops.clean_bars(log)


def compact_bars(spark: SparkSession, table: str, batch_id: int) -> None:
    compact_batches(clean_bars_table(spark, table).withColumn("batch_id", F.lit(batch_id).cast("long")), table, batch_id)


def stream_pages(spark: SparkSession, source: str, table: str, checkpoint: str,
                 files_per_trigger: int | None = 1) -> None:
    """Upsert successful fetches into the current-page log at ``table``."""
    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(page_ops.current_pages(df), table, batch_id)
        compact_batches(current_pages_table(spark, table).withColumn("batch_id", F.lit(batch_id).cast("long")),
                        table, batch_id)

    run_available(read_stream(spark, source, schemas.CRAWL, files_per_trigger), batch, checkpoint)


def current_pages_table(spark: SparkSession, table: str) -> DataFrame:
    """Current pages: per URL the greatest ``(fetched_at, fetch_id)`` over all batches."""
    log = read_batches(spark, table, schemas.PAGES).drop("batch_id")
    latest = log.groupBy("url").agg(F.max_by(F.struct("host", "fetch_id", "fetched_at", "html"),
                                             F.struct("fetched_at", "fetch_id")).alias("p"))
    return latest.select("url", "p.host", "p.fetch_id", "p.fetched_at", "p.html")


def stream_receipts(spark: SparkSession, source: str, table: str, checkpoint: str,
                    files_per_trigger: int | None = 1) -> None:
    """Keep per-message delivery status in the stream's state store.

    The running status per message (attempts, failures, last attempt,
    delivered) is a streaming aggregation whose state Spark checkpoints.  In
    update mode each micro-batch emits only the messages it changed, and those
    rows are stored under the batch id.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df, table, batch_id)
        compact_batches(latest_status(spark, table), table, batch_id)

    receipts = read_stream(spark, source, schemas.RECEIPTS, files_per_trigger)
    status = delivery.status_parts(receipts)
    query = (status.writeStream.outputMode("update").foreachBatch(batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_status(spark: SparkSession, table: str) -> DataFrame:
    """Each message's row from the latest batch that changed it."""
    return latest_rows(read_batches(spark, table, schemas.STATUS_PARTS), ["message_id"])


def delivery_status_table(spark: SparkSession, table: str) -> DataFrame:
    """Current status per message."""
    return delivery.finish_status(latest_status(spark, table).drop("batch_id"))
