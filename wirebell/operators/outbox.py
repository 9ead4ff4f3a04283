"""The outbox: rendered messages waiting to be sent, one row per message id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirebell.sources.schemas import OUTBOX
from wirebell.sources.sinks import append_new, read_or_empty


def outbox_rows(messages: DataFrame, topic: str) -> DataFrame:
    """Wrap messages as outbox rows; the payload is ``{"content": ...}``."""
    label = F.col("date_label") if "date_label" in messages.columns else F.lit(None).cast("string")
    return messages.select(
        "message_id", F.lit(topic).alias("topic"), label.alias("date_label"), "content",
        F.to_json(F.struct("content")).alias("payload"))


def queue_messages(rows: DataFrame, outbox_path: str) -> DataFrame:
    """Append messages not yet queued; existing rows are never replaced."""
    return append_new(rows.select(*OUTBOX.fieldNames()), outbox_path, ["message_id"], OUTBOX)


def read_outbox(spark: SparkSession, outbox_path: str) -> DataFrame:
    return read_or_empty(spark, outbox_path, OUTBOX)
