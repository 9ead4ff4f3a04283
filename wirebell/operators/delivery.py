"""Send receipts and the delivery ledger.

Success rules differ by topic: a screen digest (``message_id`` starting with
``screen:``) is delivered only on status 204; a quiz message on any 2xx.  A
missing status (timeout) is a failure.

All per-message summaries are single grouped aggregations, partial-aggregated
on the map side, so a message retried very often costs one row per map task.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirebell.functions.time import utc_iso_millis
from wirebell.session import ship_package

SCREEN_PREFIX = "screen:"


def is_success(message_id: Column, status: Column) -> Column:
    screen = message_id.startswith(SCREEN_PREFIX)
    ok = F.when(screen, status == 204).otherwise((status >= 200) & (status <= 299))
    return F.coalesce(ok, F.lit(False))


def topic_of(message_id: Column) -> Column:
    return F.when(message_id.startswith(SCREEN_PREFIX), "screen").otherwise("quiz")


def _with_success(receipts: DataFrame) -> DataFrame:
    return receipts.withColumn("ok", is_success(F.col("message_id"), F.col("status")))


def acknowledged_messages(receipts: DataFrame) -> DataFrame:
    """Messages with a successful attempt, with the first success time."""
    r = _with_success(receipts)
    agg = r.groupBy("message_id").agg(
        F.min(F.when(F.col("ok"), F.col("sent_at"))).alias("first_success_at"),
        F.count("*").alias("n_attempts"))
    return agg.where(F.col("first_success_at").isNotNull()).select(
        "message_id", topic_of(F.col("message_id")).alias("topic"), "first_success_at", "n_attempts")


def status_parts(receipts: DataFrame) -> DataFrame:
    """Mergeable per-message partial state (also used by the streaming job)."""
    r = _with_success(receipts)
    # last attempt: greatest sent_at, then a present status, then the smallest status
    last_key = F.struct(F.col("sent_at"), F.col("status").isNotNull().alias("has_status"),
                        (-F.col("status")).alias("neg_status"))
    return r.groupBy("message_id").agg(
        F.count("*").alias("n_attempts"),
        F.count(F.when(~F.col("ok"), 1)).alias("n_failed"),
        F.max(last_key).alias("last"),
        F.max(F.col("ok")).alias("delivered"))


def finish_status(parts: DataFrame) -> DataFrame:
    return parts.select(
        "message_id", F.col("n_attempts").cast("long").alias("n_attempts"),
        F.col("n_failed").cast("long").alias("n_failed"),
        F.col("last.sent_at").alias("last_sent_at"),
        (-F.col("last.neg_status")).cast("int").alias("last_status"), "delivered")


def delivery_status(receipts: DataFrame) -> DataFrame:
    """Per message: attempts, failures, last attempt time and status, delivered flag."""
    return finish_status(status_parts(receipts))


def failed_deliveries(receipts: DataFrame) -> DataFrame:
    """The retry queue: messages none of whose attempts succeeded."""
    s = delivery_status(receipts)
    return s.where(~F.col("delivered")).select("message_id", "n_attempts", "last_sent_at")


def ledger_latest(ledger: DataFrame) -> DataFrame:
    """Current ledger entry per URL: newest record; ties take the greatest label."""
    agg = ledger.groupBy("url").agg(
        F.max(F.struct("processed_at", "date_label")).alias("last"),
        F.count("*").alias("n_records"))
    return agg.select("url", F.col("last.date_label").alias("date_label"),
                      F.col("last.processed_at").alias("processed_at"), "n_records")


def ledger_entries_json(current: DataFrame) -> DataFrame:
    """``"url": {"date": ..., "timestamp": ...}`` fragment per current entry."""
    value = F.to_json(F.struct(F.col("date_label").alias("date"),
                               utc_iso_millis(F.col("processed_at")).alias("timestamp")),
                      {"ignoreNullFields": "false"})
    return current.select(F.concat(F.to_json(F.array("url")).substr(F.lit(2), F.length(F.to_json(F.array("url"))) - 2),
                                   F.lit(": "), value).alias("entry"))


def ledger_document(current: DataFrame, fan_in: int = 64) -> DataFrame:
    """The whole ledger as one JSON object, in the legacy single-file layout.

    Fragments are built in parallel and concatenated in two rounds (``fan_in``
    buckets, then one row), so the final task only joins bucket strings.  The
    single document is the format itself: its size is the ledger's.
    """
    entries = ledger_entries_json(current)
    buckets = (entries.groupBy((F.abs(F.hash("entry")) % fan_in).alias("b"))
               .agg(F.array_join(F.collect_list("entry"), ",\n  ").alias("chunk"), F.count("*").alias("n")))
    whole = buckets.agg(F.array_join(F.collect_list("chunk"), ",\n  ").alias("chunk"),
                        F.sum("n").alias("n_entries"))
    body = F.when(F.col("n_entries") > 0, F.concat(F.lit("{\n  "), F.col("chunk"), F.lit("\n}"))).otherwise(F.lit("{}"))
    return whole.select(body.alias("body"), F.coalesce(F.col("n_entries"), F.lit(0)).cast("long").alias("n_entries"))


ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})\z"


def read_ledger_body(body: str) -> tuple[str | None, list[tuple]]:
    """``(fault, entries)`` of one legacy file; entries are ``(url, date, timestamp)``.

    The body must be one complete JSON object.  Of a repeated key the last
    value counts.  A date or timestamp that is no string is read as missing.
    """
    def reject(constant: str):
        raise ValueError(f"{constant} is not JSON")

    try:
        document = json.loads(body.removeprefix("\ufeff"), parse_constant=reject)
    except (ValueError, RecursionError):
        return "invalid_json", []
    if not isinstance(document, dict):
        return "not_an_object", []
    text = lambda value: value.encode("utf-8", "replace").decode() if isinstance(value, str) else None
    fields = lambda entry: entry if isinstance(entry, dict) else {}
    return None, [(text(url), text(fields(entry).get("date")), text(fields(entry).get("timestamp")))
                  for url, entry in document.items()]


LEDGER_FILE_COLUMNS = ["dump_id", "file_name", "dumped_at", "reason", "url", "date_label", "raw_timestamp"]


def _ledger_batches(batches):
    for files in batches:
        for file in files.itertuples(index=False):
            fault, entries = read_ledger_body(file.body or "")
            rows = [(file.dump_id, file.file_name, file.dumped_at, fault, *entry)
                    for entry in (entries if not fault else [(None, None, None)])]
            if rows:
                yield pd.DataFrame(rows, columns=LEDGER_FILE_COLUMNS, dtype=object)


def parse_ledger_dumps(dumps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Legacy JSON ledger files to ``(entries, quarantine)``.

    A body must be one complete JSON object, of any size (a leading byte-order
    mark is ignored).  Anything else, also text after the object, is
    quarantined with its ``dump_id``.  Each entry gives one row; ``date_label``
    is the entry's ``date`` when that is a JSON string, and ``processed_at``
    its ``timestamp`` read as an ISO-8601 instant.
    """
    ship_package(dumps.sparkSession)
    parsed = dumps.select("dump_id", "file_name", "dumped_at", "body").mapInPandas(
        _ledger_batches, "dump_id bigint, file_name string, dumped_at timestamp, reason string, "
                         "url string, date_label string, raw_timestamp string")
    quarantine = parsed.where(F.col("reason").isNotNull()).select("dump_id", "file_name", "dumped_at", "reason")
    entries = parsed.where(F.col("reason").isNull()).select("dump_id", "url", "dumped_at", "date_label", "raw_timestamp")
    return entries.withColumn("processed_at", F.when(F.col("raw_timestamp").rlike(ISO_INSTANT),
                                                     F.try_to_timestamp(F.col("raw_timestamp")))), quarantine


def pending_messages(outbox: DataFrame, receipts: DataFrame) -> DataFrame:
    """Outbox rows without a successful attempt, with their attempts so far."""
    acked = acknowledged_messages(receipts).select("message_id")
    attempts = receipts.groupBy("message_id").agg(F.count("*").alias("n_attempts"),
                                                  F.max("sent_at").alias("last_sent_at"))
    waiting = outbox.join(acked, "message_id", "left_anti")
    return (waiting.join(attempts, "message_id", "left")
            .select("message_id", "topic", "date_label",
                    F.coalesce(F.col("n_attempts"), F.lit(0)).alias("n_attempts"), "last_sent_at"))


def delivery_audit(ledger: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per article and finding, where the delivery ledger and the send receipts disagree.

    ``not_recorded``: sent, but missing in the ledger, so it would be sent again.
    ``not_sent``: in the ledger, but no send succeeded, so readers never got it.
    ``recorded_early``: recorded before its first successful send.
    ``sent_again``: sent successfully more than once.
    Screen messages have no ledger and are left out.
    """
    sent = (receipts.where(F.col("status").between(200, 299)).groupBy(F.col("message_id").alias("url"))
            .agg(F.count("*").alias("n_sent"), F.min("sent_at").alias("acknowledged_at")))
    recorded = ledger.groupBy("url").agg(F.min("processed_at").alias("recorded_at"), F.lit(True).alias("known"))
    both = sent.join(recorded, "url", "full").where(~F.col("url").startswith("screen:"))
    findings = F.array(
        F.when(F.col("known").isNull(), "not_recorded"),
        F.when(F.col("n_sent").isNull(), "not_sent"),
        F.when(F.col("recorded_at") < F.col("acknowledged_at"), "recorded_early"),
        F.when(F.col("n_sent") > 1, "sent_again"))
    return both.select("url", F.explode(F.array_compact(findings)).alias("finding"),
                       F.coalesce("n_sent", F.lit(0)).cast("long").alias("n_sent"), "acknowledged_at", "recorded_at")
