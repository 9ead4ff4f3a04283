"""What each quiz request would have done, had all of them run one after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirebell.operators.delivery import is_success


def first_success_no(receipts: DataFrame) -> DataFrame:
    """``(message_id, success_no)``: which of a message's attempts was the first to succeed, from 1."""
    tries = receipts.select("message_id", "status",
                            F.struct("sent_at", F.col("status").isNull().alias("unanswered"), "status").alias("turn"))
    ok = tries.where(is_success(F.col("message_id"), F.col("status"))).groupBy("message_id").agg(
        F.min("turn").alias("success"))
    earlier = tries.join(ok, "message_id").groupBy("message_id").agg(
        F.count(F.when(F.col("turn") < F.col("success"), 1)).alias("n"))
    return earlier.select("message_id", (F.col("n") + 1).alias("success_no"))


def numbered_by_time(rows: DataFrame, key: str, time: str, tie: str) -> DataFrame:
    """Add ``turn_no``, each row's place (from 1) among those of its key.

    Rows are numbered per key and day, then shifted by the counts of earlier
    days, so a key with very many rows is spread over its days.
    """
    daily = rows.withColumn("_day", F.floor(F.unix_micros(time) / 86_400_000_000))
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    shifts = daily.groupBy(key, "_day").agg(F.count("*").alias("_n")).select(
        key, "_day", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    place = F.row_number().over(Window.partitionBy(key, "_day").orderBy(time, tie))
    return (daily.withColumn("_place", place).join(shifts, [key, "_day"])
            .withColumn("turn_no", F.col("_place") + F.col("_shift")).drop("_day", "_place", "_shift"))


def replay(requests: DataFrame, articles: DataFrame, ledger: DataFrame, receipts: DataFrame) -> DataFrame:
    """One row per request: its article, what became of it and the number of its send.

    Requests only affect later ones for the same article.  Until an article is
    in the ledger, its n-th request makes the n-th attempt; the first attempt
    that succeeded ends the sending.  So the outcome follows from a request's
    place among those of its article, without going through them in turn.
    """
    delivered = ledger.groupBy("url").agg(F.min("processed_at").alias("delivered_at"))
    known = articles.select("request_id", "url", "date_label", "requested_at").join(delivered, "url", "left")
    open_ = F.col("delivered_at").isNull() | (F.col("requested_at") < F.col("delivered_at"))
    turns = (numbered_by_time(known.where(open_), "url", "requested_at", "request_id")
             .join(first_success_no(receipts).withColumnRenamed("message_id", "url"), "url", "left"))
    outcome = (F.when(F.col("turn_no") == F.col("success_no"), "sent")
               .when(F.col("turn_no") > F.col("success_no"), "already_sent").otherwise("failed"))
    sends = turns.select("request_id", outcome.alias("outcome"), "turn_no")
    found = known.select("request_id", "url", "date_label", "requested_at").join(sends, "request_id", "left")
    every = requests.select("request_id").distinct().join(found, "request_id", "left")
    final = F.when(F.col("url").isNull(), "no_article").otherwise(F.coalesce("outcome", F.lit("already_sent")))
    return (every.withColumn("outcome", final)
            .withColumn("send_no", F.when(F.col("outcome").isin("sent", "failed"), F.col("turn_no")).cast("int")))
