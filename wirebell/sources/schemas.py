"""Declared schemas of the input and output tables.

Every table is read with its schema stated up front, so that a provider file
with an extra, missing or retyped column fails loudly instead of shifting data.
Codes stay strings to keep leading zeros and letter suffixes.
"""

from pyspark.sql import types as T

LISTINGS = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("market", T.StringType()),
])

BARS = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

RUNS = T.StructType([
    T.StructField("as_of", T.DateType()),
    T.StructField("run_ts", T.TimestampType()),
])

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("search_url", T.StringType()),
    T.StructField("base_url", T.StringType()),
    T.StructField("date_arg", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

CRAWL = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("html", T.StringType()),
])

LEDGER = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("date_label", T.StringType()),
    T.StructField("processed_at", T.TimestampType()),
])

LEDGER_DUMPS = T.StructType([
    T.StructField("dump_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("dumped_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

RECEIPTS = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("sent_at", T.TimestampType()),
])

HISTORY_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

CORPORATE_ACTIONS = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("ex_date", T.DateType()),
    T.StructField("ratio", T.DoubleType()),
    T.StructField("announced_at", T.TimestampType()),
])

OUTBOX = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("date_label", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("payload", T.StringType()),
])

SCHEMAS = {
    "listings": LISTINGS,
    "bars": BARS,
    "runs": RUNS,
    "requests": REQUESTS,
    "crawl": CRAWL,
    "ledger": LEDGER,
    "ledger_dumps": LEDGER_DUMPS,
    "receipts": RECEIPTS,
    "history_files": HISTORY_FILES,
    "corporate_actions": CORPORATE_ACTIONS,
}

PAGES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

# mergeable per-message delivery state kept by the receipts stream
STATUS_PARTS = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("n_attempts", T.LongType()),
    T.StructField("n_failed", T.LongType()),
    T.StructField("last", T.StructType([
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("has_status", T.BooleanType()),
        T.StructField("neg_status", T.IntegerType()),
    ])),
    T.StructField("delivered", T.BooleanType()),
])

# per (as_of, code) screen verdicts kept by the screen stream
SCREEN_VERDICTS = T.StructType([
    T.StructField("as_of", T.DateType()),
    T.StructField("code", T.StringType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("close", T.DoubleType()),
])
