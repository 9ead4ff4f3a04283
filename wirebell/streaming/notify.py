"""Quiz requests served as they arrive.

Each micro-batch of requests is resolved against the static crawl log (search
page and article as of request time), then:

1. articles already in the ledger or the outbox are dropped (both tables are
   re-read every batch);
2. the first remaining request per URL, in stream order, supplies the date
   label and the page, and its digest is appended to the outbox;
3. every queued quiz message a receipt acknowledges and the ledger lacks is
   appended to the ledger.

Outbox and ledger appends skip existing keys, so a replayed batch adds
nothing, and a message whose sends failed stays pending without a second
outbox row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirebell.operators import quiz
from wirebell.operators.outbox import outbox_rows, queue_messages, read_outbox
from wirebell.plans.quiz import commit_ledger
from wirebell.session import checkpoint_root
from wirebell.sources import schemas
from wirebell.sources.sinks import read_or_empty
from wirebell.streaming.common import read_stream, run_available, stream_place


def stream_quiz(spark: SparkSession, source: str, crawl: DataFrame, receipts: DataFrame,
                outbox_path: str, ledger_path: str, checkpoint: str, files_per_trigger: int | None = 1) -> None:
    checkpoint_root(spark)
    # the crawl is static: its narrow log of successful fetches is built once
    log = quiz.fetch_log(crawl).checkpoint(eager=True)

    def batch(df: DataFrame, batch_id: int) -> None:
        # a request delivered twice keeps its first place
        arrivals = df.groupBy(*schemas.REQUESTS.fieldNames()).agg(F.min("stream_pos").alias("stream_pos"))
        links = quiz.request_links(arrivals, crawl, log=log).checkpoint(eager=True)
        articles = quiz.request_articles(links, crawl, log=log).checkpoint(eager=True)
        ledger = read_or_empty(spark, ledger_path, schemas.LEDGER).select("url")
        queued = read_outbox(spark, outbox_path).select(F.col("message_id").alias("url"))
        fresh = articles.join(ledger.unionByName(queued).distinct(), "url", "left_anti")
        first = fresh.groupBy("url").agg(F.min(F.struct("stream_pos", "request_id", "date_label", "fetch_id")).alias("r"))
        unseen = first.select("url", "r.request_id", "r.date_label", "r.fetch_id")
        facts, pairs = quiz.fetch_pairs(crawl, unseen.select("fetch_id"))
        queue_messages(outbox_rows(quiz.quiz_digest(unseen, facts, pairs), "quiz"), outbox_path)
        pending = read_outbox(spark, outbox_path).where(F.col("topic") == "quiz")
        commit_ledger(pending, receipts, ledger_path)

    requests = read_stream(spark, source, schemas.REQUESTS, files_per_trigger)
    run_available(requests.select("*", stream_place().alias("stream_pos")), batch, checkpoint)
