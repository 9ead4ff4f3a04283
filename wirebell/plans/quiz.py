"""Quiz jobs: current pages, extraction, link resolution, digests, outbox and ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirebell.operators import delivery, pages as page_ops, quiz, replay
from wirebell.operators.outbox import outbox_rows, queue_messages, read_outbox
from wirebell.session import checkpoint_root, scratch_path
from wirebell.sources import tables
from wirebell.sources.schemas import LEDGER
from wirebell.sources.sinks import append_new, read_or_empty


def current_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current page per URL: its latest successful fetch."""
    return page_ops.current_pages(tables.read_crawl(spark, tables_dir))


def crawl_ingest(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the current-page table (latest successful fetch per URL) to a new folder.

    Returns the table read back; an existing target is an error.
    """
    target = target or scratch_path(spark, "pages")
    current_pages(spark, tables_dir).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select("url", "host", "fetch_id", "fetched_at", "html")


def extract_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link anchor of every current page in document order, with href and visible text."""
    pages = current_pages(spark, tables_dir)
    return page_ops.extract_anchors(pages, "url").select(F.col("url").alias("page_url"), "pos", "href", "text")


def keyword_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anchors whose text holds the quiz keyword and whose href is present and non-empty."""
    return quiz.keyword_anchors(extract_anchors(spark, tables_dir))


def _facts(spark, tables_dir):
    return page_ops.article_facts(current_pages(spark, tables_dir), "url")


def article_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current page's article title: the first heading's text, else the document title."""
    return _facts(spark, tables_dir).select("url", "title")


def article_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current page's article container (or body) and its text."""
    return _facts(spark, tables_dir).select("url", "container", "content_text")


def emphasis_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every <strong> block inside each current page's article container, with its text and marker flag."""
    return page_ops.emphasis_blocks(_facts(spark, tables_dir), "url").select("url", "pos", "text", "has_marker")


def block_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks split into parts and classified as quiz titles or answers; other parts are dropped."""
    return quiz.block_tokens(page_ops.emphasis_blocks(_facts(spark, tables_dir), "url"), "url")


def page_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title/answer pairs of each current page, numbered from 1 in page order."""
    return quiz.page_pairs(block_tokens(spark, tables_dir), "url")


def request_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's target date (its date argument, or its own date in Korea) and month-day label."""
    reqs = quiz.request_dates(quiz.distinct_requests(tables.read_requests(spark, tables_dir)))
    return reqs.select("request_id", "target_date", "date_label", "fallback")


def _links(spark, tables_dir):
    return quiz.request_links(tables.read_requests(spark, tables_dir), tables.read_crawl(spark, tables_dir))


def request_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's chosen article link on its search page as of request time, with the reason when none."""
    return _links(spark, tables_dir).select("request_id", "date_label", "link_url", "reason")


def ambiguous_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose link matched the date label only inside a longer label (1월 5일 inside 11월 5일)."""
    return quiz.ambiguous_links(_links(spark, tables_dir))


def resolved_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request-to-article resolution, checkpointed to the shared checkpoint folder.

    Pair extraction and digests read it twice (to pick the fetches to scan and
    to join the results back), so it is computed once and its lineage cut.
    """
    checkpoint_root(spark)
    crawl = tables.read_crawl(spark, tables_dir)
    requests = tables.read_requests(spark, tables_dir)
    # one scan of the crawl stores the narrow log of successful fetches, which
    # both lookups (search page, then article) use, with the bodies of the
    # requested search pages only
    scanned = quiz.fetch_log_with_search_pages(crawl, requests).checkpoint(eager=True)
    log = scanned.select("url", "fetched_at", "fetch_id")
    search_pages = scanned.where(F.col("search_html").isNotNull()).select("fetch_id", F.col("search_html").alias("html"))
    # the as-of join reads its left side in two branches; a stored copy keeps
    # the page scan behind the links from running twice
    links = quiz.request_links(requests, crawl, log=log, search_pages=search_pages).checkpoint(eager=True)
    return quiz.request_articles(links, crawl, log=log).checkpoint(eager=True)


def _articles(spark, tables_dir):
    return resolved_articles(spark, tables_dir)


def request_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose link has an article fetch at or before request time, with that fetch."""
    return _articles(spark, tables_dir).select("request_id", "date_label", "url", "fetch_id", "fetched_at")


def quiz_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of every request's article, extracted from the fetch seen at request time."""
    crawl = tables.read_crawl(spark, tables_dir)
    articles = resolved_articles(spark, tables_dir)
    _facts, pairs = quiz.fetch_pairs(crawl, articles.select("fetch_id"))
    return (articles.select("request_id", "url", "fetch_id").join(pairs, "fetch_id")
            .select("request_id", "url", "pair_no", "title", "answer"))


def _unseen(spark, tables_dir, ledger_path=None):
    ledger = (read_or_empty(spark, ledger_path, LEDGER) if ledger_path else tables.read_ledger(spark, tables_dir))
    return quiz.unseen_articles(resolved_articles(spark, tables_dir), ledger)


def unseen_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles not yet in the ledger, one request per URL (the earliest)."""
    return _unseen(spark, tables_dir)


def _digests(spark, tables_dir, unseen=None):
    unseen = unseen if unseen is not None else _unseen(spark, tables_dir)
    facts, pairs = quiz.fetch_pairs(tables.read_crawl(spark, tables_dir), unseen.select("fetch_id"))
    return quiz.quiz_digest(unseen, facts, pairs)


def quiz_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rendered message per unseen article: title, link, date heading and numbered pairs."""
    return _digests(spark, tables_dir)


def quiz_notify(spark: SparkSession, tables_dir: str, outbox_path: str | None = None,
                ledger_path: str | None = None) -> DataFrame:
    """Queue a digest for every article not yet delivered; returns the quiz outbox.

    Delivered articles are those in the ledger at ``ledger_path``, or in the
    ledger table when no path is given.  They are left out before any page is
    scanned.
    """
    outbox_path = outbox_path or scratch_path(spark, "outbox")
    unseen = _unseen(spark, tables_dir, ledger_path)
    queue_messages(outbox_rows(_digests(spark, tables_dir, unseen), "quiz"), outbox_path)
    return read_outbox(spark, outbox_path).where(F.col("topic") == "quiz")


def commit_ledger(queued: DataFrame, receipts: DataFrame, ledger_path: str) -> DataFrame:
    """Append a ledger row for every queued quiz message a send acknowledged.

    ``processed_at`` is the first successful send.  Returns the appended rows;
    a failed write raises.
    """
    acked = delivery.acknowledged_messages(receipts).where(F.col("topic") == "quiz")
    rows = queued.join(acked, "message_id").select(
        F.col("message_id").alias("url"), "date_label", F.col("first_success_at").alias("processed_at"))
    return append_new(rows, ledger_path, ["url"], LEDGER)


def ledger_commit(spark: SparkSession, tables_dir: str, ledger_path: str | None = None,
                  outbox_path: str | None = None) -> DataFrame:
    """Run the quiz notification job, then record acknowledged messages in the ledger.

    A new ledger table starts as a copy of the given ledger; the returned rows
    are the ones this run appended.
    """
    ledger_path = ledger_path or scratch_path(spark, "ledger")
    outbox_path = outbox_path or scratch_path(spark, "outbox")
    if read_or_empty(spark, ledger_path, LEDGER).isEmpty():
        tables.read_ledger(spark, tables_dir).write.mode("append").parquet(ledger_path)
    queued = quiz_notify(spark, tables_dir, outbox_path, ledger_path)
    return commit_ledger(queued, tables.read_receipts(spark, tables_dir), ledger_path)


def crawl_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch outcomes per host and day, to watch failing or skewed hosts."""
    return page_ops.crawl_health(tables.read_crawl(spark, tables_dir))


def fetch_index(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the narrow per-fetch index of the crawl to a new folder and return it read back."""
    target = target or scratch_path(spark, "fetch_index")
    page_ops.fetch_index(tables.read_crawl(spark, tables_dir)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select("fetch_id", "url", "host", "fetched_at", "status",
                                             "has_body", "body_bytes")


def crawl_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per article URL: failures before the first successful fetch and the delay they caused."""
    searches = tables.read_requests(spark, tables_dir).select("search_url").distinct()
    return page_ops.crawl_retries(tables.read_crawl(spark, tables_dir), searches)


def answer_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers added or changed on an article after it was delivered."""
    checkpoint_root(spark)
    crawl = tables.read_crawl(spark, tables_dir)
    changed = quiz.changed_articles(crawl, tables.read_ledger(spark, tables_dir)).checkpoint(eager=True)
    _, pairs = quiz.fetch_pairs(crawl, changed.select(F.explode(F.array("old_id", "new_id")).alias("fetch_id")))
    return quiz.answer_corrections(changed, pairs)


def daily_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One answer sheet per day from all sites' articles."""
    return quiz.daily_answers(page_pairs(spark, tables_dir), tables.read_crawl(spark, tables_dir))


def quiz_replay(spark: SparkSession, tables_dir: str, ledger_path: str | None = None) -> DataFrame:
    """The outcome of every request, had they all run in time order against one ledger.

    Writes the ledger as the last request leaves it to a new folder.
    """
    ledger_path = ledger_path or scratch_path(spark, "replayed_ledger")
    ledger = tables.read_ledger(spark, tables_dir)
    outcomes = replay.replay(tables.read_requests(spark, tables_dir), resolved_articles(spark, tables_dir), ledger,
                             tables.read_receipts(spark, tables_dir)).checkpoint(eager=True)
    sent = outcomes.where("outcome = 'sent'").select("url", "date_label", F.col("requested_at").alias("processed_at"))
    ledger.unionByName(sent).write.mode("errorifexists").parquet(ledger_path)
    return outcomes.select("request_id", "url", "outcome", "send_no")
