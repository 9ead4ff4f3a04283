"""Quiz-answer extraction: requests, links, articles, tokens and pairs.

A request names a site's search page and a date.  Its article is found the
way a reader would at request time: the search page as last fetched by then,
the first link whose text holds the quiz keyword and the date label, and the
article page as last fetched by then.  Pages are scanned once per distinct
fetch, however many requests share it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirebell.functions.text import (QUIZ_KEYWORD, TITLE_STOP_WORDS, contains_any, has_marker,
                                     remove_first_marker, strip, utf16_length)
from wirebell.functions.time import kst_date, month_day_label
from wirebell.operators import pages as page_ops
from wirebell.operators.asof import asof_latest
from wirebell.session import checkpoint_root

DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Repeated deliveries of a request are identical rows; keep one of each.

    A distinct over all columns is a hash aggregation with map-side combine.
    """
    return requests.distinct()


def request_dates(requests: DataFrame) -> DataFrame:
    """Adds ``target_date``, ``date_label`` and ``fallback``.

    ``date_arg`` is used when it is exactly ``YYYY-MM-DD`` and a real date;
    anything else falls back to the request's own date in Korea.
    """
    parsed = F.when(F.col("date_arg").rlike(DATE_SHAPE), F.try_to_date(F.col("date_arg"), "yyyy-MM-dd"))
    target = F.coalesce(parsed, kst_date(F.col("requested_at")))
    return (requests.withColumn("target_date", target)
            .withColumn("date_label", month_day_label(F.col("target_date")))
            .withColumn("fallback", parsed.isNull()))


def keyword_anchors(anchors: DataFrame, keyword: str = QUIZ_KEYWORD) -> DataFrame:
    """Anchors whose text contains the keyword and whose href is present and non-empty."""
    return anchors.where(F.col("text").contains(keyword) & F.col("href").isNotNull() & (F.col("href") != ""))


def resolve_link(href: Column, base_url: Column) -> Column:
    """An href starting with ``http`` is kept; any other is appended to the base URL."""
    return F.when(href.startswith("http"), href).otherwise(F.concat(base_url, href))


# a month-day run in link text; any label "M월 d일" inside the text lies in one
LABEL_RUN = r"([0-9]+)월 ([0-9]+)일"


def contained_labels(text: Column) -> Column:
    """Every month-day label that occurs in ``text`` as a substring.

    A label ``M월 d일`` occurs exactly where a run ``<digits>월 <digits>일``
    ends with it: the day is the run's whole day number and ``M`` is a suffix
    of its month digits, so ``11월 5일`` contains both ``11월 5일`` and
    ``1월 5일``.
    """
    runs = F.regexp_extract_all(text, F.lit(LABEL_RUN), 0)

    def labels_of(run):
        month = F.regexp_extract(run, r"^([0-9]+)월", 1)
        day = F.regexp_extract(run, r" ([0-9]+)일$", 1)
        return F.transform(F.sequence(F.lit(1), F.length(month)),
                           lambda k: F.concat(F.substring(month, -k, k), F.lit("월 "), day, F.lit("일")))

    return F.array_distinct(F.flatten(F.transform(runs, labels_of)))


def fetch_log(crawl: DataFrame) -> DataFrame:
    """``(url, fetched_at, fetch_id)`` of every successful fetch.

    Testing for a page body reads the body column, so a job that looks pages up
    more than once should build this narrow log once and pass it along.
    """
    return page_ops.ok_fetches(crawl).select("url", "fetched_at", "fetch_id")


def fetch_log_with_search_pages(crawl: DataFrame, requests: DataFrame) -> DataFrame:
    """One scan of the crawl: every successful fetch, with its body only for search pages.

    Columns ``url``, ``fetched_at``, ``fetch_id`` and ``search_html`` (null
    unless the URL is some request's search page).  Stored once, it serves as
    the fetch log of both lookups and as the source of the search pages, so
    the page bodies of the crawl are read once for both.
    """
    search_urls = requests.select(F.col("search_url").alias("url")).distinct().withColumn("_search", F.lit(True))
    return (page_ops.ok_fetches(crawl).select("url", "fetched_at", "fetch_id", "html")
            .join(search_urls, "url", "left")
            .select("url", "fetched_at", "fetch_id", F.when(F.col("_search"), F.col("html")).alias("search_html")))


def request_links(requests: DataFrame, crawl: DataFrame, keyword: str = QUIZ_KEYWORD,
                  log: DataFrame | None = None, search_pages: DataFrame | None = None) -> DataFrame:
    """Per request: the first matching link on the search page as of request time.

    ``log`` and ``search_pages`` (``fetch_id``, ``html``) may be passed in when
    they were built once already (see ``fetch_log_with_search_pages``).

    Columns: request fields, ``date_label``, ``search_fetch_id``, ``pos``,
    ``href``, ``text``, ``link_url`` and ``reason`` (``ok``, ``no_search_page``
    or ``no_link``).  Labels match by substring, so ``1월 5일`` also matches
    inside ``11월 5일``; the match is an equi-join on the labels each anchor
    contains (``contained_labels``).
    """
    reqs = request_dates(distinct_requests(requests))
    log = log if log is not None else fetch_log(crawl)
    searched = asof_latest(reqs, log, "search_url", "requested_at",
                           "url", "fetched_at", ["fetched_at", "fetch_id"], "search")
    searched = searched.withColumn("search_fetch_id", F.col("search.fetch_id")).drop("search")
    # scan every successful fetch of a requested search page; that set does not
    # depend on the as-of match, so the match is computed only once
    if search_pages is None:
        search_urls = reqs.select(F.col("search_url").alias("url")).distinct()
        search_pages = (page_ops.ok_fetches(crawl).join(search_urls, "url", "left_semi")
                        .select("fetch_id", "html"))
    pages = search_pages.select("fetch_id", "html").dropDuplicates(["fetch_id"])
    # each keyword anchor once per label it contains, so a request meets only
    # the anchors that carry its label (an equi-join, not all anchors of the page)
    anchors = keyword_anchors(page_ops.extract_anchors(pages, "fetch_id"), keyword).select(
        F.col("fetch_id").alias("a_fetch_id"), F.col("pos").alias("a_pos"),
        F.col("href").alias("a_href"), F.col("text").alias("a_text"),
        F.explode(contained_labels(F.col("text"))).alias("a_label"))
    cond = (F.col("search_fetch_id") == F.col("a_fetch_id")) & (F.col("date_label") == F.col("a_label"))
    cand = searched.join(anchors, cond, "left")
    first = F.min(F.when(F.col("a_pos").isNotNull(), F.struct("a_pos", "a_href", "a_text"))).alias("first")
    keep = [c for c in searched.columns if c != "request_id"]
    chosen = cand.groupBy("request_id").agg(*[F.first(c).alias(c) for c in keep], first)
    reason = (F.when(F.col("search_fetch_id").isNull(), "no_search_page")
               .when(F.col("first").isNull(), "no_link").otherwise("ok"))
    return chosen.select(
        *[F.col(c) for c in searched.columns],
        F.col("first.a_pos").alias("pos"), F.col("first.a_href").alias("href"), F.col("first.a_text").alias("text"),
        F.when(F.col("first").isNotNull(), resolve_link(F.col("first.a_href"), F.col("base_url"))).alias("link_url"),
        reason.alias("reason"))


def request_articles(links: DataFrame, crawl: DataFrame, log: DataFrame | None = None) -> DataFrame:
    """Requests whose link has an article fetch at or before request time.

    Adds ``url`` (the link), ``fetch_id`` and ``fetched_at`` of the latest such
    fetch.  No other link is tried when it is missing.  The as-of join reads
    ``links`` in two branches, so pass a stored (checkpointed) copy when the
    links are expensive to recompute.
    """
    ok = links.where(F.col("reason") == "ok")
    found = asof_latest(ok, log if log is not None else fetch_log(crawl), "link_url", "requested_at",
                        "url", "fetched_at", ["fetched_at", "fetch_id"], "article")
    return (found.where(F.col("article").isNotNull())
            .withColumn("url", F.col("link_url"))
            .withColumn("fetch_id", F.col("article.fetch_id"))
            .withColumn("fetched_at", F.col("article.fetched_at"))
            .drop("article"))


def ambiguous_links(links: DataFrame) -> DataFrame:
    """Chosen links whose every label occurrence is preceded by a digit."""
    ok = links.where(F.col("reason") == "ok")
    unprefixed = F.expr(r"regexp_count(text, concat('(?<![0-9])\\Q', date_label, '\\E'))")
    return ok.where(unprefixed == 0).select("request_id", "date_label", "text", "link_url")


def unseen_articles(articles: DataFrame, ledger: DataFrame) -> DataFrame:
    """Articles not in the ledger, one request per URL (earliest, then smallest id).

    The grouped ``min`` is partial-aggregated, so many requests for one URL
    collapse on the map side.
    """
    fresh = articles.join(ledger.select("url").distinct(), "url", "left_anti")
    first = fresh.groupBy("url").agg(
        F.min(F.struct("requested_at", "request_id", "date_label", "fetch_id")).alias("r"))
    return first.select("url", "r.request_id", "r.date_label", "r.fetch_id")


BR_SPLIT = r"(?i)<br\s*/?>"


def block_tokens(blocks: DataFrame, id_col: str = "url") -> DataFrame:
    """Split blocks into parts and classify them; unclassified parts are dropped.

    A block whose text holds an answer marker is split at ``<br>`` in its inner
    HTML and each part loses its tags (entities stay escaped); any other block
    is one part, its decoded text.  Parts with a marker are answers whose value
    follows the first marker; other parts longer than two UTF-16 units and free
    of the stop words are titles.
    """
    parts = (F.when(F.col("has_marker"),
                    F.transform(F.split(F.col("inner_html"), BR_SPLIT),
                                lambda p: strip(F.regexp_replace(p, "<[^>]*>", ""))))
              .otherwise(F.array(F.col("text"))))
    tokens = blocks.select(id_col, "pos", F.posexplode(parts).alias("part", "token"))
    token = F.col("token")
    answer = has_marker(token)
    title = (utf16_length(token) > 2) & ~contains_any(token, TITLE_STOP_WORDS)
    kind = F.when(answer, "answer").when(title, "title")
    value = F.when(answer, strip(remove_first_marker(token))).otherwise(token)
    return (tokens.select(id_col, "pos", F.col("part").cast("int").alias("part"),
                          kind.alias("kind"), value.alias("value"))
            .where(F.col("kind").isNotNull()))


def page_pairs(tokens: DataFrame, id_col: str = "url") -> DataFrame:
    """Pair each non-empty answer with the title right before it, numbered from 1.

    With noise and empty answers removed, a title is pending exactly when the
    previous token is a title; so a title is used at most once and a later
    title replaces an unused one.
    """
    usable = tokens.where(~((F.col("kind") == "answer") & (F.col("value") == "")))
    w = Window.partitionBy(id_col).orderBy("pos", "part")
    marked = usable.select("*", F.lag("kind").over(w).alias("prev_kind"), F.lag("value").over(w).alias("prev_value"))
    pairs = marked.where((F.col("kind") == "answer") & (F.col("prev_kind") == "title"))
    return pairs.select(id_col, F.row_number().over(w).cast("int").alias("pair_no"),
                        F.col("prev_value").alias("title"), F.col("value").alias("answer"))


def fetch_pairs(crawl: DataFrame, fetch_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scan the given fetches once: ``(facts by fetch_id, pairs by fetch_id)``."""
    checkpoint_root(crawl.sparkSession)
    # both results read the facts, so a stored copy keeps pages from being scanned twice
    facts = page_ops.article_facts(page_ops.fetch_html(crawl, fetch_ids), "fetch_id").select(
        "fetch_id", "title", "blocks").checkpoint(eager=True)
    pairs = page_pairs(block_tokens(page_ops.emphasis_blocks(facts, "fetch_id"), "fetch_id"), "fetch_id")
    return facts, pairs


# Digest wording of the quiz notification.
QUIZ_TITLE_PREFIX = "🎯 **"
QUIZ_LINK_PREFIX = "**\n🔗 "
QUIZ_DATE_PREFIX = "\n\n📅 **"
QUIZ_DATE_SUFFIX = " 토스 행운퀴즈 정답**\n\n"
QUIZ_NOT_FOUND = "❌ 정답을 찾을 수 없습니다.\n"


def quiz_digest(unseen: DataFrame, facts: DataFrame, pairs: DataFrame) -> DataFrame:
    """One message per unseen article: title, link, date heading and numbered pairs.

    An article's pairs are bounded by its page, so gathering them in one array
    per article is bounded.
    """
    per_fetch = pairs.groupBy("fetch_id").agg(
        F.array_sort(F.collect_list(F.struct("pair_no", "title", "answer"))).alias("pairs"))
    joined = (unseen.join(facts.select("fetch_id", "title"), "fetch_id", "left")
              .join(per_fetch, "fetch_id", "left"))
    items = F.coalesce(F.col("pairs"), F.array())
    lines = F.transform(items, lambda p: F.concat(
        F.lit("**"), p["pair_no"].cast("string"), F.lit(". "), p["title"], F.lit("**\n└ "), p["answer"], F.lit("\n\n")))
    body = F.when(F.size(items) > 0, F.array_join(lines, "")).otherwise(F.lit(QUIZ_NOT_FOUND))
    content = F.concat(F.lit(QUIZ_TITLE_PREFIX), F.coalesce(F.col("title"), F.lit("")), F.lit(QUIZ_LINK_PREFIX),
                       F.col("url"), F.lit(QUIZ_DATE_PREFIX), F.col("date_label"), F.lit(QUIZ_DATE_SUFFIX), body)
    return joined.select(F.col("url").alias("message_id"), "date_label",
                         F.size(items).cast("int").alias("n_pairs"), content.alias("content"))


def changed_articles(crawl: DataFrame, ledger: DataFrame) -> DataFrame:
    """``(url, old_id, new_id)``: the fetch before delivery and the latest one, of articles fetched again since."""
    delivered = ledger.groupBy("url").agg(F.min("processed_at").alias("delivered_at"))
    turn = F.struct("fetched_at", "fetch_id")
    ends = (page_ops.ok_fetches(crawl).select("url", "fetched_at", "fetch_id").join(delivered, "url").groupBy("url").agg(
        F.max(F.when(F.col("fetched_at") <= F.col("delivered_at"), turn))["fetch_id"].alias("old_id"),
        F.max(turn)["fetch_id"].alias("new_id")))
    return ends.where(F.col("old_id") != F.col("new_id"))


def answer_corrections(changed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Answers of the new page that the old page lacks, with the old page's answers to the same title."""
    side = lambda name: changed.select("url", F.col(name).alias("fetch_id")).join(pairs, "fetch_id")
    old = side("old_id").groupBy("url", "title").agg(F.array_sort(F.collect_set("answer")).alias("old_answers"))
    new = side("new_id").select("url", "title", "answer").distinct()
    both = new.join(old, ["url", "title"], "left").withColumn(
        "old_answers", F.coalesce("old_answers", F.array().cast("array<string>")))
    change = F.when(F.size("old_answers") == 0, "added").otherwise("changed")
    return (both.where(~F.array_contains("old_answers", F.col("answer")))
            .select("url", "title", "answer", change.alias("change"), "old_answers"))


def plain(text: Column) -> Column:
    """Text with the escapes of markup undone and every run of white space as one space."""
    for name, character in (("&lt;", "<"), ("&gt;", ">"), ("&nbsp;", "\u00a0"), ("&amp;", "&")):
        text = F.replace(text, F.lit(name), F.lit(character))
    return F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def daily_answers(pairs: DataFrame, crawl: DataFrame) -> DataFrame:
    """Per day and question, the answer that most hosts give; on a tie the smallest.

    An article belongs to the Korean date of its first successful fetch.
    """
    seen = page_ops.ok_fetches(crawl).groupBy("url").agg(
        kst_date(F.min("fetched_at")).alias("quiz_date"),
        F.max_by("host", F.struct("fetched_at", "fetch_id")).alias("host"))
    given = (pairs.select("url", plain(F.col("title")).alias("title"), plain(F.col("answer")).alias("answer"))
             .where("title <> '' and answer <> ''").join(seen, "url")
             .select("quiz_date", "title", "answer", "host").distinct())
    support = given.groupBy("quiz_date", "title", "answer").agg(F.count("*").alias("n"))
    return support.groupBy("quiz_date", "title").agg(
        F.min_by("answer", F.struct(-F.col("n"), "answer")).alias("answer"),
        F.max("n").alias("n_hosts"), F.count("*").alias("n_answers"))
