"""Crawled pages: current versions and HTML extraction.

``current_pages`` keeps the latest successful fetch per URL with a grouped
``max_by``; Spark combines re-fetches of a URL on the map side, so a URL fetched
very often still leaves each map task as one row.

Extraction runs the page scanner on small Arrow batches of ``(id, html)``; only
those two columns are selected first, so nothing else travels to Python.  Each
page is scanned once per job even when several results (title, body, blocks)
are needed from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirebell.functions import markup
from wirebell.functions.arrow import map_rows
from wirebell.functions.text import has_marker
from wirebell.functions.time import kst_date


def ok_fetches(crawl: DataFrame) -> DataFrame:
    """Successful fetches: status 200 with a page body."""
    return crawl.where((F.col("status") == 200) & F.col("html").isNotNull())


def current_pages(crawl: DataFrame) -> DataFrame:
    """One row per URL: its successful fetch with the greatest ``(fetched_at, fetch_id)``."""
    latest = ok_fetches(crawl).groupBy("url").agg(
        F.max_by(F.struct("host", "fetch_id", "fetched_at", "html"),
                 F.struct("fetched_at", "fetch_id")).alias("p"))
    return latest.select("url", "p.host", "p.fetch_id", "p.fetched_at", "p.html")


def fetch_html(crawl: DataFrame, fetch_ids: DataFrame) -> DataFrame:
    """``(fetch_id, html)`` of the given successful fetches, one row per fetch.

    The semi-join keeps only the selected fetches (AQE broadcasts the id set
    when it is small).  Dropping repeated log rows then hash-partitions the
    selected pages by ``fetch_id``: only that subset of the crawl moves, and
    the page scans that follow are spread evenly over tasks instead of
    following the crawl's file layout.
    """
    rows = ok_fetches(crawl).select("fetch_id", "html").join(fetch_ids.select("fetch_id").distinct(),
                                                            "fetch_id", "left_semi")
    return rows.dropDuplicates(["fetch_id"])


ANCHOR_SCHEMA = "page_id string, pos int, href string, text string"


def _anchor_columns(pages):
    ids, pos, hrefs, texts = [], [], [], []
    for page_id, html in zip(pages["page_id"].to_pylist(), pages["html"].to_pylist()):
        for p, href, text in markup.scan(html, anchors=True, article=False).anchor_rows():
            ids.append(page_id)
            pos.append(p)
            hrefs.append(href)
            texts.append(text)
    return {"page_id": ids, "pos": pos, "href": hrefs, "text": texts}


def extract_anchors(pages: DataFrame, id_col: str = "url", dedupe: bool = False) -> DataFrame:
    """Every ``<a>`` of every page in document order: ``(id, pos, href, text)``.

    With ``dedupe``, repeated rows of one page id give each anchor once.
    """
    src = pages.select(F.col(id_col).cast("string").alias("page_id"), "html")
    out = map_rows(src, "html", lambda: _anchor_columns, ANCHOR_SCHEMA)
    id_type = pages.schema[id_col].dataType
    out = out.select(F.col("page_id").cast(id_type).alias(id_col), "pos", "href", "text")
    return out.dropDuplicates([id_col, "pos"]) if dedupe else out


ARTICLE_SCHEMA = ("page_id string, title string, container string, content_text string, "
                  "blocks array<struct<pos:int, text:string, inner_html:string>>")


def _article_columns(pages):
    ids, titles, containers, texts, blocks = [], [], [], [], []
    for page_id, html in zip(pages["page_id"].to_pylist(), pages["html"].to_pylist()):
        s = markup.scan(html, anchors=False, article=True)
        name, chosen = s.chosen_container()
        ids.append(page_id)
        titles.append(s.title())
        containers.append(name)
        texts.append(markup.js_trim(chosen.text_value()) if chosen is not None else "")
        blocks.append([{"pos": p, "text": t, "inner_html": h} for p, t, h in s.block_rows()])
    return {"page_id": ids, "title": titles, "container": containers, "content_text": texts, "blocks": blocks}


def article_facts(pages: DataFrame, id_col: str = "url", dedupe: bool = False) -> DataFrame:
    """Per page: title, chosen container, its text, and its ``<strong>`` blocks.

    The title is the first heading's trimmed text (an ``h1`` or an element with
    class ``title``, ``article-title`` or ``headline``), or the ``<title>`` text
    when that is empty.  The container is the first ``<article>`` or element
    with class ``article-content``, ``content``, ``article-body`` or ``text``;
    ``body`` when there is none or its inner HTML is empty.  With ``dedupe``,
    repeated rows of one page id (identical copies) give one result row.
    """
    src = pages.select(F.col(id_col).cast("string").alias("page_id"), "html")
    out = map_rows(src, "html", lambda: _article_columns, ARTICLE_SCHEMA)
    id_type = pages.schema[id_col].dataType
    out = out.select(F.col("page_id").cast(id_type).alias(id_col), "title", "container", "content_text", "blocks")
    return out.dropDuplicates([id_col]) if dedupe else out


def emphasis_blocks(facts: DataFrame, id_col: str = "url") -> DataFrame:
    """One row per block: ``(id, pos, text, inner_html, has_marker)``."""
    return (facts.select(id_col, F.inline("blocks"))
            .withColumn("has_marker", has_marker(F.col("text"))))


def crawl_health(crawl: DataFrame) -> DataFrame:
    """Per host and Korean fetch date: fetches, failures by kind and truncated pages.

    Repeated log rows (same ``fetch_id``) count once.  A page is truncated when
    a successful fetch's HTML does not end with ``</html>`` and white space.
    """
    status = F.col("status")
    ok = (status == 200) & F.col("html").isNotNull()
    # derive what is needed from the body first, so no page body is shuffled
    rows = crawl.select(
        "fetch_id", "host", "fetched_at", "status", ok.alias("ok"),
        (ok & ~F.rtrim(F.col("html"), F.lit(" \t\r\n\f")).endswith("</html>")).alias("truncated"),
        F.when(ok, F.octet_length("html")).alias("page_bytes")).dropDuplicates(["fetch_id"])
    return (rows.groupBy("host", kst_date(F.col("fetched_at")).alias("fetch_date"))
            .agg(F.count("*").alias("n_fetches"),
                 F.count(F.when(F.col("ok"), 1)).alias("n_ok"),
                 F.count(F.when(status == 404, 1)).alias("n_not_found"),
                 F.count(F.when((status >= 500) & (status <= 599), 1)).alias("n_server_error"),
                 F.count(F.when(status.isNull(), 1)).alias("n_timeout"),
                 F.count(F.when(F.col("truncated"), 1)).alias("n_truncated"),
                 F.max("page_bytes").alias("max_page_bytes")))


def fetch_index(crawl: DataFrame) -> DataFrame:
    """One narrow row per fetch: what page lookups need, without the page body.

    ``has_body`` and ``body_bytes`` are derived from the body once here, so a
    job that looks pages up by URL and time can read this table instead of the
    crawl's body column.  Repeated log rows of a fetch collapse to one.
    """
    return (crawl.select("fetch_id", "url", "host", "fetched_at", "status",
                         F.col("html").isNotNull().alias("has_body"),
                         F.octet_length("html").alias("body_bytes"))
            .dropDuplicates(["fetch_id"]))


def crawl_retries(crawl: DataFrame, search_urls: DataFrame) -> DataFrame:
    """Per article URL: failed fetches before the first success, and the delay they caused.

    Search pages are left out.  A URL that never succeeded counts all its
    fetches and has no delay.
    """
    ok = (F.col("status") == 200) & F.col("html").isNotNull()
    fetches = (crawl.select("fetch_id", "url", F.coalesce(ok, F.lit(False)).alias("ok"),
                            F.struct("fetched_at", "fetch_id").alias("turn")).dropDuplicates(["fetch_id"])
               .join(search_urls, F.col("url") == F.col("search_url"), "left_anti"))
    first = fetches.groupBy("url").agg(F.min(F.when(F.col("ok"), F.col("turn"))).alias("success"))
    early = F.col("success").isNull() | (F.col("turn") < F.col("success"))
    failed = (fetches.where(~F.col("ok")).join(first, "url").where(early)
              .groupBy("url").agg(F.count("*").alias("n_failed"), F.min("turn")["fetched_at"].alias("failed_at")))
    delay = (F.unix_micros("success.fetched_at") - F.unix_micros("failed_at")) / 1e6
    return first.join(failed, "url", "left").select(
        "url", F.coalesce("n_failed", F.lit(0)).cast("long").alias("n_failed"),
        F.col("success.fetched_at").alias("first_success_at"),
        F.when(F.col("success").isNotNull(), F.coalesce(delay, F.lit(0.0))).alias("delay_seconds"))
