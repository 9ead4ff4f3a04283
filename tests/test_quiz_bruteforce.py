"""Extraction jobs against plain-Python brute force over the crawl at sf0.01, sf0.1 and the odd tables.

The brute force is written independently of the jobs: regular expressions for
anchors on well-formed pages, a linear scan for "latest fetch at or before",
and a sequential title/answer fold over each page's blocks.
"""

import datetime as dt
import html as htmllib
import re

import pandas as pd
import pytest

from tests.compare import data_dir
from wirebell.plans import quiz as quiz_plans

SPACE = "\t\n\x0b\x0c\r \xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000\ufeff"
KEYWORD = "토스 행운퀴즈 정답"
ANCHOR = re.compile(r"<a\b([^>]*)>(.*?)</a>", re.S)
HREF = re.compile(r"""\bhref\s*=\s*(?:"([^"]*)"|'([^']*)')""")


def regex_anchors(page):
    out = []
    for m in ANCHOR.finditer(page):
        h = HREF.search(m.group(1))
        href = None if h is None else htmllib.unescape(h.group(1) if h.group(1) is not None else h.group(2))
        text = htmllib.unescape(re.sub(r"<[^>]*>", "", m.group(2))).strip(SPACE)
        out.append((href, text))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def sf(request):
    return request.param


@pytest.fixture(scope="module")
def crawl(sf):
    df = pd.read_parquet(f"{data_dir(sf)}/crawl.parquet")
    return df[(df.status == 200) & df.html.notna()].drop_duplicates("fetch_id")


def test_anchors_match_regex_on_whole_pages(spark, crawl, sf):
    latest = crawl.sort_values(["fetched_at", "fetch_id"]).groupby("url").tail(1)
    whole = latest[latest.html.str.rstrip().str.endswith("</html>") & ~latest.html.str.contains("<a[^>]*<a", regex=True)]
    want = {(u, i, h, t) for u, page in zip(whole.url, whole.html) for i, (h, t) in enumerate(regex_anchors(page))}
    got_df = quiz_plans.extract_anchors(spark, data_dir(sf))
    urls = set(whole.url)
    got = {(r["page_url"], r["pos"], r["href"], r["text"]) for r in got_df.collect() if r["page_url"] in urls}
    assert got == want


def kst_date(ts):
    return (ts + pd.Timedelta(hours=9)).date()


def target(arg, ts):
    if arg is not None and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", arg):
        try:
            return dt.date.fromisoformat(arg)
        except ValueError:
            pass
    return kst_date(ts)


def latest_at_or_before(fetches, url, ts):
    rows = fetches.get(url)
    best = None
    for fetched_at, fetch_id, page in rows or ():
        if fetched_at <= ts and (best is None or (fetched_at, fetch_id) > best[:2]):
            best = (fetched_at, fetch_id, page)
    return best


def test_request_links_and_articles_match_linear_scan(spark, crawl, sf):
    reqs = pd.read_parquet(f"{data_dir(sf)}/requests.parquet").drop_duplicates("request_id")
    fetches = {}
    for u, fa, fid, page in zip(crawl.url, crawl.fetched_at, crawl.fetch_id, crawl.html):
        fetches.setdefault(u, []).append((fa, fid, page))
    want_links, want_articles = {}, {}
    for r in reqs.itertuples():
        d = target(r.date_arg, r.requested_at)
        label = f"{d.month}월 {d.day}일"
        search = latest_at_or_before(fetches, r.search_url, r.requested_at)
        if search is None:
            want_links[r.request_id] = (label, None, "no_search_page")
            continue
        link = None
        for href, text in regex_anchors(search[2]):
            if KEYWORD in text and label in text and href:
                link = href if href.startswith("http") else r.base_url + href
                break
        want_links[r.request_id] = (label, link, "ok" if link else "no_link")
        if link:
            art = latest_at_or_before(fetches, link, r.requested_at)
            if art is not None:
                want_articles[r.request_id] = (label, link, art[1])
    got = {r["request_id"]: (r["date_label"], r["link_url"], r["reason"])
           for r in quiz_plans.request_links(spark, data_dir(sf)).collect()}
    assert got == want_links
    got_a = {r["request_id"]: (r["date_label"], r["url"], r["fetch_id"])
             for r in quiz_plans.request_articles(spark, data_dir(sf)).collect()}
    assert got_a == want_articles


MARKERS = ("정답 -", "정답:")
STOP = ("정답", "토스", "■", "bnt뉴스")


def utf16_len(s):
    return len(s.encode("utf-16-le")) // 2


def fold_pairs(blocks):
    """Sequential fold over one page's blocks with a single pending title."""
    pairs, pending = [], ""
    for text, inner in blocks:
        if any(m in text for m in MARKERS):
            for part in re.split(r"<br\s*/?>", inner, flags=re.I):
                clean = re.sub(r"<[^>]*>", "", part).strip(SPACE)
                if any(m in clean for m in MARKERS):
                    answer = re.sub(rf"정답[{SPACE}]*[-:][{SPACE}]*", "", clean, count=1).strip(SPACE)
                    if pending and answer:
                        pairs.append((pending, answer))
                        pending = ""
                elif clean and utf16_len(clean) > 2 and not any(w in clean for w in STOP):
                    pending = clean
        elif utf16_len(text) > 2 and not any(w in text for w in STOP):
            pending = text
    return pairs


def test_page_pairs_equal_sequential_fold(spark, sf):
    from wirebell.operators import pages as page_ops
    tables_dir = data_dir(sf)
    facts = page_ops.article_facts(quiz_plans.current_pages(spark, tables_dir), "url")
    blocks = {}
    for r in page_ops.emphasis_blocks(facts, "url").collect():
        blocks.setdefault(r["url"], []).append((r["pos"], r["text"], r["inner_html"]))
    want = set()
    for url, bl in blocks.items():
        for n, (t, a) in enumerate(fold_pairs([(t, h) for _p, t, h in sorted(bl)]), start=1):
            want.add((url, n, t, a))
    got = {(r["url"], r["pair_no"], r["title"], r["answer"]) for r in quiz_plans.page_pairs(spark, tables_dir).collect()}
    assert got == want and len(want) > 100
