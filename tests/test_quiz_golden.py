"""Hand-worked extraction cases: pairs, selectors, links, dates and digests."""

import datetime as dt

import pytest

from wirebell.functions.time import kst_clock_text
from wirebell.operators import pages as page_ops
from wirebell.operators import quiz
from wirebell.operators.screen import match_line

# made-up quiz blocks for the test
PAIR_CASES = {
    "separate_blocks": ("<strong>과일 퀴즈</strong><strong>정답 - 사과</strong>", [("과일 퀴즈", "사과")]),
    "br_split_block": ("<strong>과일 퀴즈<br />정답: 사과, 배</strong>", [("과일 퀴즈", "사과, 배")]),
    "later_title_wins": ("<strong>첫 문제</strong><strong>둘째 문제</strong><strong>정답: 가</strong>", [("둘째 문제", "가")]),
    "title_used_once": ("<strong>첫 문제<br>정답: 가<br>정답: 나</strong>", [("첫 문제", "가")]),
    "empty_answer_keeps_title": ("<strong>첫 문제<br>정답 -<br>정답: 나</strong>", [("첫 문제", "나")]),
    "noise_blocks_skipped": ("<strong>첫 문제</strong><strong>■ 안내문</strong><strong>토스 소식</strong>"
           "<strong>bnt뉴스 기자</strong><strong>가나</strong><strong>정답: 가</strong>", [("첫 문제", "가")]),
    "answer_without_title": ("<strong>정답: 가</strong>", []),
    "text_before_marker_kept": ("<strong>첫 문제<br>오늘의 정답 - 가 정답: 나</strong>", [("첫 문제", "오늘의 가 정답: 나")]),
    "near_miss_markers": ("<strong>첫 문제</strong><strong>정답 : 가</strong><strong>정답-나</strong>", []),
    "br_in_plain_block": ("<strong>첫 줄<br>둘째 줄</strong><strong>정답: 가</strong>", [("첫 줄둘째 줄", "가")]),
    "entities_per_form": ("<strong>A&amp;B 퀴즈</strong><strong>정답: C&amp;D</strong>", [("A&B 퀴즈", "C&amp;D")]),
    "emoji_title": ("<strong>😀😀</strong><strong>정답: 가</strong>", [("😀😀", "가")]),
    "bold_is_not_strong": ("<b>첫 문제</b><b>정답: 가</b>", []),
    # NBSP and tab padding around a non-marker title are trimmed
    "nbsp_and_tab_padding": ("<strong>\u00a0\t셋째 문제\u00a0</strong><strong>정답: 다</strong>", [("셋째 문제", "다")]),
    # an empty answer leaves the pending title for the next answer
    "empty_answer_block": ("<strong>넷째 문제</strong><strong>정답: </strong><strong>정답: 라</strong>", [("넷째 문제", "라")]),
}


def pages_df(spark, items):
    return spark.createDataFrame(items, "url string, html string")


def pairs_for(spark, html):
    facts = page_ops.article_facts(pages_df(spark, [("u", html)]), "url")
    tokens = quiz.block_tokens(page_ops.emphasis_blocks(facts, "url"), "url")
    return [(r["title"], r["answer"]) for r in quiz.page_pairs(tokens, "url").orderBy("pair_no").collect()]


@pytest.mark.parametrize("name", sorted(PAIR_CASES))
def test_golden_pairs(spark, name):
    html, expected = PAIR_CASES[name]
    assert pairs_for(spark, f"<html><body>{html}</body></html>") == expected


SELECTOR_CASES = [
    ('<p class="x headline">A</p><h1>B</h1>', "title", "A"),
    ("<title>T</title><h1> </h1><p class=\"title\">B</p>", "title", "T"),
    ('<div class="text"><div>A</div>B</div><article>C</article>', "content_text", "AB"),
    ('<div class="text"><div>A</div>B</div><article>C</article>', "container", "div"),
    ("<body><article></article><p>A</p></body>", "container", "body"),
    ("<body><article> </article><p>A</p></body>", "container", "article"),
    ("<body><p>x</p></body>", "title", ""),
]


@pytest.mark.parametrize("html,field,expected", SELECTOR_CASES)
def test_selectors(spark, html, field, expected):
    row = page_ops.article_facts(pages_df(spark, [("u", html)]), "url").collect()[0]
    assert row[field] == expected


def test_anchors_in_document_order(spark):
    html = ('<a href="/x?a=1&amp;b=2"> 토스 <b>행운</b> </a><a>무링크</a>'
            '<div><a href="">빈 링크</a></div><a href="http://y">\t끝 </a>')
    rows = page_ops.extract_anchors(pages_df(spark, [("u", html)]), "url").orderBy("pos").collect()
    assert [(r["pos"], r["href"], r["text"]) for r in rows] == [
        (0, "/x?a=1&b=2", "토스 행운"), (1, None, "무링크"), (2, "", "빈 링크"), (3, "http://y", "끝")]


def test_keyword_anchor_needs_exact_keyword_and_href(spark):
    df = spark.createDataFrame(
        [("p", 0, "/a", "토스 행운퀴즈 정답 1월 5일"), ("p", 1, None, "토스 행운퀴즈 정답 1월 5일"),
         ("p", 2, "", "토스 행운퀴즈 정답 1월 5일"), ("p", 3, "/b", "토스 행운퀴즈 정답")],
        "page_url string, pos int, href string, text string")
    assert [r["pos"] for r in quiz.keyword_anchors(df).collect()] == [0]


def test_link_resolution(spark):
    df = spark.createDataFrame([("a/1", "https://x.example"), ("http://z/1", "https://x.example"),
                                ("/b", "https://x.example")], "href string, base string")
    from pyspark.sql import functions as F
    got = [r[0] for r in df.select(quiz.resolve_link(F.col("href"), F.col("base"))).collect()]
    assert got == ["https://x.examplea/1", "http://z/1", "https://x.example/b"]


def test_request_dates(spark):
    ts = dt.datetime(2025, 7, 24, 15, 30)  # 00:30 on 25 July in Korea
    rows = [(1, None), (2, ""), (3, "2025-7-4"), (4, "2025-13-01"), (5, "2025-07-04"), (6, " 2025-07-04"),
            (7, "2024-02-30"), (8, "2025/07/04"), (9, "2025-07-04\n")]
    df = spark.createDataFrame([(i, "s", "b", a, ts) for i, a in rows],
                               "request_id long, search_url string, base_url string, date_arg string, requested_at timestamp")
    got = {r["request_id"]: (r["target_date"], r["date_label"], r["fallback"]) for r in quiz.request_dates(df).collect()}
    fallback = (dt.date(2025, 7, 25), "7월 25일", True)
    assert got[5] == (dt.date(2025, 7, 4), "7월 4일", False)
    for i in (1, 2, 3, 4, 6, 7, 8, 9):
        assert got[i] == fallback, i


def test_ambiguous_label(spark):
    df = spark.createDataFrame(
        [(1, "1월 5일", "토스 행운퀴즈 정답 11월 5일", "u1", "ok"),
         (2, "1월 5일", "토스 행운퀴즈 정답 1월 5일", "u2", "ok"),
         (3, "1월 5일", "11월 5일 및 1월 5일", "u3", "ok")],
        "request_id long, date_label string, text string, link_url string, reason string")
    assert [r["request_id"] for r in quiz.ambiguous_links(df).collect()] == [1]


def test_price_and_run_time_formatting(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("이름", "000001", 1234568.5, dt.datetime(2025, 7, 24, 15, 30)),
                                ("이름", "000002", None, dt.datetime(2025, 7, 24, 15, 30))],
                               "name string, code string, close double, ts timestamp")
    rows = df.select(match_line(F.col("name"), F.col("code"), F.col("close")).alias("l"),
                     kst_clock_text(F.col("ts")).alias("t")).collect()
    assert rows[0]["l"] == "• 이름 (000001) - 1,234,568원"
    assert rows[1]["l"] == "• 이름 (000002) - nan원"
    assert rows[0]["t"] == "2025-07-25 00:30:00"


def test_digest_without_pairs(spark):
    unseen = spark.createDataFrame([("https://a/1", 1, "7월 4일", 10)],
                                   "url string, request_id long, date_label string, fetch_id long")
    facts = spark.createDataFrame([(10, "제목")], "fetch_id long, title string")
    pairs = spark.createDataFrame([], "fetch_id long, pair_no int, title string, answer string")
    row = quiz.quiz_digest(unseen, facts, pairs).collect()[0]
    assert row["n_pairs"] == 0
    assert row["content"] == ("🎯 **제목**\n🔗 https://a/1\n\n📅 **7월 4일 토스 행운퀴즈 정답**\n\n"
                              "❌ 정답을 찾을 수 없습니다.\n")


def test_digest_with_pairs(spark):
    unseen = spark.createDataFrame([("https://a/1", 1, "7월 4일", 10)],
                                   "url string, request_id long, date_label string, fetch_id long")
    facts = spark.createDataFrame([(10, "제목")], "fetch_id long, title string")
    pairs = spark.createDataFrame([(10, 2, "둘", "나"), (10, 1, "하나", "가")],
                                  "fetch_id long, pair_no int, title string, answer string")
    row = quiz.quiz_digest(unseen, facts, pairs).collect()[0]
    assert row["content"].endswith("**1. 하나**\n└ 가\n\n**2. 둘**\n└ 나\n\n")


def test_truncated_page_drops_the_cut_tag(spark):
    # made-up page cut off inside a tag, as a truncated fetch would be
    html = '<html><body><h1>제목</h1><article><p>본문 a < b</p><p>끝<di'
    row = page_ops.article_facts(pages_df(spark, [("u", html)]), "url").collect()[0]
    assert row["title"] == "제목"
    assert row["container"] == "article"
    assert row["content_text"] == "본문 a < b끝"
