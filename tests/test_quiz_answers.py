"""From request to answers on a small made-up site: which fetch is read, which request stands for an article."""

import datetime as dt

import pytest

from wirebell.plans import quiz
from wirebell.sources.schemas import CRAWL, LEDGER, REQUESTS

AT = dt.datetime(2024, 7, 1, 3)
SEARCH, ARTICLE, SENT = "http://s/search", "http://s/view?id=1&section=2", "http://s/view?id=2"


def article(answer):
    return (f"<h1>Title</h1><article><strong>Quiz one</strong><strong>정답 - {answer}</strong>"
            f"<strong>Quiz two</strong><strong>정답: b{answer}</strong></article></html>")


@pytest.fixture()
def site(spark, work):
    hour = lambda n: AT + dt.timedelta(hours=n)
    links = ("<body><a href='/view?id=1&section=2'>7월 1일 토스 행운퀴즈 정답</a>"
             "<a href='/view?id=2'>7월 2일 토스 행운퀴즈 정답</a></body></html>")
    pages = [(1, SEARCH, hour(0), links), (2, ARTICLE, hour(0), article("early")), (3, ARTICLE, hour(4), article("late")),
             (4, SENT, hour(0), article("sent"))]
    spark.createDataFrame([(k, url, "s", at, 200, "text/html", html) for k, url, at, html in pages], CRAWL).write.parquet(
        f"{work}/crawl.parquet")
    asked = [(9, "2024-07-01", hour(1)), (8, "2024-07-01", hour(1)), (1, "2024-07-01", hour(5)), (2, "2024-07-02", hour(5)),
             (3, "2024-07-03", hour(5))]
    spark.createDataFrame([(k, SEARCH, "http://s", day, at) for k, day, at in asked + asked[:1]], REQUESTS).write.parquet(
        f"{work}/requests.parquet")
    spark.createDataFrame([(SENT, "7월 2일", AT)], LEDGER).write.parquet(f"{work}/ledger.parquet")
    return work


def test_answers_come_from_the_page_as_it_was_at_request_time(spark, site):
    got = sorted((r.request_id, r.url, r.pair_no, r.title, r.answer) for r in quiz.quiz_answers(spark, site).collect())
    versions = [(1, ARTICLE, "late"), (2, SENT, "sent"), (8, ARTICLE, "early"), (9, ARTICLE, "early")]
    assert got == [row for k, url, a in versions for row in ((k, url, 1, "Quiz one", a), (k, url, 2, "Quiz two", f"b{a}"))]


def test_the_earliest_request_with_the_smallest_id_stands_for_an_unseen_article(spark, site):
    got = [(r.url, r.request_id, r.date_label, r.fetch_id) for r in quiz.unseen_articles(spark, site).collect()]
    assert got == [(ARTICLE, 8, "7월 1일", 2)]
