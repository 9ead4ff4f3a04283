"""Adjusted bars, text histories, request replay and answer sheets against SQL or plain versions."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, data_dir, duck
from wirebell.operators import backfill
from wirebell.operators import quiz as quiz_ops
from wirebell.operators.replay import replay
from wirebell.plans import delivery_sql, quiz, stock, stock_sql
from wirebell.sources.schemas import CRAWL, HISTORY_FILES

CASES = [
    (stock.adjusted_bars, stock_sql.ADJUSTED_BARS_SQL),
    (stock.screen_performance, stock_sql.SCREEN_PERFORMANCE_SQL),
    (quiz.crawl_retries, delivery_sql.CRAWL_RETRIES_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, job, sql):
    assert_same(job(spark, data_dir(sf)), duck(sql, data_dir(sf)))


def test_bad_histories_lose_only_their_own_symbol(spark):
    # made-up history files for the test
    at, head = dt.datetime(2024, 7, 1), backfill.HEADER + "\n"
    bodies = {
        "old": head + "bad", "good": head.replace("\n", "\r\n") + "2024-01-02,1,2,.5,1,1,x\n", "text": head + "2024-01-02,1,2,x,1,1,",
        "date": head + "2024-02-30,1,2,1,1,1,", "half": head + "2024-01-02,1,2,1,1,1.5,", "none": None, "empty": "", "head": head,
        "short": head + "2024-01-02,1,2,1,1,1", "huge": head + "2024-01-02,1,2,1,1,9223372036854775808,",
        "twice": head + "2024-01-02,1,2,1,1,7,\r\n\n2024-01-02,-1.5,NaN,,1,100.0,?",
    }
    rows = [(k, code, at, body) for k, (code, body) in enumerate(bodies.items())] + [(99, "old", at, head + "2024-01-03,1,1,1,1,,")]
    parsed = backfill.parse_histories(backfill.latest_files(spark.createDataFrame(rows, HISTORY_FILES)))
    assert {r.code for r in parsed.where("good").collect()} == {"old", "head", "twice"}
    got = {r.code: tuple(r)[1:7] for r in backfill.history_bars(parsed).collect()}
    assert got == {"old": (dt.date(2024, 1, 3), 1, 1, 1, 1, None), "twice": (dt.date(2024, 1, 2), -1.5, None, None, 1, 100)}


def replayed(requests, articles, ledger, receipts):
    """One request after the other."""
    known = {a["request_id"]: a for a in articles}
    sent, tries, out = defaultdict(list), defaultdict(list), {}
    for row in ledger:
        sent[row["url"]].append(row["processed_at"])
    for row in sorted(receipts, key=lambda r: (r["sent_at"], r["status"] is None, r["status"] or 0)):
        tries[row["message_id"]].append(row["status"])
    number = defaultdict(int)
    for _, request in sorted({(r["requested_at"], r["request_id"]) for r in requests}):
        article = known.get(request)
        if not article:
            out[request] = (None, "no_article", None)
            continue
        url, now = article["url"], article["requested_at"]
        if any(at <= now for at in sent[url]):
            out[request] = (url, "already_sent", None)
            continue
        number[url] += 1
        status = tries[url][number[url] - 1] if number[url] <= len(tries[url]) else None
        ok = status is not None and 200 <= status <= 299
        if ok:
            sent[url].append(now)
        out[request] = (url, "sent" if ok else "failed", number[url])
    return out


def test_replay_equals_going_through_the_requests(spark):
    day = lambda n, hour=0: dt.datetime(2024, 7, 1 + n, hour)
    # made-up requests: article u<k % 5>, none for every seventh
    rows = [(k, f"u{k % 5}", "7월 1일", day(k // 4, k % 3)) for k in range(80)]
    requests = spark.createDataFrame([(r[0], r[3]) for r in rows + rows[:9]], "request_id long, requested_at timestamp")
    articles = spark.createDataFrame([r for r in rows if r[0] % 7], "request_id long, url string, date_label string, requested_at timestamp")
    ledger = spark.createDataFrame([("u1", day(6)), ("u1", day(9)), ("u2", day(0))], "url string, processed_at timestamp")
    receipts = spark.createDataFrame(
        [("u0", 500, day(1)), ("u0", None, day(1)), ("u0", 204, day(2)), ("u0", 204, day(2)), ("u1", 404, day(3)),
         ("u3", 200, day(1)), ("u2", 200, day(1))], "message_id string, status int, sent_at timestamp")
    got = {r.request_id: (r.url, r.outcome, r.send_no) for r in replay(requests, articles, ledger, receipts).collect()}
    want = replayed(*(df.collect() for df in (requests, articles, ledger, receipts)))
    assert got == want and {x[1] for x in want.values()} == {"sent", "failed", "already_sent", "no_article"}


def test_replay_of_the_stored_requests_extends_the_ledger(spark, work):
    tables_dir = data_dir("sf0.01")
    got = {r.request_id: (r.url, r.outcome, r.send_no) for r in quiz.quiz_replay(spark, tables_dir, f"{work}/ledger").collect()}
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    assert got == replayed(read("requests").collect(), quiz.resolved_articles(spark, tables_dir).collect(),
                           read("ledger").collect(), read("receipts").collect())
    sent = sum(outcome == "sent" for _, outcome, _ in got.values())
    assert spark.read.parquet(f"{work}/ledger").count() == read("ledger").count() + sent


def page(*pairs):
    return "<article>" + "".join(f"<strong>{t}</strong><strong>정답 - {a}</strong>" for t, a in pairs) + "</article></html>"


def test_corrections_and_daily_answers(spark, work):
    # made-up pages of three sites
    day = lambda n: dt.datetime(2024, 7, n, 3)
    pages = [(1, "a/1", "a", day(1), [("Quiz one", "x"), ("Quiz two", "y")]),
             (2, "a/1", "a", day(3), [("Quiz one", "z &amp;amp;  w"), ("Quiz two", "y"), ("Quiz new", "n")]),
             (3, "b/1", "b", day(1), [("Quiz  one", "q")]), (4, "c/1", "c", day(1), [("Quiz one", "q")]),
             (5, "c/2", "c", day(1), [("Quiz two", "b")])]
    rows = [(k, url, host, at, 200, "text/html", page(*pairs)) for k, url, host, at, pairs in pages]
    spark.createDataFrame(rows, CRAWL).write.parquet(f"{work}/crawl.parquet")
    spark.createDataFrame([("a/1", "7월 1일", day(2)), ("b/1", None, day(2))], "url string, date_label string, processed_at timestamp").write.parquet(
        f"{work}/ledger.parquet")
    fixed = {(r.title, r.change, tuple(r.old_answers)) for r in quiz.answer_corrections(spark, work).collect()}
    assert fixed == {("Quiz one", "changed", ("x",)), ("Quiz new", "added", ())}
    sheet = {r.title: tuple(r)[2:] for r in quiz.daily_answers(spark, work).where(F.col("quiz_date") == "2024-07-01").collect()}
    assert sheet == {"Quiz one": ("q", 2, 2), "Quiz two": ("b", 1, 2), "Quiz new": ("n", 1, 1)}


def test_escapes_and_white_space_become_plain(spark):
    texts = ["&amp;lt; a&nbsp;&nbsp;b　", " &lt;&gt;\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(quiz_ops.plain(F.col("t")).alias("t")).collect()
    assert [r.t for r in rows] == ["&lt; a b", "<>"]
