"""Property tests: the as-of join and the pairing against brute force on random input."""

import datetime as dt
import json
import os
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wirebell.operators import quiz
from wirebell.operators.asof import asof_latest
from wirebell.operators.delivery import parse_ledger_dumps
from wirebell.sources.tables import read_ledger_files

BASE = dt.datetime(2024, 7, 1)


def brute_asof(lefts, rights):
    out = {}
    for lid, key, t in lefts:
        best = None
        for rid, rkey, rt in rights:
            if rkey == key and rt <= t and (best is None or (rt, rid) > best):
                best = (rt, rid)
        out[lid] = best
    return out


rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 96)), max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=rows, right=rows)
def test_asof_matches_linear_scan(spark, left, right):
    # times in hours over four days, so matches cross day buckets and tie exactly
    lefts = [(i, k, BASE + dt.timedelta(hours=h)) for i, (k, h) in enumerate(left)]
    rights = [(100 + i, k, BASE + dt.timedelta(hours=h)) for i, (k, h) in enumerate(right)]
    ldf = spark.createDataFrame(lefts, "lid long, key string, t timestamp")
    rdf = spark.createDataFrame(rights, "rid long, key string, t timestamp")
    got = asof_latest(ldf, rdf, "key", "t", "key", "t", ["t", "rid"], "m").collect()
    got = {r["lid"]: None if r["m"] is None else (r["m"]["t"], r["m"]["rid"]) for r in got}
    assert got == brute_asof(lefts, rights)


TOKENS = st.lists(st.tuples(st.sampled_from(["title", "answer"]), st.sampled_from(["", "가", "나다", "라마바"])),
                  max_size=25)


def fold(tokens):
    pairs, pending = [], None
    for kind, value in tokens:
        if kind == "title":
            pending = value
        elif value and pending is not None:
            pairs.append((pending, value))
            pending = None
    return pairs


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(tokens=TOKENS)
def test_pairing_equals_sequential_fold(spark, tokens):
    rows = [("u", i // 3, i % 3, kind, value) for i, (kind, value) in enumerate(tokens)]
    random.Random(len(rows)).shuffle(rows)  # input order must not matter
    df = spark.createDataFrame(rows, "url string, pos int, part int, kind string, value string")
    got = [(r["title"], r["answer"]) for r in quiz.page_pairs(df, "url").orderBy("pair_no").collect()]
    assert got == fold(tokens)


def test_ledger_files_round_trip(spark, work):
    # made-up legacy ledger files for the test
    os.makedirs(f"{work}/dumps")
    doc = {"https://a.example/1": {"date": "7월 4일", "timestamp": "2024-07-04T01:00:00.000Z"},
           "https://a.example/2": {"date": "7월 5일", "timestamp": "2024-07-05T02:30:00.000Z"}}
    with open(f"{work}/dumps/processed_articles.json", "w", encoding="utf-8") as fh:
        json.dump(doc, fh, ensure_ascii=False, indent=2)
    with open(f"{work}/dumps/broken.json", "w", encoding="utf-8") as fh:
        fh.write('{"https://a.example/3": {"date": "7')
    entries, quarantine = parse_ledger_dumps(read_ledger_files(spark, f"{work}/dumps"))
    got = {r["url"]: (r["date_label"], r["raw_timestamp"]) for r in entries.collect()}
    assert got == {u: (v["date"], v["timestamp"]) for u, v in doc.items()}
    assert [r["file_name"].endswith("broken.json") for r in quarantine.collect()] == [True]


LABELS = [f"{m}월 {d}일" for m in range(1, 13) for d in range(1, 32)]
TEXT = st.lists(st.sampled_from(["1", "2", "0", "5", "11", "월", "일", " ", "\xa0", "정답 "]), max_size=14).map("".join)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(TEXT, min_size=1, max_size=20))
def test_contained_labels_equal_substring_matches(spark, texts):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: set(r["l"]) for r in df.select("i", quiz.contained_labels(F.col("t")).alias("l")).collect()}
    for i, t in enumerate(texts):
        assert {lab for lab in got[i] if lab in LABELS} == {lab for lab in LABELS if lab in t}
