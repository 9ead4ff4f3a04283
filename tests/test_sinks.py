"""Outbox and ledger writes are idempotent by key and never replace rows."""

import json

from tests.compare import data_dir
from wirebell.operators import screen
from wirebell.plans import quiz as quiz_plans
from wirebell.plans import stock as stock_plans
from wirebell.sources.schemas import OUTBOX
from wirebell.sources.sinks import append_new


def test_append_new_skips_existing_keys(spark, work):
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    second = spark.createDataFrame([("b", 20), ("c", 3), ("c", 3)], "k string, v int")
    assert append_new(first, f"{work}/t", ["k"]).count() == 2
    appended = append_new(second, f"{work}/t", ["k"])
    assert [r["k"] for r in appended.collect()] == ["c"]
    stored = {r["k"]: r["v"] for r in spark.read.parquet(f"{work}/t").collect()}
    assert stored == {"a": 1, "b": 2, "c": 3}


def test_screen_notify_twice_keeps_one_row_per_run(spark, work):
    tables_dir = data_dir("sf0.01")
    out = f"{work}/outbox"
    stock_plans.screen_notify(spark, tables_dir, out)
    rows = stock_plans.screen_notify(spark, tables_dir, out).collect()
    runs = spark.read.parquet(f"{tables_dir}/runs.parquet").count()
    assert len(rows) == runs == len({r["message_id"] for r in rows})
    for r in rows:
        assert json.loads(r["payload"]) == {"content": r["content"]}
        assert r["topic"] == "screen" and r["date_label"] is None


def test_screen_digest_lists_every_match(spark):
    tables_dir = data_dir("sf0.01")
    digests = {r["message_id"]: r for r in stock_plans.screen_digest(spark, tables_dir).collect()}
    found = stock_plans.stock_screen(spark, tables_dir).collect()
    for m in found:
        d = digests["screen:" + m["as_of"].isoformat()]
        assert any(f"({m['code']})" in line for line in d["lines"])
    for d in digests.values():
        assert d["n_matches"] == len(d["lines"])
        assert all(line in d["content"] for line in d["lines"])
        assert d["run_time_kst"] in d["content"]
        assert (d["n_matches"] == 0) == (screen.SCREEN_NO_MATCH in d["content"])


def test_quiz_notify_twice_and_ledger_commit(spark, work):
    tables_dir = data_dir("sf0.01")
    out = f"{work}/outbox"
    a = quiz_plans.quiz_notify(spark, tables_dir, out).collect()
    b = quiz_plans.quiz_notify(spark, tables_dir, out).collect()
    assert sorted(a) == sorted(b)
    assert len({r["message_id"] for r in b}) == len(b)
    ledger_urls = {r["url"] for r in spark.read.parquet(f"{tables_dir}/ledger.parquet").collect()}
    assert not ledger_urls & {r["message_id"] for r in b}
    appended = quiz_plans.ledger_commit(spark, tables_dir, f"{work}/ledger", f"{work}/outbox2").collect()
    assert {r["url"] for r in appended} <= {r["message_id"] for r in b}
    again = quiz_plans.ledger_commit(spark, tables_dir, f"{work}/ledger", f"{work}/outbox2").collect()
    assert again == []
    stored = spark.read.schema(OUTBOX).parquet(out).count()
    assert stored == len(b)
