"""Receipt, ledger, request-date and crawl jobs against reference SQL."""

import json

import pytest

from tests.compare import assert_same, data_dir, duck
from wirebell.plans import delivery, delivery_sql, quiz

CASES = [
    (delivery.ledger_latest, delivery_sql.LEDGER_LATEST_SQL),
    (delivery.acknowledged_messages, delivery_sql.ACKNOWLEDGED_MESSAGES_SQL),
    (delivery.delivery_status, delivery_sql.DELIVERY_STATUS_SQL),
    (delivery.failed_deliveries, delivery_sql.FAILED_DELIVERIES_SQL),
    (delivery.delivery_audit, delivery_sql.DELIVERY_AUDIT_SQL),
    (delivery.ledger_import, delivery_sql.LEDGER_IMPORT_SQL),
    (quiz.request_dates, delivery_sql.REQUEST_DATES_SQL),
    (quiz.crawl_ingest, delivery_sql.CRAWL_INGEST_SQL),
    (quiz.crawl_health, delivery_sql.CRAWL_HEALTH_SQL),
    (quiz.fetch_index, delivery_sql.FETCH_INDEX_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, job, sql):
    tables_dir = data_dir(sf)
    assert_same(job(spark, tables_dir), duck(sql, tables_dir))


def test_ledger_export_round_trips(spark, work):
    tables_dir = data_dir("sf0.01")
    row = delivery.ledger_export(spark, tables_dir, f"{work}/export").collect()[0]
    doc = json.loads(row["body"])
    current = {r["url"]: r for r in delivery.ledger_latest(spark, tables_dir).collect()}
    assert row["n_entries"] == len(doc) == len(current)
    for url, entry in doc.items():
        assert entry["date"] == current[url]["date_label"]
        assert entry["timestamp"] == current[url]["processed_at"].strftime("%Y-%m-%dT%H:%M:%S.") + \
            f"{current[url]['processed_at'].microsecond // 1000:03d}Z"
    written = spark.read.text(f"{work}/export", wholetext=True).collect()
    assert len(written) == 1 and json.loads(written[0]["value"]) == doc


def test_ledger_import_quarantines_bad_dumps(spark, work):
    # made-up legacy ledger files for the test: one good, one truncated, one empty, one with a BOM
    rows = [
        (1, "a.json", None, '{"u1": {"date": "7월 4일", "timestamp": "2024-07-05T01:02:03.000Z"}}'),
        (2, "b.json", None, '{"u2": {"date": "7월 4일", "timest'),
        (3, "c.json", None, "{}"),
        (4, "d.json", None, '\ufeff{"u3": {"timestamp": "2024.07.05 01:02"}, "u4": {"date": 5}}'),
        (5, "e.json", None, '["not", "an", "object"]'),
    ]
    from wirebell.operators.delivery import parse_ledger_dumps
    from wirebell.sources.schemas import LEDGER_DUMPS
    dumps = spark.createDataFrame(rows, LEDGER_DUMPS)
    entries, quarantine = parse_ledger_dumps(dumps)
    got = {(r["dump_id"], r["url"]): (r["date_label"], r["raw_timestamp"], r["processed_at"]) for r in entries.collect()}
    assert set(got) == {(1, "u1"), (4, "u3"), (4, "u4")}
    assert got[(1, "u1")][0] == "7월 4일" and got[(1, "u1")][2] is not None
    assert got[(4, "u3")] == (None, "2024.07.05 01:02", None)
    assert got[(4, "u4")] == (None, None, None)
    assert sorted(r["dump_id"] for r in quarantine.collect()) == [2, 5]


def test_pending_messages_are_queued_and_unacknowledged(spark, work):
    tables_dir = data_dir("sf0.01")
    pending = delivery.pending_messages(spark, tables_dir, f"{work}/outbox").collect()
    outbox = {r["message_id"] for r in spark.read.parquet(f"{work}/outbox").collect()}
    acked = {r["message_id"] for r in delivery.acknowledged_messages(spark, tables_dir).collect()}
    ids = [r["message_id"] for r in pending]
    assert len(ids) == len(set(ids))
    assert set(ids) == outbox - acked
    assert all(r["n_attempts"] >= 0 for r in pending)
