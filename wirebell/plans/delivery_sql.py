"""Reference SQL for the delivery, ledger and request-date queries (DuckDB dialect)."""

RECEIPT_OUTCOMES = """
r AS (
  SELECT *, coalesce(CASE WHEN starts_with(message_id, 'screen:') THEN status = 204
                          ELSE status BETWEEN 200 AND 299 END, false) AS ok
  FROM receipts
)"""

ACKNOWLEDGED_MESSAGES_SQL = "WITH " + RECEIPT_OUTCOMES + """
SELECT message_id,
  CASE WHEN starts_with(message_id, 'screen:') THEN 'screen' ELSE 'quiz' END AS topic,
  min(sent_at) FILTER (WHERE ok) AS first_success_at, count(*) AS n_attempts
FROM r GROUP BY message_id HAVING bool_or(ok)"""

DELIVERY_STATUS_SQL = "WITH " + RECEIPT_OUTCOMES + """,
last AS (
  SELECT message_id, status,
    row_number() OVER (PARTITION BY message_id ORDER BY sent_at DESC, status ASC NULLS LAST) AS rk
  FROM r
)
SELECT r.message_id, count(*) AS n_attempts, count(*) FILTER (WHERE NOT ok) AS n_failed,
  max(r.sent_at) AS last_sent_at, CAST(min(l.status) AS INTEGER) AS last_status, bool_or(ok) AS delivered
FROM r JOIN last l ON l.message_id = r.message_id AND l.rk = 1
GROUP BY r.message_id"""

FAILED_DELIVERIES_SQL = "WITH " + RECEIPT_OUTCOMES + """
SELECT message_id, count(*) AS n_attempts, max(sent_at) AS last_sent_at
FROM r GROUP BY message_id HAVING NOT bool_or(ok)"""

LEDGER_LATEST_SQL = """
WITH m AS (SELECT url, max(processed_at) AS mx, count(*) AS n FROM ledger GROUP BY url)
SELECT m.url,
  (SELECT max(l.date_label) FROM ledger l WHERE l.url = m.url AND l.processed_at = m.mx) AS date_label,
  m.mx AS processed_at, m.n AS n_records
FROM m"""

REQUEST_DATES_SQL = """
WITH q AS (SELECT DISTINCT ON (request_id) * FROM requests),
p AS (
  SELECT request_id, requested_at,
    CASE WHEN regexp_full_match(date_arg, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(date_arg, '%Y-%m-%d') AS DATE) END AS parsed
  FROM q
),
t AS (SELECT *, coalesce(parsed, CAST(timezone('Asia/Seoul', requested_at) AS DATE)) AS target_date FROM p)
SELECT request_id, target_date,
  CAST(month(target_date) AS VARCHAR) || '월 ' || CAST(day(target_date) AS VARCHAR) || '일' AS date_label,
  parsed IS NULL AS fallback
FROM t"""

LEDGER_IMPORT_SQL = """
WITH d AS (
  SELECT dump_id, CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS b
  FROM ledger_dumps
),
ok AS (SELECT * FROM d WHERE json_valid(b) AND json_type(b) = 'OBJECT'),
e AS (SELECT ok.dump_id, j.key AS url, j.value AS v FROM ok, json_each(ok.b) AS j),
f AS (
  SELECT dump_id, url,
    CASE WHEN json_type(v, '$.date') = 'VARCHAR' THEN v ->> '$.date' END AS date_label,
    CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR' THEN v ->> '$.timestamp' END AS raw_timestamp
  FROM e
)
SELECT dump_id, url, date_label, raw_timestamp,
  CASE WHEN regexp_full_match(raw_timestamp,
         '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})')
       THEN try_cast(raw_timestamp AS TIMESTAMPTZ) END AS processed_at
FROM f"""

CRAWL_INGEST_SQL = """
SELECT url, host, fetch_id, fetched_at, html FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rk
  FROM crawl WHERE status = 200 AND html IS NOT NULL
) WHERE rk = 1"""

CRAWL_HEALTH_SQL = """
WITH c AS (SELECT DISTINCT ON (fetch_id) * FROM crawl)
SELECT host, CAST(timezone('Asia/Seoul', fetched_at) AS DATE) AS fetch_date,
  count(*) AS n_fetches,
  count(*) FILTER (WHERE status = 200 AND html IS NOT NULL) AS n_ok,
  count(*) FILTER (WHERE status = 404) AS n_not_found,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS n_server_error,
  count(*) FILTER (WHERE status IS NULL) AS n_timeout,
  count(*) FILTER (WHERE status = 200 AND html IS NOT NULL AND NOT ends_with(rtrim(html, ' ' || chr(9) || chr(10) || chr(12) || chr(13)), '</html>')) AS n_truncated,
  max(CASE WHEN status = 200 AND html IS NOT NULL THEN octet_length(encode(html)) END) AS max_page_bytes
FROM c GROUP BY ALL"""

FETCH_INDEX_SQL = """
SELECT fetch_id, url, host, fetched_at, status, html IS NOT NULL AS has_body,
       octet_length(encode(html)) AS body_bytes
FROM (SELECT DISTINCT ON (fetch_id) * FROM crawl)"""

CRAWL_RETRIES_SQL = """
WITH fetches AS (
  SELECT DISTINCT fetch_id, url, fetched_at, coalesce(status = 200 AND html IS NOT NULL, false) AS ok
  FROM crawl WHERE url NOT IN (SELECT search_url FROM requests)),
numbered AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS no FROM fetches),
firsts AS (SELECT url, min(no) FILTER (ok) AS no, min(fetched_at) FILTER (ok) AS at FROM numbered GROUP BY url)
SELECT f.url, count(*) FILTER (NOT n.ok AND (f.no IS NULL OR n.no < f.no)) AS n_failed, f.at AS first_success_at,
       CASE WHEN f.no IS NOT NULL THEN coalesce(
         (epoch_us(f.at) - epoch_us(min(n.fetched_at) FILTER (NOT n.ok AND n.no < f.no))) / 1e6, 0) END AS delay_seconds
FROM firsts f JOIN numbered n ON n.url = f.url GROUP BY f.url, f.no, f.at"""

DELIVERY_AUDIT_SQL = """
WITH urls AS (SELECT url FROM ledger UNION SELECT message_id FROM receipts),
audited AS (
  SELECT url,
    (SELECT count(*) FROM receipts r WHERE r.message_id = u.url AND r.status >= 200 AND r.status < 300) AS n_sent,
    (SELECT min(sent_at) FROM receipts r WHERE r.message_id = u.url AND r.status >= 200 AND r.status < 300) AS acknowledged_at,
    (SELECT count(*) FROM ledger l WHERE l.url = u.url) AS n_recorded,
    (SELECT min(processed_at) FROM ledger l WHERE l.url = u.url) AS recorded_at
  FROM urls u WHERE url NOT LIKE 'screen:%'
)
SELECT url, 'not_recorded' AS finding, n_sent, acknowledged_at, recorded_at FROM audited WHERE n_sent > 0 AND n_recorded = 0
UNION ALL SELECT url, 'not_sent', n_sent, acknowledged_at, recorded_at FROM audited WHERE n_sent = 0 AND n_recorded > 0
UNION ALL SELECT url, 'recorded_early', n_sent, acknowledged_at, recorded_at FROM audited WHERE recorded_at < acknowledged_at
UNION ALL SELECT url, 'sent_again', n_sent, acknowledged_at, recorded_at FROM audited WHERE n_sent > 1"""
