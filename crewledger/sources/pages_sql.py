"""Equivalent DuckDB SQL for the jobs that read, audit and fetch saved API pages."""

from crewledger.functions.values_sql import number, whole

_EXTRACT_COLUMNS = "x.extract_id, x.feed, x.batch_date, x.load_period"

_RESPONSES_CTE = """
bodies AS (
    SELECT *, {'extract_id': extract_id, 'feed': feed, 'batch_date': batch_date, 'load_period': load_period} AS x,
           CASE WHEN http_status = 200 AND json_valid(body) THEN body END::JSON AS envelope
    FROM api_pages
),
responses AS (
    SELECT * EXCLUDE (extract_id, feed, batch_date, load_period, envelope),
           coalesce(json_type(envelope, '$.data') = 'ARRAY', false) AS good,
           json_extract(envelope, '$.data[*]') AS data,
           CASE WHEN feed = 'payroll_peru' THEN len(data) < 100
                ELSE coalesce(envelope ->> '$.pagination.next', '') = '' END AS is_last
    FROM bodies
)"""

RECORDS_CTE = f"""{_RESPONSES_CTE},
good_pages AS (
    SELECT * FROM responses WHERE good AND page >= 1
    QUALIFY row_number() OVER (PARTITION BY x, page ORDER BY response_id DESC) = 1
),
counted AS (
    SELECT *, min(page) FILTER (is_last) OVER (PARTITION BY x) AS last_page FROM good_pages
    QUALIFY last_page IS NULL OR page <= last_page
),
complete AS (SELECT x FROM counted GROUP BY x HAVING count(*) = min(last_page)),
records AS (
    SELECT *, [x.batch_date - DATE '1970-01-01', x.extract_id, page, pos] AS page_order
    FROM (
        SELECT x, {_EXTRACT_COLUMNS}, page, response_id, generate_subscripts(data, 1) - 1 AS pos, unnest(data) AS record
        FROM counted SEMI JOIN complete USING (x)
    )
)"""

SCAN_LINKED_PAGES_SQL = f"""
WITH {RECORDS_CTE}
SELECT response_id, pos::INT AS pos, extract_id, feed, batch_date, page,
       row_number() OVER (PARTITION BY x ORDER BY page, pos) AS record_no,
       {whole("record ->> 'id'")} AS record_id, record::VARCHAR AS record
FROM records WHERE feed <> 'payroll_peru'
"""

SCAN_PERIOD_PAGES_SQL = f"""
WITH {RECORDS_CTE}
SELECT response_id, pos::INT AS pos, extract_id, feed, batch_date, load_period, page,
       row_number() OVER (PARTITION BY x ORDER BY page, pos) AS record_no, record::VARCHAR AS record
FROM records WHERE feed = 'payroll_peru'
"""

AUDIT_EXTRACT_COMPLETENESS_SQL = f"""
WITH {RECORDS_CTE},
asked AS (SELECT x, count(*) AS responses, count(*) FILTER (NOT good) AS failed_responses FROM responses GROUP BY x),
got AS (
    SELECT x, count(*) AS pages, sum(len(data)) AS records, min(last_page) AS last_page, list(page) AS numbers
    FROM counted GROUP BY x
)
SELECT {_EXTRACT_COLUMNS}, responses, failed_responses, coalesce(pages, 0) AS pages,
       coalesce(got.records, 0)::BIGINT AS records, last_page, coalesce(pages = last_page, false) AS complete,
       CASE WHEN pages IS NULL THEN 1 WHEN pages IS DISTINCT FROM last_page
            THEN list_filter(generate_series(1, pages + 1), lambda n: NOT list_contains(numbers, n))[1]
       END::INT AS first_missing_page
FROM asked LEFT JOIN got USING (x)
"""

_PAGINATION_CTE = f"""RECURSIVE {_RESPONSES_CTE},
accepted AS MATERIALIZED (
    SELECT x, page, attempt, data, len(data) AS size, is_last
    FROM (SELECT *, row_number() OVER (PARTITION BY x, page ORDER BY response_id) AS attempt FROM responses)
    WHERE good AND attempt <= 5 QUALIFY attempt = min(attempt) OVER (PARTITION BY x, page)
),
walk AS (
    SELECT DISTINCT x, 0::BIGINT AS pages, 0::BIGINT AS requests, 0::BIGINT AS records, NULL::VARCHAR AS outcome
    FROM responses
    UNION ALL
    SELECT w.x, coalesce(a.page, pages), requests + coalesce(attempt, 5), coalesce(records + size, 0),
           CASE WHEN a.page IS NULL THEN 'failed' WHEN is_last THEN 'complete' END
    FROM walk w LEFT JOIN accepted a ON a.x = w.x AND a.page = w.pages + 1 WHERE outcome IS NULL
)"""

FETCH_FEEDS_WITH_RETRY_SQL = f"""
WITH {_PAGINATION_CTE}
SELECT {_EXTRACT_COLUMNS}, outcome, requests, pages, records FROM walk WHERE outcome IS NOT NULL
"""

BACKFILL_FROM_SOURCE_SQL = f"""
WITH {_PAGINATION_CTE},
served AS (
    FROM walk WHERE outcome IS NOT NULL AND x.feed = 'payroll_peru'
    QUALIFY x.batch_date = max(x.batch_date) OVER (PARTITION BY x.load_period)
),
months AS (
    SELECT x.load_period, sum(requests) AS requests,
           CASE WHEN bool_or(outcome = 'failed') THEN 'failed' WHEN sum(records) > 0 THEN 'loaded' END AS outcome
    FROM served GROUP BY 1
),
payslips AS (
    SELECT x.load_period, {whole("record ->> 'employee_id'")} IS NOT NULL AS fits,
           {number("record ->> 'income_gross'")} AS gross, json_array_length(record, '$.lines_settlement') AS lines
    FROM (SELECT x, unnest(data) AS record FROM served JOIN accepted USING (x) WHERE page BETWEEN 1 AND pages)
)
SELECT first_day::DATE AS load_period, coalesce(any_value(outcome), 'empty') AS outcome,
       coalesce(any_value(requests), 0)::BIGINT AS requests, count(*) FILTER (fits) AS headers,
       count(*) FILTER (NOT fits) AS rejected_headers, coalesce(sum(lines), 0)::BIGINT AS lines,
       coalesce(sum(gross) FILTER (fits), 0) AS gross
FROM generate_series(DATE '2019-01-01', DATE '2024-03-01', INTERVAL 1 MONTH) AS calendar(first_day)
LEFT JOIN months m ON m.load_period = first_day
LEFT JOIN payslips p ON p.load_period = first_day AND outcome = 'loaded'
GROUP BY first_day
"""

FAILED_REQUEST_LOG_SQL = f"""
WITH {_RESPONSES_CTE}
SELECT response_id, {_EXTRACT_COLUMNS}, page, url, fetched_at, http_status,
       (row_number() OVER (PARTITION BY x, page ORDER BY response_id))::INT AS attempt,
       CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status IN (401, 403) THEN 'denied'
            WHEN http_status = 429 THEN 'throttled' WHEN http_status // 100 = 5 THEN 'server_error'
            WHEN http_status <> 200 THEN 'other_status' WHEN json_valid(body) THEN 'no_data'
            ELSE 'malformed_body' END AS cause,
       bool_or(good) OVER (PARTITION BY x, page ORDER BY response_id DESC) AS recovered
FROM responses QUALIFY NOT good
"""

FEED_SCHEMA_DRIFT_SQL = rf"""
WITH {RECORDS_CTE},
objects AS (FROM records WHERE json_type(record) = 'OBJECT'),
nights AS (
    SELECT *, lag(batch_date) OVER (PARTITION BY feed ORDER BY batch_date) AS previous
    FROM (SELECT DISTINCT feed, batch_date FROM objects)
),
seen AS (
    SELECT feed, batch_date, response_id, pos, regexp_replace(t.fullkey[3:], '\[\d+\]', '[]', 'g') AS path,
           CASE WHEN t.type = 'VARCHAR' THEN 'string' WHEN t.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(t.type) END AS json_type
    FROM objects, json_tree(record) t WHERE t.fullkey <> '$'
),
paired AS (
    SELECT n.*, path, json_type, response_id, pos, s.batch_date = n.batch_date AS tonight
    FROM nights n JOIN seen s ON s.feed = n.feed AND s.batch_date IN (n.batch_date, previous)
)
SELECT feed, batch_date, replace(path, '"', '') AS path, json_type, count(*) FILTER (tonight) AS occurrences,
       count(DISTINCT (response_id, pos)) FILTER (tonight) AS records,
       CASE WHEN previous IS NULL THEN 'first' WHEN bool_and(tonight) THEN 'new'
            WHEN bool_or(tonight) THEN 'same' ELSE 'gone' END AS drift
FROM paired GROUP BY feed, batch_date, previous, path, json_type
"""
