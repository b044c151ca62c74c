-- Every month's run in one statement: a month's mark is the latest that the successful months before it wrote.
WITH pages AS (
WITH d AS (SELECT DISTINCT response_id, ingest_month, request_key, requested_at, body FROM api_responses
           WHERE kind = 'discover' AND status = 200 AND body IS NOT NULL AND json_valid(body)
             AND CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT' AND CASE WHEN json_valid(body) THEN json_type(body, '$.results') END = 'ARRAY'),
l AS (SELECT *, json_extract(body, '$.results[*]') AS ms FROM d
      QUALIFY row_number() OVER (PARTITION BY ingest_month, request_key ORDER BY requested_at DESC, response_id DESC) = 1),
x AS (SELECT ingest_month, request_key AS page, unnest(ms) AS m, generate_subscripts(ms, 1) - 1 AS position FROM l)
SELECT ingest_month, page, CAST(position AS INTEGER) AS position,
  CASE WHEN json_type(m, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(m, '$.id') AS BIGINT)
       WHEN json_type(m, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(m, '$.id'), '[0-9]+')
       THEN TRY_CAST(json_extract_string(m, '$.id') AS BIGINT) END AS movie_id,
  json_extract_string(m, '$.title') AS title,
  json_extract_string(m, '$.release_date') AS release_date,
  CASE WHEN json_type(m, '$.popularity') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(m, '$.popularity') AS DOUBLE) END AS popularity,
  CASE WHEN json_type(m, '$.vote_average') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(m, '$.vote_average') AS DOUBLE) END AS vote_average,
  CASE WHEN json_type(m, '$.vote_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(m, '$.vote_count') AS BIGINT)
       WHEN json_type(m, '$.vote_count') = 'VARCHAR' AND regexp_full_match(json_extract_string(m, '$.vote_count'), '[0-9]+')
       THEN TRY_CAST(json_extract_string(m, '$.vote_count') AS BIGINT) END AS vote_count
FROM x
),
status AS (
WITH resp AS (SELECT DISTINCT response_id, ingest_month, request_key, requested_at, status, body
              FROM api_responses WHERE kind = 'discover'),
landed AS (SELECT DISTINCT ingest_month, request_key FROM resp
           WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'
             AND CASE WHEN json_valid(body) THEN json_type(body, '$.results') END = 'ARRAY'),
latest AS (SELECT ingest_month, request_key, status FROM resp
           QUALIFY row_number() OVER (PARTITION BY ingest_month, request_key ORDER BY requested_at DESC, response_id DESC) = 1),
o AS (SELECT l.ingest_month, CASE WHEN d.request_key IS NOT NULL THEN 'landed'
                                  WHEN l.status IN (200, 429) THEN 'waiting' ELSE 'failed' END AS outcome
      FROM latest l LEFT JOIN landed d USING (ingest_month, request_key))
SELECT ingest_month, count(*) FILTER (WHERE outcome = 'landed') AS pages_landed,
       count(*) FILTER (WHERE outcome = 'failed') AS pages_failed,
       count(*) FILTER (WHERE outcome = 'waiting') AS pages_waiting,
       count(*) FILTER (WHERE outcome = 'failed') = 0 AS run_ok
FROM o GROUP BY ALL
),
ids AS (SELECT DISTINCT ingest_month, movie_id FROM pages WHERE movie_id IS NOT NULL),
filed AS (
  SELECT ingest_month, request_key AS movie_id, response_id FROM api_responses
  WHERE kind = 'credits' AND status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY ingest_month, request_key ORDER BY requested_at, response_id) = 1),
latest AS (SELECT ingest_month, strftime(max(requested_at), '%Y-%m-%d') AS latest FROM api_responses WHERE kind = 'discover' GROUP BY ALL),
marks AS (
  SELECT ingest_month, run_ok, CASE WHEN run_ok THEN latest END AS mark_written,
         coalesce(max(CASE WHEN run_ok THEN latest END) OVER (ORDER BY ingest_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '2000-01-01') AS mark_before
  FROM status JOIN latest USING (ingest_month))
SELECT ingest_month, run_ok, mark_before, mark_written,
       (SELECT count(*) FROM pages p WHERE p.ingest_month = m.ingest_month AND p.movie_id IS NOT NULL AND p.release_date >= m.mark_before
          AND regexp_full_match(p.release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(p.release_date, '%Y-%m-%d') IS NOT NULL) AS records_saved,
       (SELECT count(*) FROM ids i JOIN filed f USING (ingest_month, movie_id) WHERE i.ingest_month = m.ingest_month) AS credits_filed
FROM marks m
