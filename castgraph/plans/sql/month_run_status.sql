-- Per month: landed, failed and waiting discovery pages and whether the run succeeded.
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
