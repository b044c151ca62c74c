-- Requests only ever rate limited: a 429, no readable 200, no other status.
WITH r AS (SELECT DISTINCT response_id, kind, request_key, ingest_month, status, requested_at,
                  status = 200 AND body IS NOT NULL AND json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT' AS readable
           FROM api_responses)
SELECT kind, request_key, ingest_month, count(*) FILTER (WHERE status = 429) AS attempts,
       max(requested_at) FILTER (WHERE status = 429) AS last_requested_at
FROM r GROUP BY ALL
HAVING count(*) FILTER (WHERE status = 429) > 0 AND count(*) FILTER (WHERE readable) = 0
   AND count(*) FILTER (WHERE status NOT IN (200, 429)) = 0
