-- The crawler's action for each response.
SELECT DISTINCT response_id, kind, request_key, ingest_month, status,
  CASE WHEN status = 200 THEN 'keep' WHEN status = 429 THEN 'retry'
       WHEN kind = 'credits' THEN 'skip' ELSE 'fail' END AS action
FROM api_responses
