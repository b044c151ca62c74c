-- Status-200 responses whose body is not the expected JSON document.
WITH r AS (SELECT DISTINCT response_id, kind, request_key, ingest_month, body FROM api_responses WHERE status = 200)
SELECT response_id, kind, request_key, ingest_month,
  CASE WHEN body IS NULL OR NOT json_valid(body) OR CASE WHEN json_valid(body) THEN json_type(body) END <> 'OBJECT' THEN 'unparseable' ELSE 'wrong_shape' END AS reason
FROM r
WHERE body IS NULL OR NOT json_valid(body) OR CASE WHEN json_valid(body) THEN json_type(body) END <> 'OBJECT'
   OR (kind = 'discover' AND coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.results') END, '') <> 'ARRAY')
   OR (kind = 'credits' AND json_extract(body, '$.id') IS NULL)
