-- Distinct (ingest_month, movie id) of the landed discovery results.
WITH r AS (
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
)
SELECT DISTINCT ingest_month, movie_id FROM r WHERE movie_id IS NOT NULL
