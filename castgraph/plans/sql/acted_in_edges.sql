-- One ACTED_IN edge per (person, movie), named by the earliest entry.
WITH c AS (
WITH p AS (SELECT DISTINCT response_id, ingest_month, request_key, requested_at, body FROM api_responses
           WHERE kind = 'credits' AND status = 200 AND body IS NOT NULL AND json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'),
k AS (SELECT *, CASE WHEN CASE WHEN json_valid(body) THEN json_type(body, '$.cast') END = 'ARRAY' THEN json_extract(body, '$.cast[*]') END AS es FROM p
      QUALIFY row_number() OVER (PARTITION BY ingest_month, request_key ORDER BY requested_at, response_id) = 1),
x AS (SELECT ingest_month, request_key AS movie_id, unnest(es) AS e, generate_subscripts(es, 1) - 1 AS position FROM k)
SELECT ingest_month, movie_id, CAST(position AS INTEGER) AS position,
  CASE WHEN json_type(e, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.id') AS BIGINT)
       WHEN json_type(e, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$.id'), '[0-9]+')
       THEN TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) END AS person_id,
  json_extract_string(e, '$.name') AS name, json_extract_string(e, '$.character') AS character
FROM x
)
SELECT person_id, movie_id, coalesce(character, 'Unnamed') AS role_details, 'ACTED_IN' AS rel_type, 1.0::DOUBLE AS weight
FROM c WHERE person_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY person_id, movie_id ORDER BY ingest_month, position) = 1
