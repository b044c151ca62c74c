-- One key-crew edge per (person, movie, edge type), named by the earliest entry.
WITH c AS (
WITH p AS (SELECT DISTINCT response_id, ingest_month, request_key, requested_at, body FROM api_responses
           WHERE kind = 'credits' AND status = 200 AND body IS NOT NULL AND json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'),
k AS (SELECT *, CASE WHEN CASE WHEN json_valid(body) THEN json_type(body, '$.crew') END = 'ARRAY' THEN json_extract(body, '$.crew[*]') END AS es FROM p
      QUALIFY row_number() OVER (PARTITION BY ingest_month, request_key ORDER BY requested_at, response_id) = 1),
x AS (SELECT ingest_month, request_key AS movie_id, unnest(es) AS e, generate_subscripts(es, 1) - 1 AS position FROM k)
SELECT ingest_month, movie_id, CAST(position AS INTEGER) AS position,
  CASE WHEN json_type(e, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.id') AS BIGINT)
       WHEN json_type(e, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$.id'), '[0-9]+')
       THEN TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) END AS person_id,
  json_extract_string(e, '$.job') AS job, json_extract_string(e, '$.department') AS department
FROM x
), t AS (
SELECT *, CASE job WHEN 'Director' THEN 'DIRECTED' WHEN 'Screenplay' THEN 'WROTE' WHEN 'Writer' THEN 'WROTE'
                   WHEN 'Original Music Composer' THEN 'COMPOSED_MUSIC' END AS rel_type
FROM c WHERE person_id IS NOT NULL AND job IN ('Director', 'Screenplay', 'Writer', 'Original Music Composer'))
SELECT person_id, movie_id, job AS role_details, rel_type, 2.0::DOUBLE AS weight FROM t
QUALIFY row_number() OVER (PARTITION BY person_id, movie_id, rel_type ORDER BY ingest_month, position) = 1
