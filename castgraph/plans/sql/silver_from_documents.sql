-- Both edge tables, from the credits of movies discovered in the month in which they were filed.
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
ids AS (SELECT DISTINCT ingest_month, movie_id FROM pages)
SELECT * FROM (
WITH c AS (
WITH p AS (SELECT DISTINCT response_id, ingest_month, request_key, requested_at, body FROM api_responses
           WHERE kind = 'credits' AND status = 200 AND body IS NOT NULL AND json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'),
k AS (SELECT *, CASE WHEN CASE WHEN json_valid(body) THEN json_type(body, '$.cast') END = 'ARRAY' THEN json_extract(body, '$.cast[*]') END AS es FROM p
      QUALIFY row_number() OVER (PARTITION BY ingest_month, request_key ORDER BY requested_at, response_id) = 1),
x AS (SELECT ingest_month, request_key AS movie_id, unnest(es) AS e, generate_subscripts(es, 1) - 1 AS position FROM k SEMI JOIN ids ON ids.ingest_month = k.ingest_month AND ids.movie_id = k.request_key)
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
)
UNION ALL
SELECT * FROM (
WITH c AS (
WITH p AS (SELECT DISTINCT response_id, ingest_month, request_key, requested_at, body FROM api_responses
           WHERE kind = 'credits' AND status = 200 AND body IS NOT NULL AND json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'),
k AS (SELECT *, CASE WHEN CASE WHEN json_valid(body) THEN json_type(body, '$.crew') END = 'ARRAY' THEN json_extract(body, '$.crew[*]') END AS es FROM p
      QUALIFY row_number() OVER (PARTITION BY ingest_month, request_key ORDER BY requested_at, response_id) = 1),
x AS (SELECT ingest_month, request_key AS movie_id, unnest(es) AS e, generate_subscripts(es, 1) - 1 AS position FROM k SEMI JOIN ids ON ids.ingest_month = k.ingest_month AND ids.movie_id = k.request_key)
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
)
