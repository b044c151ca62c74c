-- The five actors each director casts most, by distinct shared movies.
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
), w AS (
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
), directed AS (SELECT DISTINCT person_id AS director_id, movie_id FROM w WHERE job = 'Director' AND person_id IS NOT NULL),
actors AS (SELECT DISTINCT person_id AS actor_id, movie_id FROM c WHERE person_id IS NOT NULL),
shared AS (SELECT director_id, actor_id, count(*) AS shared_movies FROM directed JOIN actors USING (movie_id)
           WHERE director_id <> actor_id GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY director_id ORDER BY shared_movies DESC, actor_id) AS rank FROM shared)
SELECT director_id, actor_id, shared_movies, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 5
