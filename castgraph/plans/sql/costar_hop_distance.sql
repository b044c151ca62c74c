-- Shortest co-star hop count (1 to 3) from each requested id, by recursive search.
WITH RECURSIVE c AS (
  SELECT DISTINCT a.person_id AS p, b.person_id AS q
  FROM graph_acted_in a JOIN graph_acted_in b ON a.movie_id = b.movie_id AND a.person_id <> b.person_id),
t AS (SELECT DISTINCT person_id AS target_id FROM lookup_targets WHERE person_id IS NOT NULL),
walk(target_id, person_id, hops) AS (
  SELECT t.target_id, c.q, 1 FROM t JOIN c ON c.p = t.target_id
  UNION
  SELECT w.target_id, c.q, w.hops + 1 FROM walk w JOIN c ON c.p = w.person_id WHERE w.hops < 3)
SELECT target_id, person_id, CAST(min(hops) AS INTEGER) AS hops FROM walk
WHERE person_id <> target_id GROUP BY ALL
