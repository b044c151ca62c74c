-- Distinct qualifying movies per (requested name, candidate name), by full path enumeration.
WITH r AS (SELECT DISTINCT t.actor_name AS target_name, p.id AS target_id
           FROM lookup_targets t JOIN graph_persons p ON p.name = t.actor_name),
paths AS (
  SELECT DISTINCT r.target_name, e3.movie_id, e4.person_id AS candidate_id
  FROM r
  JOIN graph_acted_in e1 ON e1.person_id = r.target_id
  JOIN graph_acted_in e2 ON e2.movie_id = e1.movie_id AND e2.person_id <> r.target_id
  JOIN graph_acted_in e3 ON e3.person_id = e2.person_id
  JOIN graph_acted_in e4 ON e4.movie_id = e3.movie_id AND e4.person_id <> e2.person_id
  WHERE e4.person_id <> r.target_id
    AND NOT EXISTS (SELECT 1 FROM graph_acted_in o WHERE o.person_id = r.target_id AND o.movie_id = e3.movie_id))
SELECT paths.target_name, p.name AS candidate_name, count(DISTINCT paths.movie_id) AS score
FROM paths LEFT JOIN graph_persons p ON p.id = paths.candidate_id
GROUP BY ALL
