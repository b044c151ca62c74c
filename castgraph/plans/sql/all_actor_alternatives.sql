-- The five best candidates for every actor of the graph (path enumeration).
WITH t AS (SELECT DISTINCT person_id AS target_id FROM graph_acted_in),
paths AS (
  SELECT DISTINCT t.target_id, e3.movie_id, e4.person_id AS candidate_id
  FROM t
  JOIN graph_acted_in e1 ON e1.person_id = t.target_id
  JOIN graph_acted_in e2 ON e2.movie_id = e1.movie_id AND e2.person_id <> t.target_id
  JOIN graph_acted_in e3 ON e3.person_id = e2.person_id
  JOIN graph_acted_in e4 ON e4.movie_id = e3.movie_id AND e4.person_id <> e2.person_id
  WHERE e4.person_id <> t.target_id
    AND NOT EXISTS (SELECT 1 FROM graph_acted_in o WHERE o.person_id = t.target_id AND o.movie_id = e3.movie_id)),
scores AS (SELECT target_id, candidate_id, count(DISTINCT movie_id) AS similarity_score FROM paths GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY target_id ORDER BY similarity_score DESC, candidate_id) AS rank
           FROM scores)
SELECT target_id, candidate_id, similarity_score, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 5
