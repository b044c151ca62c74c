-- Co-star names per movie title for each requested person id, the ten smallest titles, null last.
WITH t AS (SELECT DISTINCT person_id AS target_id FROM lookup_targets WHERE person_id IS NOT NULL),
rows AS (
  SELECT DISTINCT t.target_id, a.movie_id, b.person_id AS co_star_id
  FROM t JOIN graph_acted_in a ON a.person_id = t.target_id
  JOIN graph_acted_in b ON b.movie_id = a.movie_id AND b.person_id <> t.target_id),
g AS (
  SELECT rows.target_id, m.title AS movie_title,
         list_sort(list(p.name) FILTER (WHERE p.name IS NOT NULL)) AS co_actors
  FROM rows LEFT JOIN graph_movies m ON m.id = rows.movie_id
  LEFT JOIN graph_persons p ON p.id = rows.co_star_id
  GROUP BY rows.target_id, m.title),
ranked AS (SELECT *, row_number() OVER (PARTITION BY target_id ORDER BY movie_title ASC NULLS LAST) AS rk FROM g)
SELECT target_id, movie_title, coalesce(co_actors, []) AS co_actors FROM ranked WHERE rk <= 10
