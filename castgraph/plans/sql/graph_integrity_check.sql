-- Six integrity counts over the stored graph.
SELECT 'duplicate_movie_id' AS "check", coalesce(sum(n), 0)::BIGINT AS violations
  FROM (SELECT count(*) AS n FROM graph_movies WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'duplicate_person_id', coalesce(sum(n), 0)::BIGINT
  FROM (SELECT count(*) AS n FROM graph_persons WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'duplicate_edge', coalesce(sum(n), 0)::BIGINT
  FROM (SELECT count(*) AS n FROM graph_acted_in WHERE person_id IS NOT NULL AND movie_id IS NOT NULL
        GROUP BY person_id, movie_id HAVING count(*) > 1)
UNION ALL SELECT 'edge_without_person', count(*) FROM graph_acted_in e
  WHERE e.person_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM graph_persons p WHERE p.id = e.person_id)
UNION ALL SELECT 'edge_without_movie', count(*) FROM graph_acted_in e
  WHERE e.movie_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM graph_movies m WHERE m.id = e.movie_id)
UNION ALL SELECT 'null_key', (SELECT count(*) FROM graph_movies WHERE id IS NULL)
  + (SELECT count(*) FROM graph_persons WHERE id IS NULL)
  + (SELECT count(*) FROM graph_acted_in WHERE person_id IS NULL OR movie_id IS NULL)
