-- The five candidates per requested id with the highest Jaccard overlap of co-star sets.
WITH c AS (SELECT DISTINCT a.person_id AS p, b.person_id AS q
           FROM graph_acted_in a JOIN graph_acted_in b ON a.movie_id = b.movie_id AND a.person_id <> b.person_id),
sz AS (SELECT p, count(*) AS n FROM c GROUP BY p),
t AS (SELECT DISTINCT person_id AS target_id FROM lookup_targets WHERE person_id IS NOT NULL),
inter AS (SELECT t.target_id, c2.q AS candidate_id, count(*) AS shared
          FROM t JOIN c c1 ON c1.p = t.target_id JOIN c c2 ON c2.p = c1.q
          WHERE c2.q <> t.target_id GROUP BY ALL),
j AS (SELECT i.target_id, i.candidate_id, i.shared / (a.n + b.n - i.shared) AS jaccard
      FROM inter i JOIN sz a ON a.p = i.target_id JOIN sz b ON b.p = i.candidate_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY target_id ORDER BY jaccard DESC, candidate_id) AS rank FROM j)
SELECT target_id, candidate_id, jaccard, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 5
