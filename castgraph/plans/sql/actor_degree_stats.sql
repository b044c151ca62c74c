-- Movies and distinct co-stars per stored person.
WITH e AS (SELECT DISTINCT person_id, movie_id FROM graph_acted_in
           WHERE person_id IN (SELECT id FROM graph_persons)),
m AS (SELECT person_id, count(*) AS movies FROM e GROUP BY ALL),
c AS (SELECT a.person_id, count(DISTINCT b.person_id) AS co_stars
      FROM e a JOIN e b ON a.movie_id = b.movie_id AND a.person_id <> b.person_id GROUP BY ALL)
SELECT p.id, coalesce(m.movies, 0) AS movies, coalesce(c.co_stars, 0) AS co_stars
FROM (SELECT DISTINCT id FROM graph_persons WHERE id IS NOT NULL) p
LEFT JOIN m ON m.person_id = p.id LEFT JOIN c ON c.person_id = p.id
