-- Per actor: movies, movies with a known release date, and the first and last such date.
WITH d AS (SELECT id AS movie_id,
                  CASE WHEN release_date <> '1900-01-01' AND regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS released
           FROM graph_movies)
SELECT e.person_id, count(*) AS movies, count(d.released) AS dated_movies,
       min(d.released) AS first_release, max(d.released) AS last_release
FROM (SELECT DISTINCT person_id, movie_id FROM graph_acted_in) e LEFT JOIN d USING (movie_id)
GROUP BY e.person_id
