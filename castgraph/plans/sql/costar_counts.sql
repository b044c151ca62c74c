-- Movies shared by each unordered pair of actors.
SELECT a.person_id AS person_a, b.person_id AS person_b, count(DISTINCT a.movie_id) AS shared_movies
FROM graph_acted_in a JOIN graph_acted_in b ON a.movie_id = b.movie_id AND a.person_id < b.person_id
GROUP BY ALL
