-- Each requested name's persons, their movies and the other actors in them.
WITH r AS (SELECT DISTINCT t.actor_name AS target_name, p.id AS target_id
           FROM lookup_targets t JOIN graph_persons p ON p.name = t.actor_name)
SELECT DISTINCT r.target_name, r.target_id, a.movie_id, b.person_id AS co_star_id
FROM r JOIN graph_acted_in a ON a.person_id = r.target_id
JOIN graph_acted_in b ON b.movie_id = a.movie_id AND b.person_id <> r.target_id
