-- Every stored person whose name equals a requested name exactly.
SELECT DISTINCT t.actor_name AS target_name, p.id AS person_id
FROM lookup_targets t JOIN graph_persons p ON p.name = t.actor_name
WHERE t.actor_name IS NOT NULL
