-- Typed person vertices from the latest document of each person.
SELECT id, name, coalesce(known_for_department, 'Acting') AS primary_role, CAST(popularity AS FLOAT) AS popularity
FROM person_docs WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, doc_id DESC) = 1
