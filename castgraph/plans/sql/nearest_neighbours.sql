-- The six closest usable embeddings to each requested id's own, itself included.
WITH dim AS (SELECT len(embedding) AS d FROM graph_persons WHERE embedding IS NOT NULL
             GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
u AS (SELECT id, name, embedding::DOUBLE[] AS v FROM graph_persons
      WHERE embedding IS NOT NULL AND len(embedding) = (SELECT d FROM dim)
        AND len(list_filter(embedding, lambda x: isnan(x) OR isinf(x))) = 0
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
t AS (SELECT DISTINCT person_id AS target_id FROM lookup_targets WHERE person_id IS NOT NULL),
s AS (SELECT a.id AS target_id, b.id AS neighbour_id,
             (1 + list_dot_product(a.v, b.v) / (sqrt(list_dot_product(a.v, a.v)) * sqrt(list_dot_product(b.v, b.v)))) / 2 AS score
      FROM u a JOIN t ON t.target_id = a.id CROSS JOIN u b),
ranked AS (SELECT *, row_number() OVER (PARTITION BY target_id ORDER BY round(score, 12) DESC, neighbour_id) AS rank FROM s)
SELECT target_id, neighbour_id, score, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 6
