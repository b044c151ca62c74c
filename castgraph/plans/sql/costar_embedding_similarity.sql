-- Cosine and (1 + cosine) / 2 for every co-star pair with usable embeddings.
WITH dim AS (SELECT len(embedding) AS d FROM graph_persons WHERE embedding IS NOT NULL
             GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
u AS (SELECT id, embedding::DOUBLE[] AS v FROM graph_persons
      WHERE embedding IS NOT NULL AND len(embedding) = (SELECT d FROM dim)
        AND len(list_filter(embedding, lambda x: isnan(x) OR isinf(x))) = 0
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
pairs AS (SELECT DISTINCT a.person_id AS person_a, b.person_id AS person_b
          FROM graph_acted_in a JOIN graph_acted_in b ON a.movie_id = b.movie_id AND a.person_id < b.person_id),
c AS (SELECT person_a, person_b,
             greatest(-1, least(1, list_dot_product(x.v, y.v) / (sqrt(list_dot_product(x.v, x.v)) * sqrt(list_dot_product(y.v, y.v))))) AS cosine
      FROM pairs JOIN u x ON x.id = person_a JOIN u y ON y.id = person_b)
SELECT person_a, person_b, cosine, (1 + cosine) / 2 AS score FROM c
