-- Whether each stored embedding can be searched, and the first reason it cannot.
WITH dim AS (SELECT len(embedding) AS d FROM graph_persons WHERE embedding IS NOT NULL
             GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
r AS (SELECT id, CASE
        WHEN embedding IS NULL THEN 'null'
        WHEN len(embedding) <> (SELECT d FROM dim) THEN 'wrong_length'
        WHEN len(list_filter(embedding, lambda x: isnan(x) OR isinf(x))) > 0 THEN 'non_finite'
        WHEN len(list_filter(embedding, lambda x: x <> 0)) = 0 THEN 'zero'
      END AS reason FROM graph_persons)
SELECT id, reason IS NULL AS usable, reason FROM r
