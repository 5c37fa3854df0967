-- Per-class precision, recall, F1 and support per model with macro and weighted means.
WITH logged AS (SELECT DISTINCT * FROM wine_predictions), known AS (SELECT * FROM logged WHERE label IS NOT NULL),
classes AS (SELECT model_name, label AS c FROM known UNION SELECT model_name, prediction FROM known),
grid AS (SELECT a.model_name, a.c AS label, b.c AS prediction FROM classes a JOIN classes b USING (model_name)),
cells AS (SELECT model_name, label, prediction, count(*) AS n FROM known GROUP BY ALL),
conf AS (SELECT g.model_name, g.label, g.prediction, coalesce(c.n, 0) AS n FROM grid g LEFT JOIN cells c USING (model_name, label, prediction)),
per AS (
  SELECT model_name, c,
         coalesce((SELECT sum(n) FROM conf x WHERE x.model_name = k.model_name AND x.label = k.c), 0) AS support,
         coalesce((SELECT sum(n) FROM conf x WHERE x.model_name = k.model_name AND x.prediction = k.c), 0) AS predicted,
         coalesce((SELECT sum(n) FROM conf x WHERE x.model_name = k.model_name AND x.label = k.c AND x.prediction = k.c), 0) AS tp
  FROM classes k
), m AS (
  SELECT model_name, c, support,
         CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS p,
         CASE WHEN support > 0 THEN tp / support ELSE 0 END AS r
  FROM per
), f AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f1 FROM m)
SELECT model_name, CAST(c AS VARCHAR) AS class, p AS precision, r AS recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL
SELECT model_name, 'macro avg', avg(p), avg(r), avg(f1), CAST(sum(support) AS BIGINT) FROM f GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM f GROUP BY model_name
