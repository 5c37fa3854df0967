-- Iris confusion matrix, only when exactly three species were predicted.
WITH logged AS (SELECT DISTINCT * FROM iris_predictions), known AS (SELECT * FROM logged WHERE label IS NOT NULL),
classes AS (SELECT label AS c FROM known UNION SELECT prediction FROM known),
grid AS (SELECT a.c AS label, b.c AS prediction FROM classes a, classes b),
cells AS (SELECT label, prediction, count(*) AS n FROM known GROUP BY ALL)
SELECT g.label, g.prediction, coalesce(c.n, 0) AS n
FROM grid g LEFT JOIN cells c USING (label, prediction)
WHERE (SELECT count(DISTINCT prediction) FROM known) = 3
