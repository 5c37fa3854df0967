-- 20 equal-width bins per measurement, empty bins included.
WITH long AS (
  SELECT 'fixed_acid' AS column_name, CASE WHEN isnan(fixed_acidity) THEN NULL ELSE fixed_acidity END AS value FROM wine_readings
  UNION ALL SELECT 'volatile_acid' AS column_name, CASE WHEN isnan(volatile_acidity) THEN NULL ELSE volatile_acidity END AS value FROM wine_readings
  UNION ALL SELECT 'citric_acid' AS column_name, CASE WHEN isnan(citric_acid) THEN NULL ELSE citric_acid END AS value FROM wine_readings
  UNION ALL SELECT 'residual_sugar' AS column_name, CASE WHEN isnan(residual_sugar) THEN NULL ELSE residual_sugar END AS value FROM wine_readings
  UNION ALL SELECT 'chlorides' AS column_name, CASE WHEN isnan(chlorides) THEN NULL ELSE chlorides END AS value FROM wine_readings
  UNION ALL SELECT 'free_sd' AS column_name, CASE WHEN isnan(free_sulfur_dioxide) THEN NULL ELSE free_sulfur_dioxide END AS value FROM wine_readings
  UNION ALL SELECT 'total_sd' AS column_name, CASE WHEN isnan(total_sulfur_dioxide) THEN NULL ELSE total_sulfur_dioxide END AS value FROM wine_readings
  UNION ALL SELECT 'density' AS column_name, CASE WHEN isnan(density) THEN NULL ELSE density END AS value FROM wine_readings
  UNION ALL SELECT 'ph' AS column_name, CASE WHEN isnan(ph) THEN NULL ELSE ph END AS value FROM wine_readings
  UNION ALL SELECT 'sulphates' AS column_name, CASE WHEN isnan(sulphates) THEN NULL ELSE sulphates END AS value FROM wine_readings
  UNION ALL SELECT 'alcohol' AS column_name, CASE WHEN isnan(alcohol) THEN NULL ELSE alcohol END AS value FROM wine_readings
), vals AS (SELECT * FROM long WHERE value IS NOT NULL),
bounds AS (SELECT column_name, min(value) AS lo, max(value) AS hi FROM vals GROUP BY column_name),
binned AS (
  SELECT v.column_name,
         CASE WHEN b.hi = b.lo THEN 1 ELSE least(20, 1 + CAST(floor(20 * (v.value - b.lo) / (b.hi - b.lo)) AS INTEGER)) END AS bin
  FROM vals v JOIN bounds b USING (column_name)
), counts AS (SELECT column_name, bin, count(*) AS n FROM binned GROUP BY ALL),
grid AS (SELECT column_name, lo, hi, unnest(range(1, 21)) AS bin FROM bounds)
SELECT g.column_name, CAST(g.bin AS INTEGER) AS bin, g.lo + (g.bin - 1) * (g.hi - g.lo) / 20 AS lower,
       g.lo + g.bin * (g.hi - g.lo) / 20 AS upper, coalesce(c.n, 0) AS n
FROM grid g LEFT JOIN counts c USING (column_name, bin)
