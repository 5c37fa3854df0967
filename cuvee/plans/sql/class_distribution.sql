-- Quartiles and a 50-point Gaussian kernel density per grade and measurement.
WITH long AS (
  SELECT quality, 'fixed_acid' AS column_name, CASE WHEN isnan(fixed_acidity) THEN NULL ELSE fixed_acidity END AS value FROM wine_readings
  UNION ALL SELECT quality, 'volatile_acid' AS column_name, CASE WHEN isnan(volatile_acidity) THEN NULL ELSE volatile_acidity END AS value FROM wine_readings
  UNION ALL SELECT quality, 'citric_acid' AS column_name, CASE WHEN isnan(citric_acid) THEN NULL ELSE citric_acid END AS value FROM wine_readings
  UNION ALL SELECT quality, 'residual_sugar' AS column_name, CASE WHEN isnan(residual_sugar) THEN NULL ELSE residual_sugar END AS value FROM wine_readings
  UNION ALL SELECT quality, 'chlorides' AS column_name, CASE WHEN isnan(chlorides) THEN NULL ELSE chlorides END AS value FROM wine_readings
  UNION ALL SELECT quality, 'free_sd' AS column_name, CASE WHEN isnan(free_sulfur_dioxide) THEN NULL ELSE free_sulfur_dioxide END AS value FROM wine_readings
  UNION ALL SELECT quality, 'total_sd' AS column_name, CASE WHEN isnan(total_sulfur_dioxide) THEN NULL ELSE total_sulfur_dioxide END AS value FROM wine_readings
  UNION ALL SELECT quality, 'density' AS column_name, CASE WHEN isnan(density) THEN NULL ELSE density END AS value FROM wine_readings
  UNION ALL SELECT quality, 'ph' AS column_name, CASE WHEN isnan(ph) THEN NULL ELSE ph END AS value FROM wine_readings
  UNION ALL SELECT quality, 'sulphates' AS column_name, CASE WHEN isnan(sulphates) THEN NULL ELSE sulphates END AS value FROM wine_readings
  UNION ALL SELECT quality, 'alcohol' AS column_name, CASE WHEN isnan(alcohol) THEN NULL ELSE alcohol END AS value FROM wine_readings
), vals AS (SELECT * FROM long WHERE quality IS NOT NULL AND value IS NOT NULL),
bounds AS (SELECT column_name, min(value) AS lo, max(value) AS hi FROM vals GROUP BY column_name),
grid AS (SELECT column_name, CAST(j AS INTEGER) AS point, lo + j * (hi - lo) / 49 AS x FROM bounds, range(0, 50) t(j)),
stats AS (
  SELECT quality, column_name, count(*) AS n, stddev_samp(value) * pow(count(*), -0.2) AS h,
         quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75
  FROM vals GROUP BY quality, column_name
), dens AS (
  SELECT v.quality, v.column_name, g.point,
         avg(exp(-((g.x - v.value) / s.h) * ((g.x - v.value) / s.h) / 2) / (s.h * sqrt(2 * pi()))) AS density
  FROM vals v JOIN stats s USING (quality, column_name) JOIN grid g USING (column_name)
  WHERE s.n >= 2 AND s.h > 0
  GROUP BY v.quality, v.column_name, g.point
)
SELECT s.quality, s.column_name, g.point, g.x, d.density, s.q25, s.q50, s.q75
FROM stats s JOIN grid g USING (column_name) LEFT JOIN dens d ON d.quality = s.quality AND d.column_name = s.column_name AND d.point = g.point
