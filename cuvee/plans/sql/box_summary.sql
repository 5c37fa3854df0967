-- Quartiles, whiskers and outliers per measurement; a value on a fence is inside.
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
q AS (
  SELECT column_name, round(quantile_cont(value, 0.25), 9) AS q1, round(quantile_cont(value, 0.5), 9) AS median,
         round(quantile_cont(value, 0.75), 9) AS q3
  FROM vals GROUP BY column_name
), f AS (SELECT *, round(q1 - 1.5 * (q3 - q1), 9) AS lo, round(q3 + 1.5 * (q3 - q1), 9) AS hi FROM q)
SELECT f.column_name, f.q1, f.median, f.q3,
       min(CASE WHEN v.value >= f.lo THEN v.value END) AS lower_whisker,
       max(CASE WHEN v.value <= f.hi THEN v.value END) AS upper_whisker,
       count(CASE WHEN v.value < f.lo OR v.value > f.hi THEN 1 END) AS outliers
FROM vals v JOIN f USING (column_name) GROUP BY f.column_name, f.q1, f.median, f.q3
