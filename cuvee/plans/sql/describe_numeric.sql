-- count, mean, sample std, min, interpolated quartiles and max per measurement and the grade.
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
  UNION ALL SELECT 'quality' AS column_name, CAST(quality AS DOUBLE) AS value FROM wine_readings
)
SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM long GROUP BY column_name
