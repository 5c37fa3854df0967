-- Mean per grade and measurement with a 95% normal interval.
WITH long AS (
  SELECT 'fixed_acid' AS column_name, CASE WHEN isnan(fixed_acidity) THEN NULL ELSE fixed_acidity END AS value, quality FROM wine_readings
  UNION ALL SELECT 'volatile_acid' AS column_name, CASE WHEN isnan(volatile_acidity) THEN NULL ELSE volatile_acidity END AS value, quality FROM wine_readings
  UNION ALL SELECT 'citric_acid' AS column_name, CASE WHEN isnan(citric_acid) THEN NULL ELSE citric_acid END AS value, quality FROM wine_readings
  UNION ALL SELECT 'residual_sugar' AS column_name, CASE WHEN isnan(residual_sugar) THEN NULL ELSE residual_sugar END AS value, quality FROM wine_readings
  UNION ALL SELECT 'chlorides' AS column_name, CASE WHEN isnan(chlorides) THEN NULL ELSE chlorides END AS value, quality FROM wine_readings
  UNION ALL SELECT 'free_sd' AS column_name, CASE WHEN isnan(free_sulfur_dioxide) THEN NULL ELSE free_sulfur_dioxide END AS value, quality FROM wine_readings
  UNION ALL SELECT 'total_sd' AS column_name, CASE WHEN isnan(total_sulfur_dioxide) THEN NULL ELSE total_sulfur_dioxide END AS value, quality FROM wine_readings
  UNION ALL SELECT 'density' AS column_name, CASE WHEN isnan(density) THEN NULL ELSE density END AS value, quality FROM wine_readings
  UNION ALL SELECT 'ph' AS column_name, CASE WHEN isnan(ph) THEN NULL ELSE ph END AS value, quality FROM wine_readings
  UNION ALL SELECT 'sulphates' AS column_name, CASE WHEN isnan(sulphates) THEN NULL ELSE sulphates END AS value, quality FROM wine_readings
  UNION ALL SELECT 'alcohol' AS column_name, CASE WHEN isnan(alcohol) THEN NULL ELSE alcohol END AS value, quality FROM wine_readings
)
SELECT quality, column_name, count(*) AS n, avg(value) AS mean,
       CASE WHEN count(*) >= 2 THEN avg(value) - 1.96 * stddev_samp(value) / sqrt(count(*)) END AS ci_low,
       CASE WHEN count(*) >= 2 THEN avg(value) + 1.96 * stddev_samp(value) / sqrt(count(*)) END AS ci_high
FROM long WHERE quality IS NOT NULL AND value IS NOT NULL GROUP BY quality, column_name
