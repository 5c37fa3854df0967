-- Values checked and failed per wine range rule (inclusive bounds, NULL bound no limit).
WITH long AS (
  SELECT 'fixed_acid' AS column_name, CASE WHEN isnan(fixed_acidity) THEN NULL ELSE fixed_acidity END AS value, source_file FROM wine_readings
  UNION ALL SELECT 'volatile_acid' AS column_name, CASE WHEN isnan(volatile_acidity) THEN NULL ELSE volatile_acidity END AS value, source_file FROM wine_readings
  UNION ALL SELECT 'citric_acid' AS column_name, CASE WHEN isnan(citric_acid) THEN NULL ELSE citric_acid END AS value, source_file FROM wine_readings
  UNION ALL SELECT 'residual_sugar' AS column_name, CASE WHEN isnan(residual_sugar) THEN NULL ELSE residual_sugar END AS value, source_file FROM wine_readings
  UNION ALL SELECT 'chlorides' AS column_name, CASE WHEN isnan(chlorides) THEN NULL ELSE chlorides END AS value, source_file FROM wine_readings
  UNION ALL SELECT 'free_sd' AS column_name, CASE WHEN isnan(free_sulfur_dioxide) THEN NULL ELSE free_sulfur_dioxide END AS value, source_file FROM wine_readings
  UNION ALL SELECT 'total_sd' AS column_name, CASE WHEN isnan(total_sulfur_dioxide) THEN NULL ELSE total_sulfur_dioxide END AS value, source_file FROM wine_readings
  UNION ALL SELECT 'density' AS column_name, CASE WHEN isnan(density) THEN NULL ELSE density END AS value, source_file FROM wine_readings
  UNION ALL SELECT 'ph' AS column_name, CASE WHEN isnan(ph) THEN NULL ELSE ph END AS value, source_file FROM wine_readings
  UNION ALL SELECT 'sulphates' AS column_name, CASE WHEN isnan(sulphates) THEN NULL ELSE sulphates END AS value, source_file FROM wine_readings
  UNION ALL SELECT 'alcohol' AS column_name, CASE WHEN isnan(alcohol) THEN NULL ELSE alcohol END AS value, source_file FROM wine_readings
), rules AS (SELECT DISTINCT column_name, min_value, max_value FROM expectation_rules WHERE suite_name = 'wine_ranges')
SELECT r.column_name, r.min_value, r.max_value, count(l.value) AS checked,
       count(CASE WHEN l.value < r.min_value OR l.value > r.max_value THEN 1 END) AS failed,
       count(CASE WHEN l.value < r.min_value OR l.value > r.max_value THEN 1 END) = 0 AS success
FROM rules r LEFT JOIN long l USING (column_name)
GROUP BY r.column_name, r.min_value, r.max_value
