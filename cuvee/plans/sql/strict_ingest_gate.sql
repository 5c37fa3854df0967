-- Per iris delivery: rows, failed values, accepted and rows written.
WITH long AS (
  SELECT obs_id, delivery_id, 'sepal_length' AS column_name, sepal_length AS value FROM iris_measurements
  UNION ALL SELECT obs_id, delivery_id, 'sepal_width' AS column_name, sepal_width AS value FROM iris_measurements
  UNION ALL SELECT obs_id, delivery_id, 'petal_length' AS column_name, petal_length AS value FROM iris_measurements
  UNION ALL SELECT obs_id, delivery_id, 'petal_width' AS column_name, petal_width AS value FROM iris_measurements
), rules AS (SELECT DISTINCT column_name, min_value, max_value FROM expectation_rules WHERE suite_name = 'iris_ranges'),
fails AS (
  SELECT l.delivery_id, count(*) AS f FROM long l JOIN rules r USING (column_name)
  WHERE l.value < r.min_value OR l.value > r.max_value GROUP BY l.delivery_id
), d AS (SELECT delivery_id, count(*) AS rows FROM iris_measurements GROUP BY delivery_id)
SELECT d.delivery_id, d.rows, coalesce(fails.f, 0) AS failed_values, coalesce(fails.f, 0) = 0 AS accepted,
       CASE WHEN coalesce(fails.f, 0) = 0 THEN d.rows ELSE 0 END AS written_rows
FROM d LEFT JOIN fails USING (delivery_id)
