-- Per recorded species and measurement: rows, count, mean, std, min, quartiles, max.
WITH long AS (
  SELECT variety, 'sepal_length' AS column_name, sepal_length AS value FROM iris_measurements
  UNION ALL SELECT variety, 'sepal_width' AS column_name, sepal_width AS value FROM iris_measurements
  UNION ALL SELECT variety, 'petal_length' AS column_name, petal_length AS value FROM iris_measurements
  UNION ALL SELECT variety, 'petal_width' AS column_name, petal_width AS value FROM iris_measurements
)
SELECT variety, column_name, count(*) AS rows, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM long GROUP BY variety, column_name
