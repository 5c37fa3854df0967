-- count, distinct values, top value (ties to the first in binary order) and its frequency.
WITH long AS (
  SELECT 'type' AS column_name, type AS value FROM wine_readings WHERE type IS NOT NULL
  UNION ALL SELECT 'source_file', source_file FROM wine_readings WHERE source_file IS NOT NULL
), per_value AS (
  SELECT column_name, value, count(*) AS c FROM long GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY c DESC, value COLLATE "binary" ASC) AS rn FROM per_value
)
SELECT column_name, sum(c) AS count, count(*) AS unique,
       max(CASE WHEN rn = 1 THEN value END) AS top, max(c) AS freq
FROM ranked GROUP BY column_name
