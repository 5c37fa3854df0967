-- Stored history merged with an overlapping new batch, each row once.
WITH norm AS (
  SELECT DISTINCT try_strptime(datetime, '%m/%d/%Y, %H:%M:%S') AS scored_at, model_name, model_version,
         reading_id, prediction, label
  FROM wine_predictions
), timed AS (SELECT * FROM norm WHERE scored_at IS NOT NULL),
hist AS (SELECT * FROM timed WHERE scored_at < TIMESTAMP '2026-04-01 00:00:00'),
new AS (SELECT * FROM timed WHERE scored_at >= TIMESTAMP '2026-03-25 00:00:00')
SELECT DISTINCT * FROM (
  SELECT * FROM hist h WHERE NOT EXISTS (
    SELECT 1 FROM new n WHERE n.model_name = h.model_name AND n.model_version = h.model_version
      AND n.reading_id = h.reading_id AND n.scored_at = h.scored_at)
  UNION ALL SELECT * FROM new
)
