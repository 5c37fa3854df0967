-- The four most recent clean rows of the whole log.
WITH norm AS (
  SELECT DISTINCT try_strptime(datetime, '%m/%d/%Y, %H:%M:%S') AS scored_at, model_name, model_version,
         reading_id, prediction, label
  FROM wine_predictions
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY scored_at DESC, model_name ASC NULLS FIRST, model_version ASC NULLS FIRST,
         reading_id ASC NULLS FIRST, prediction ASC NULLS FIRST, label ASC NULLS FIRST) AS INTEGER) AS rank,
         scored_at, model_name, model_version, reading_id, prediction, label
  FROM norm WHERE scored_at IS NOT NULL
) WHERE rank <= 4
