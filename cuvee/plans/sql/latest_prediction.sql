-- Most recent clean row per model by real time.
WITH norm AS (
  SELECT DISTINCT try_strptime(datetime, '%m/%d/%Y, %H:%M:%S') AS scored_at, model_name, model_version,
         reading_id, prediction, label
  FROM wine_predictions
)
SELECT model_name, scored_at, model_version, reading_id, prediction, label FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY scored_at DESC, model_version DESC,
         reading_id DESC, prediction DESC, label DESC NULLS LAST) AS rn
  FROM norm WHERE scored_at IS NOT NULL
) WHERE rn = 1
