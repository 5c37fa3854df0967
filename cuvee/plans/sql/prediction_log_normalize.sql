-- Clean log rows with a real timestamp, copies removed.
WITH norm AS (
  SELECT DISTINCT try_strptime(datetime, '%m/%d/%Y, %H:%M:%S') AS scored_at, model_name, model_version,
         reading_id, prediction, label
  FROM wine_predictions
)
SELECT * FROM norm
