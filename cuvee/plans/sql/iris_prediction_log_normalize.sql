-- Clean iris log rows with a real timestamp, copies removed.
WITH norm AS (
  SELECT DISTINCT try_strptime(datetime, '%m/%d/%Y, %H:%M:%S') AS scored_at, model_version, prediction, label
  FROM iris_predictions
)
SELECT * FROM norm
