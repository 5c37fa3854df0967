-- Daily accuracy per model over known labels.
WITH norm AS (
  SELECT DISTINCT try_strptime(datetime, '%m/%d/%Y, %H:%M:%S') AS scored_at, model_name, model_version,
         reading_id, prediction, label
  FROM wine_predictions
)
SELECT CAST(scored_at AS DATE) AS day, model_name, count(*) AS rows, count(label) AS labelled,
       count(CASE WHEN label = prediction THEN 1 END) AS correct,
       CASE WHEN count(label) > 0 THEN count(CASE WHEN label = prediction THEN 1 END) / count(label) END AS accuracy
FROM norm WHERE scored_at IS NOT NULL GROUP BY ALL
