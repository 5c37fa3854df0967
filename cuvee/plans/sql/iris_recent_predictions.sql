-- The four most recent clean rows of the iris log.
WITH norm AS (
  SELECT DISTINCT try_strptime(datetime, '%m/%d/%Y, %H:%M:%S') AS scored_at, model_version, prediction, label
  FROM iris_predictions
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY scored_at DESC, model_version ASC NULLS FIRST, prediction ASC NULLS FIRST,
         label ASC NULLS FIRST) AS INTEGER) AS rank, scored_at, model_version, prediction, label
  FROM norm WHERE scored_at IS NOT NULL
) WHERE rank <= 4
