-- Every logged prediction with the grade of its wine's latest delivery (largest on ties).
WITH o AS (
  SELECT reading_id, max(quality) AS outcome FROM (
    SELECT reading_id, quality, received_at, max(received_at) OVER (PARTITION BY reading_id) AS last_at FROM wine_readings
  ) WHERE received_at = last_at GROUP BY reading_id
)
SELECT p.datetime, p.model_name, p.model_version, p.reading_id, p.prediction, p.label, o.outcome
FROM wine_predictions p LEFT JOIN o USING (reading_id)
