-- Log rows, distinct predicted grades and distinct wines per model.
SELECT model_name, count(*) AS rows, count(DISTINCT prediction) AS distinct_predictions,
       count(DISTINCT reading_id) AS distinct_readings
FROM wine_predictions GROUP BY model_name
