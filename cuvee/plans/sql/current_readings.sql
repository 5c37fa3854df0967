-- The latest delivery of each reading (exact copies count once).
WITH r AS (
  SELECT DISTINCT reading_id, winery_id, measured_at, received_at, type, CASE WHEN isnan(fixed_acidity) THEN NULL ELSE fixed_acidity END AS fixed_acid, CASE WHEN isnan(volatile_acidity) THEN NULL ELSE volatile_acidity END AS volatile_acid, CASE WHEN isnan(citric_acid) THEN NULL ELSE citric_acid END AS citric_acid, CASE WHEN isnan(residual_sugar) THEN NULL ELSE residual_sugar END AS residual_sugar, CASE WHEN isnan(chlorides) THEN NULL ELSE chlorides END AS chlorides, CASE WHEN isnan(free_sulfur_dioxide) THEN NULL ELSE free_sulfur_dioxide END AS free_sd, CASE WHEN isnan(total_sulfur_dioxide) THEN NULL ELSE total_sulfur_dioxide END AS total_sd, CASE WHEN isnan(density) THEN NULL ELSE density END AS density, CASE WHEN isnan(ph) THEN NULL ELSE ph END AS ph, CASE WHEN isnan(sulphates) THEN NULL ELSE sulphates END AS sulphates, CASE WHEN isnan(alcohol) THEN NULL ELSE alcohol END AS alcohol, quality
  FROM wine_readings
), latest AS (
  SELECT *, max(received_at) OVER (PARTITION BY reading_id) AS last_at FROM r
)
SELECT reading_id, winery_id, measured_at, received_at, type, fixed_acid, volatile_acid, citric_acid, residual_sugar, chlorides, free_sd, total_sd, density, ph, sulphates, alcohol, quality FROM latest WHERE received_at = last_at
