-- Readings strictly inside the 1.5 x IQR fences of every measurement.
WITH r AS (
  SELECT reading_id, received_at, CASE WHEN isnan(fixed_acidity) THEN NULL ELSE fixed_acidity END AS fixed_acid, CASE WHEN isnan(volatile_acidity) THEN NULL ELSE volatile_acidity END AS volatile_acid, CASE WHEN isnan(citric_acid) THEN NULL ELSE citric_acid END AS citric_acid, CASE WHEN isnan(residual_sugar) THEN NULL ELSE residual_sugar END AS residual_sugar, CASE WHEN isnan(chlorides) THEN NULL ELSE chlorides END AS chlorides, CASE WHEN isnan(free_sulfur_dioxide) THEN NULL ELSE free_sulfur_dioxide END AS free_sd, CASE WHEN isnan(total_sulfur_dioxide) THEN NULL ELSE total_sulfur_dioxide END AS total_sd, CASE WHEN isnan(density) THEN NULL ELSE density END AS density, CASE WHEN isnan(ph) THEN NULL ELSE ph END AS ph, CASE WHEN isnan(sulphates) THEN NULL ELSE sulphates END AS sulphates, CASE WHEN isnan(alcohol) THEN NULL ELSE alcohol END AS alcohol FROM wine_readings
), c AS (SELECT * FROM r WHERE fixed_acid IS NOT NULL AND volatile_acid IS NOT NULL AND citric_acid IS NOT NULL AND residual_sugar IS NOT NULL AND chlorides IS NOT NULL AND free_sd IS NOT NULL AND total_sd IS NOT NULL AND density IS NOT NULL AND ph IS NOT NULL AND sulphates IS NOT NULL AND alcohol IS NOT NULL),
f AS (SELECT round(quantile_cont(fixed_acid, 0.25), 9) AS fixed_acid_q1, round(quantile_cont(fixed_acid, 0.75), 9) AS fixed_acid_q3,
       round(quantile_cont(volatile_acid, 0.25), 9) AS volatile_acid_q1, round(quantile_cont(volatile_acid, 0.75), 9) AS volatile_acid_q3,
       round(quantile_cont(citric_acid, 0.25), 9) AS citric_acid_q1, round(quantile_cont(citric_acid, 0.75), 9) AS citric_acid_q3,
       round(quantile_cont(residual_sugar, 0.25), 9) AS residual_sugar_q1, round(quantile_cont(residual_sugar, 0.75), 9) AS residual_sugar_q3,
       round(quantile_cont(chlorides, 0.25), 9) AS chlorides_q1, round(quantile_cont(chlorides, 0.75), 9) AS chlorides_q3,
       round(quantile_cont(free_sd, 0.25), 9) AS free_sd_q1, round(quantile_cont(free_sd, 0.75), 9) AS free_sd_q3,
       round(quantile_cont(total_sd, 0.25), 9) AS total_sd_q1, round(quantile_cont(total_sd, 0.75), 9) AS total_sd_q3,
       round(quantile_cont(density, 0.25), 9) AS density_q1, round(quantile_cont(density, 0.75), 9) AS density_q3,
       round(quantile_cont(ph, 0.25), 9) AS ph_q1, round(quantile_cont(ph, 0.75), 9) AS ph_q3,
       round(quantile_cont(sulphates, 0.25), 9) AS sulphates_q1, round(quantile_cont(sulphates, 0.75), 9) AS sulphates_q3,
       round(quantile_cont(alcohol, 0.25), 9) AS alcohol_q1, round(quantile_cont(alcohol, 0.75), 9) AS alcohol_q3 FROM c)
SELECT r.reading_id, r.received_at, r.fixed_acid, r.volatile_acid, r.citric_acid, r.residual_sugar, r.chlorides, r.free_sd, r.total_sd, r.density, r.ph, r.sulphates, r.alcohol
FROM c r, f
WHERE r.fixed_acid > round(f.fixed_acid_q1 - 1.5 * (f.fixed_acid_q3 - f.fixed_acid_q1), 9) AND r.fixed_acid < round(f.fixed_acid_q3 + 1.5 * (f.fixed_acid_q3 - f.fixed_acid_q1), 9)
  AND r.volatile_acid > round(f.volatile_acid_q1 - 1.5 * (f.volatile_acid_q3 - f.volatile_acid_q1), 9) AND r.volatile_acid < round(f.volatile_acid_q3 + 1.5 * (f.volatile_acid_q3 - f.volatile_acid_q1), 9)
  AND r.citric_acid > round(f.citric_acid_q1 - 1.5 * (f.citric_acid_q3 - f.citric_acid_q1), 9) AND r.citric_acid < round(f.citric_acid_q3 + 1.5 * (f.citric_acid_q3 - f.citric_acid_q1), 9)
  AND r.residual_sugar > round(f.residual_sugar_q1 - 1.5 * (f.residual_sugar_q3 - f.residual_sugar_q1), 9) AND r.residual_sugar < round(f.residual_sugar_q3 + 1.5 * (f.residual_sugar_q3 - f.residual_sugar_q1), 9)
  AND r.chlorides > round(f.chlorides_q1 - 1.5 * (f.chlorides_q3 - f.chlorides_q1), 9) AND r.chlorides < round(f.chlorides_q3 + 1.5 * (f.chlorides_q3 - f.chlorides_q1), 9)
  AND r.free_sd > round(f.free_sd_q1 - 1.5 * (f.free_sd_q3 - f.free_sd_q1), 9) AND r.free_sd < round(f.free_sd_q3 + 1.5 * (f.free_sd_q3 - f.free_sd_q1), 9)
  AND r.total_sd > round(f.total_sd_q1 - 1.5 * (f.total_sd_q3 - f.total_sd_q1), 9) AND r.total_sd < round(f.total_sd_q3 + 1.5 * (f.total_sd_q3 - f.total_sd_q1), 9)
  AND r.density > round(f.density_q1 - 1.5 * (f.density_q3 - f.density_q1), 9) AND r.density < round(f.density_q3 + 1.5 * (f.density_q3 - f.density_q1), 9)
  AND r.ph > round(f.ph_q1 - 1.5 * (f.ph_q3 - f.ph_q1), 9) AND r.ph < round(f.ph_q3 + 1.5 * (f.ph_q3 - f.ph_q1), 9)
  AND r.sulphates > round(f.sulphates_q1 - 1.5 * (f.sulphates_q3 - f.sulphates_q1), 9) AND r.sulphates < round(f.sulphates_q3 + 1.5 * (f.sulphates_q3 - f.sulphates_q1), 9)
  AND r.alcohol > round(f.alcohol_q1 - 1.5 * (f.alcohol_q3 - f.alcohol_q1), 9) AND r.alcohol < round(f.alcohol_q3 + 1.5 * (f.alcohol_q3 - f.alcohol_q1), 9)
