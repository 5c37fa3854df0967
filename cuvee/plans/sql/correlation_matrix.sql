-- Pearson correlation of every ordered pair of measurements and the grade, pairwise-complete rows.
WITH v AS (
  SELECT CASE WHEN isnan(fixed_acidity) THEN NULL ELSE fixed_acidity END AS fixed_acid,
         CASE WHEN isnan(volatile_acidity) THEN NULL ELSE volatile_acidity END AS volatile_acid,
         CASE WHEN isnan(citric_acid) THEN NULL ELSE citric_acid END AS citric_acid,
         CASE WHEN isnan(residual_sugar) THEN NULL ELSE residual_sugar END AS residual_sugar,
         CASE WHEN isnan(chlorides) THEN NULL ELSE chlorides END AS chlorides,
         CASE WHEN isnan(free_sulfur_dioxide) THEN NULL ELSE free_sulfur_dioxide END AS free_sd,
         CASE WHEN isnan(total_sulfur_dioxide) THEN NULL ELSE total_sulfur_dioxide END AS total_sd,
         CASE WHEN isnan(density) THEN NULL ELSE density END AS density,
         CASE WHEN isnan(ph) THEN NULL ELSE ph END AS ph,
         CASE WHEN isnan(sulphates) THEN NULL ELSE sulphates END AS sulphates,
         CASE WHEN isnan(alcohol) THEN NULL ELSE alcohol END AS alcohol,
         CAST(quality AS DOUBLE) AS quality
  FROM wine_readings
)
SELECT 'fixed_acid' AS column_a, 'fixed_acid' AS column_b, CASE WHEN regr_count(fixed_acid, fixed_acid) >= 2 AND var_pop(fixed_acid) FILTER (WHERE fixed_acid IS NOT NULL) > 0 AND var_pop(fixed_acid) FILTER (WHERE fixed_acid IS NOT NULL) > 0 THEN 1.0 END AS corr FROM v
UNION ALL
SELECT 'fixed_acid' AS column_a, 'volatile_acid' AS column_b, CASE WHEN regr_count(volatile_acid, fixed_acid) >= 2 AND var_pop(fixed_acid) FILTER (WHERE volatile_acid IS NOT NULL) > 0 AND var_pop(volatile_acid) FILTER (WHERE fixed_acid IS NOT NULL) > 0 THEN corr(fixed_acid, volatile_acid) END AS corr FROM v
UNION ALL
SELECT 'fixed_acid' AS column_a, 'citric_acid' AS column_b, CASE WHEN regr_count(citric_acid, fixed_acid) >= 2 AND var_pop(fixed_acid) FILTER (WHERE citric_acid IS NOT NULL) > 0 AND var_pop(citric_acid) FILTER (WHERE fixed_acid IS NOT NULL) > 0 THEN corr(fixed_acid, citric_acid) END AS corr FROM v
UNION ALL
SELECT 'fixed_acid' AS column_a, 'residual_sugar' AS column_b, CASE WHEN regr_count(residual_sugar, fixed_acid) >= 2 AND var_pop(fixed_acid) FILTER (WHERE residual_sugar IS NOT NULL) > 0 AND var_pop(residual_sugar) FILTER (WHERE fixed_acid IS NOT NULL) > 0 THEN corr(fixed_acid, residual_sugar) END AS corr FROM v
UNION ALL
SELECT 'fixed_acid' AS column_a, 'chlorides' AS column_b, CASE WHEN regr_count(chlorides, fixed_acid) >= 2 AND var_pop(fixed_acid) FILTER (WHERE chlorides IS NOT NULL) > 0 AND var_pop(chlorides) FILTER (WHERE fixed_acid IS NOT NULL) > 0 THEN corr(fixed_acid, chlorides) END AS corr FROM v
UNION ALL
SELECT 'fixed_acid' AS column_a, 'free_sd' AS column_b, CASE WHEN regr_count(free_sd, fixed_acid) >= 2 AND var_pop(fixed_acid) FILTER (WHERE free_sd IS NOT NULL) > 0 AND var_pop(free_sd) FILTER (WHERE fixed_acid IS NOT NULL) > 0 THEN corr(fixed_acid, free_sd) END AS corr FROM v
UNION ALL
SELECT 'fixed_acid' AS column_a, 'total_sd' AS column_b, CASE WHEN regr_count(total_sd, fixed_acid) >= 2 AND var_pop(fixed_acid) FILTER (WHERE total_sd IS NOT NULL) > 0 AND var_pop(total_sd) FILTER (WHERE fixed_acid IS NOT NULL) > 0 THEN corr(fixed_acid, total_sd) END AS corr FROM v
UNION ALL
SELECT 'fixed_acid' AS column_a, 'density' AS column_b, CASE WHEN regr_count(density, fixed_acid) >= 2 AND var_pop(fixed_acid) FILTER (WHERE density IS NOT NULL) > 0 AND var_pop(density) FILTER (WHERE fixed_acid IS NOT NULL) > 0 THEN corr(fixed_acid, density) END AS corr FROM v
UNION ALL
SELECT 'fixed_acid' AS column_a, 'ph' AS column_b, CASE WHEN regr_count(ph, fixed_acid) >= 2 AND var_pop(fixed_acid) FILTER (WHERE ph IS NOT NULL) > 0 AND var_pop(ph) FILTER (WHERE fixed_acid IS NOT NULL) > 0 THEN corr(fixed_acid, ph) END AS corr FROM v
UNION ALL
SELECT 'fixed_acid' AS column_a, 'sulphates' AS column_b, CASE WHEN regr_count(sulphates, fixed_acid) >= 2 AND var_pop(fixed_acid) FILTER (WHERE sulphates IS NOT NULL) > 0 AND var_pop(sulphates) FILTER (WHERE fixed_acid IS NOT NULL) > 0 THEN corr(fixed_acid, sulphates) END AS corr FROM v
UNION ALL
SELECT 'fixed_acid' AS column_a, 'alcohol' AS column_b, CASE WHEN regr_count(alcohol, fixed_acid) >= 2 AND var_pop(fixed_acid) FILTER (WHERE alcohol IS NOT NULL) > 0 AND var_pop(alcohol) FILTER (WHERE fixed_acid IS NOT NULL) > 0 THEN corr(fixed_acid, alcohol) END AS corr FROM v
UNION ALL
SELECT 'fixed_acid' AS column_a, 'quality' AS column_b, CASE WHEN regr_count(quality, fixed_acid) >= 2 AND var_pop(fixed_acid) FILTER (WHERE quality IS NOT NULL) > 0 AND var_pop(quality) FILTER (WHERE fixed_acid IS NOT NULL) > 0 THEN corr(fixed_acid, quality) END AS corr FROM v
UNION ALL
SELECT 'volatile_acid' AS column_a, 'fixed_acid' AS column_b, CASE WHEN regr_count(fixed_acid, volatile_acid) >= 2 AND var_pop(volatile_acid) FILTER (WHERE fixed_acid IS NOT NULL) > 0 AND var_pop(fixed_acid) FILTER (WHERE volatile_acid IS NOT NULL) > 0 THEN corr(volatile_acid, fixed_acid) END AS corr FROM v
UNION ALL
SELECT 'volatile_acid' AS column_a, 'volatile_acid' AS column_b, CASE WHEN regr_count(volatile_acid, volatile_acid) >= 2 AND var_pop(volatile_acid) FILTER (WHERE volatile_acid IS NOT NULL) > 0 AND var_pop(volatile_acid) FILTER (WHERE volatile_acid IS NOT NULL) > 0 THEN 1.0 END AS corr FROM v
UNION ALL
SELECT 'volatile_acid' AS column_a, 'citric_acid' AS column_b, CASE WHEN regr_count(citric_acid, volatile_acid) >= 2 AND var_pop(volatile_acid) FILTER (WHERE citric_acid IS NOT NULL) > 0 AND var_pop(citric_acid) FILTER (WHERE volatile_acid IS NOT NULL) > 0 THEN corr(volatile_acid, citric_acid) END AS corr FROM v
UNION ALL
SELECT 'volatile_acid' AS column_a, 'residual_sugar' AS column_b, CASE WHEN regr_count(residual_sugar, volatile_acid) >= 2 AND var_pop(volatile_acid) FILTER (WHERE residual_sugar IS NOT NULL) > 0 AND var_pop(residual_sugar) FILTER (WHERE volatile_acid IS NOT NULL) > 0 THEN corr(volatile_acid, residual_sugar) END AS corr FROM v
UNION ALL
SELECT 'volatile_acid' AS column_a, 'chlorides' AS column_b, CASE WHEN regr_count(chlorides, volatile_acid) >= 2 AND var_pop(volatile_acid) FILTER (WHERE chlorides IS NOT NULL) > 0 AND var_pop(chlorides) FILTER (WHERE volatile_acid IS NOT NULL) > 0 THEN corr(volatile_acid, chlorides) END AS corr FROM v
UNION ALL
SELECT 'volatile_acid' AS column_a, 'free_sd' AS column_b, CASE WHEN regr_count(free_sd, volatile_acid) >= 2 AND var_pop(volatile_acid) FILTER (WHERE free_sd IS NOT NULL) > 0 AND var_pop(free_sd) FILTER (WHERE volatile_acid IS NOT NULL) > 0 THEN corr(volatile_acid, free_sd) END AS corr FROM v
UNION ALL
SELECT 'volatile_acid' AS column_a, 'total_sd' AS column_b, CASE WHEN regr_count(total_sd, volatile_acid) >= 2 AND var_pop(volatile_acid) FILTER (WHERE total_sd IS NOT NULL) > 0 AND var_pop(total_sd) FILTER (WHERE volatile_acid IS NOT NULL) > 0 THEN corr(volatile_acid, total_sd) END AS corr FROM v
UNION ALL
SELECT 'volatile_acid' AS column_a, 'density' AS column_b, CASE WHEN regr_count(density, volatile_acid) >= 2 AND var_pop(volatile_acid) FILTER (WHERE density IS NOT NULL) > 0 AND var_pop(density) FILTER (WHERE volatile_acid IS NOT NULL) > 0 THEN corr(volatile_acid, density) END AS corr FROM v
UNION ALL
SELECT 'volatile_acid' AS column_a, 'ph' AS column_b, CASE WHEN regr_count(ph, volatile_acid) >= 2 AND var_pop(volatile_acid) FILTER (WHERE ph IS NOT NULL) > 0 AND var_pop(ph) FILTER (WHERE volatile_acid IS NOT NULL) > 0 THEN corr(volatile_acid, ph) END AS corr FROM v
UNION ALL
SELECT 'volatile_acid' AS column_a, 'sulphates' AS column_b, CASE WHEN regr_count(sulphates, volatile_acid) >= 2 AND var_pop(volatile_acid) FILTER (WHERE sulphates IS NOT NULL) > 0 AND var_pop(sulphates) FILTER (WHERE volatile_acid IS NOT NULL) > 0 THEN corr(volatile_acid, sulphates) END AS corr FROM v
UNION ALL
SELECT 'volatile_acid' AS column_a, 'alcohol' AS column_b, CASE WHEN regr_count(alcohol, volatile_acid) >= 2 AND var_pop(volatile_acid) FILTER (WHERE alcohol IS NOT NULL) > 0 AND var_pop(alcohol) FILTER (WHERE volatile_acid IS NOT NULL) > 0 THEN corr(volatile_acid, alcohol) END AS corr FROM v
UNION ALL
SELECT 'volatile_acid' AS column_a, 'quality' AS column_b, CASE WHEN regr_count(quality, volatile_acid) >= 2 AND var_pop(volatile_acid) FILTER (WHERE quality IS NOT NULL) > 0 AND var_pop(quality) FILTER (WHERE volatile_acid IS NOT NULL) > 0 THEN corr(volatile_acid, quality) END AS corr FROM v
UNION ALL
SELECT 'citric_acid' AS column_a, 'fixed_acid' AS column_b, CASE WHEN regr_count(fixed_acid, citric_acid) >= 2 AND var_pop(citric_acid) FILTER (WHERE fixed_acid IS NOT NULL) > 0 AND var_pop(fixed_acid) FILTER (WHERE citric_acid IS NOT NULL) > 0 THEN corr(citric_acid, fixed_acid) END AS corr FROM v
UNION ALL
SELECT 'citric_acid' AS column_a, 'volatile_acid' AS column_b, CASE WHEN regr_count(volatile_acid, citric_acid) >= 2 AND var_pop(citric_acid) FILTER (WHERE volatile_acid IS NOT NULL) > 0 AND var_pop(volatile_acid) FILTER (WHERE citric_acid IS NOT NULL) > 0 THEN corr(citric_acid, volatile_acid) END AS corr FROM v
UNION ALL
SELECT 'citric_acid' AS column_a, 'citric_acid' AS column_b, CASE WHEN regr_count(citric_acid, citric_acid) >= 2 AND var_pop(citric_acid) FILTER (WHERE citric_acid IS NOT NULL) > 0 AND var_pop(citric_acid) FILTER (WHERE citric_acid IS NOT NULL) > 0 THEN 1.0 END AS corr FROM v
UNION ALL
SELECT 'citric_acid' AS column_a, 'residual_sugar' AS column_b, CASE WHEN regr_count(residual_sugar, citric_acid) >= 2 AND var_pop(citric_acid) FILTER (WHERE residual_sugar IS NOT NULL) > 0 AND var_pop(residual_sugar) FILTER (WHERE citric_acid IS NOT NULL) > 0 THEN corr(citric_acid, residual_sugar) END AS corr FROM v
UNION ALL
SELECT 'citric_acid' AS column_a, 'chlorides' AS column_b, CASE WHEN regr_count(chlorides, citric_acid) >= 2 AND var_pop(citric_acid) FILTER (WHERE chlorides IS NOT NULL) > 0 AND var_pop(chlorides) FILTER (WHERE citric_acid IS NOT NULL) > 0 THEN corr(citric_acid, chlorides) END AS corr FROM v
UNION ALL
SELECT 'citric_acid' AS column_a, 'free_sd' AS column_b, CASE WHEN regr_count(free_sd, citric_acid) >= 2 AND var_pop(citric_acid) FILTER (WHERE free_sd IS NOT NULL) > 0 AND var_pop(free_sd) FILTER (WHERE citric_acid IS NOT NULL) > 0 THEN corr(citric_acid, free_sd) END AS corr FROM v
UNION ALL
SELECT 'citric_acid' AS column_a, 'total_sd' AS column_b, CASE WHEN regr_count(total_sd, citric_acid) >= 2 AND var_pop(citric_acid) FILTER (WHERE total_sd IS NOT NULL) > 0 AND var_pop(total_sd) FILTER (WHERE citric_acid IS NOT NULL) > 0 THEN corr(citric_acid, total_sd) END AS corr FROM v
UNION ALL
SELECT 'citric_acid' AS column_a, 'density' AS column_b, CASE WHEN regr_count(density, citric_acid) >= 2 AND var_pop(citric_acid) FILTER (WHERE density IS NOT NULL) > 0 AND var_pop(density) FILTER (WHERE citric_acid IS NOT NULL) > 0 THEN corr(citric_acid, density) END AS corr FROM v
UNION ALL
SELECT 'citric_acid' AS column_a, 'ph' AS column_b, CASE WHEN regr_count(ph, citric_acid) >= 2 AND var_pop(citric_acid) FILTER (WHERE ph IS NOT NULL) > 0 AND var_pop(ph) FILTER (WHERE citric_acid IS NOT NULL) > 0 THEN corr(citric_acid, ph) END AS corr FROM v
UNION ALL
SELECT 'citric_acid' AS column_a, 'sulphates' AS column_b, CASE WHEN regr_count(sulphates, citric_acid) >= 2 AND var_pop(citric_acid) FILTER (WHERE sulphates IS NOT NULL) > 0 AND var_pop(sulphates) FILTER (WHERE citric_acid IS NOT NULL) > 0 THEN corr(citric_acid, sulphates) END AS corr FROM v
UNION ALL
SELECT 'citric_acid' AS column_a, 'alcohol' AS column_b, CASE WHEN regr_count(alcohol, citric_acid) >= 2 AND var_pop(citric_acid) FILTER (WHERE alcohol IS NOT NULL) > 0 AND var_pop(alcohol) FILTER (WHERE citric_acid IS NOT NULL) > 0 THEN corr(citric_acid, alcohol) END AS corr FROM v
UNION ALL
SELECT 'citric_acid' AS column_a, 'quality' AS column_b, CASE WHEN regr_count(quality, citric_acid) >= 2 AND var_pop(citric_acid) FILTER (WHERE quality IS NOT NULL) > 0 AND var_pop(quality) FILTER (WHERE citric_acid IS NOT NULL) > 0 THEN corr(citric_acid, quality) END AS corr FROM v
UNION ALL
SELECT 'residual_sugar' AS column_a, 'fixed_acid' AS column_b, CASE WHEN regr_count(fixed_acid, residual_sugar) >= 2 AND var_pop(residual_sugar) FILTER (WHERE fixed_acid IS NOT NULL) > 0 AND var_pop(fixed_acid) FILTER (WHERE residual_sugar IS NOT NULL) > 0 THEN corr(residual_sugar, fixed_acid) END AS corr FROM v
UNION ALL
SELECT 'residual_sugar' AS column_a, 'volatile_acid' AS column_b, CASE WHEN regr_count(volatile_acid, residual_sugar) >= 2 AND var_pop(residual_sugar) FILTER (WHERE volatile_acid IS NOT NULL) > 0 AND var_pop(volatile_acid) FILTER (WHERE residual_sugar IS NOT NULL) > 0 THEN corr(residual_sugar, volatile_acid) END AS corr FROM v
UNION ALL
SELECT 'residual_sugar' AS column_a, 'citric_acid' AS column_b, CASE WHEN regr_count(citric_acid, residual_sugar) >= 2 AND var_pop(residual_sugar) FILTER (WHERE citric_acid IS NOT NULL) > 0 AND var_pop(citric_acid) FILTER (WHERE residual_sugar IS NOT NULL) > 0 THEN corr(residual_sugar, citric_acid) END AS corr FROM v
UNION ALL
SELECT 'residual_sugar' AS column_a, 'residual_sugar' AS column_b, CASE WHEN regr_count(residual_sugar, residual_sugar) >= 2 AND var_pop(residual_sugar) FILTER (WHERE residual_sugar IS NOT NULL) > 0 AND var_pop(residual_sugar) FILTER (WHERE residual_sugar IS NOT NULL) > 0 THEN 1.0 END AS corr FROM v
UNION ALL
SELECT 'residual_sugar' AS column_a, 'chlorides' AS column_b, CASE WHEN regr_count(chlorides, residual_sugar) >= 2 AND var_pop(residual_sugar) FILTER (WHERE chlorides IS NOT NULL) > 0 AND var_pop(chlorides) FILTER (WHERE residual_sugar IS NOT NULL) > 0 THEN corr(residual_sugar, chlorides) END AS corr FROM v
UNION ALL
SELECT 'residual_sugar' AS column_a, 'free_sd' AS column_b, CASE WHEN regr_count(free_sd, residual_sugar) >= 2 AND var_pop(residual_sugar) FILTER (WHERE free_sd IS NOT NULL) > 0 AND var_pop(free_sd) FILTER (WHERE residual_sugar IS NOT NULL) > 0 THEN corr(residual_sugar, free_sd) END AS corr FROM v
UNION ALL
SELECT 'residual_sugar' AS column_a, 'total_sd' AS column_b, CASE WHEN regr_count(total_sd, residual_sugar) >= 2 AND var_pop(residual_sugar) FILTER (WHERE total_sd IS NOT NULL) > 0 AND var_pop(total_sd) FILTER (WHERE residual_sugar IS NOT NULL) > 0 THEN corr(residual_sugar, total_sd) END AS corr FROM v
UNION ALL
SELECT 'residual_sugar' AS column_a, 'density' AS column_b, CASE WHEN regr_count(density, residual_sugar) >= 2 AND var_pop(residual_sugar) FILTER (WHERE density IS NOT NULL) > 0 AND var_pop(density) FILTER (WHERE residual_sugar IS NOT NULL) > 0 THEN corr(residual_sugar, density) END AS corr FROM v
UNION ALL
SELECT 'residual_sugar' AS column_a, 'ph' AS column_b, CASE WHEN regr_count(ph, residual_sugar) >= 2 AND var_pop(residual_sugar) FILTER (WHERE ph IS NOT NULL) > 0 AND var_pop(ph) FILTER (WHERE residual_sugar IS NOT NULL) > 0 THEN corr(residual_sugar, ph) END AS corr FROM v
UNION ALL
SELECT 'residual_sugar' AS column_a, 'sulphates' AS column_b, CASE WHEN regr_count(sulphates, residual_sugar) >= 2 AND var_pop(residual_sugar) FILTER (WHERE sulphates IS NOT NULL) > 0 AND var_pop(sulphates) FILTER (WHERE residual_sugar IS NOT NULL) > 0 THEN corr(residual_sugar, sulphates) END AS corr FROM v
UNION ALL
SELECT 'residual_sugar' AS column_a, 'alcohol' AS column_b, CASE WHEN regr_count(alcohol, residual_sugar) >= 2 AND var_pop(residual_sugar) FILTER (WHERE alcohol IS NOT NULL) > 0 AND var_pop(alcohol) FILTER (WHERE residual_sugar IS NOT NULL) > 0 THEN corr(residual_sugar, alcohol) END AS corr FROM v
UNION ALL
SELECT 'residual_sugar' AS column_a, 'quality' AS column_b, CASE WHEN regr_count(quality, residual_sugar) >= 2 AND var_pop(residual_sugar) FILTER (WHERE quality IS NOT NULL) > 0 AND var_pop(quality) FILTER (WHERE residual_sugar IS NOT NULL) > 0 THEN corr(residual_sugar, quality) END AS corr FROM v
UNION ALL
SELECT 'chlorides' AS column_a, 'fixed_acid' AS column_b, CASE WHEN regr_count(fixed_acid, chlorides) >= 2 AND var_pop(chlorides) FILTER (WHERE fixed_acid IS NOT NULL) > 0 AND var_pop(fixed_acid) FILTER (WHERE chlorides IS NOT NULL) > 0 THEN corr(chlorides, fixed_acid) END AS corr FROM v
UNION ALL
SELECT 'chlorides' AS column_a, 'volatile_acid' AS column_b, CASE WHEN regr_count(volatile_acid, chlorides) >= 2 AND var_pop(chlorides) FILTER (WHERE volatile_acid IS NOT NULL) > 0 AND var_pop(volatile_acid) FILTER (WHERE chlorides IS NOT NULL) > 0 THEN corr(chlorides, volatile_acid) END AS corr FROM v
UNION ALL
SELECT 'chlorides' AS column_a, 'citric_acid' AS column_b, CASE WHEN regr_count(citric_acid, chlorides) >= 2 AND var_pop(chlorides) FILTER (WHERE citric_acid IS NOT NULL) > 0 AND var_pop(citric_acid) FILTER (WHERE chlorides IS NOT NULL) > 0 THEN corr(chlorides, citric_acid) END AS corr FROM v
UNION ALL
SELECT 'chlorides' AS column_a, 'residual_sugar' AS column_b, CASE WHEN regr_count(residual_sugar, chlorides) >= 2 AND var_pop(chlorides) FILTER (WHERE residual_sugar IS NOT NULL) > 0 AND var_pop(residual_sugar) FILTER (WHERE chlorides IS NOT NULL) > 0 THEN corr(chlorides, residual_sugar) END AS corr FROM v
UNION ALL
SELECT 'chlorides' AS column_a, 'chlorides' AS column_b, CASE WHEN regr_count(chlorides, chlorides) >= 2 AND var_pop(chlorides) FILTER (WHERE chlorides IS NOT NULL) > 0 AND var_pop(chlorides) FILTER (WHERE chlorides IS NOT NULL) > 0 THEN 1.0 END AS corr FROM v
UNION ALL
SELECT 'chlorides' AS column_a, 'free_sd' AS column_b, CASE WHEN regr_count(free_sd, chlorides) >= 2 AND var_pop(chlorides) FILTER (WHERE free_sd IS NOT NULL) > 0 AND var_pop(free_sd) FILTER (WHERE chlorides IS NOT NULL) > 0 THEN corr(chlorides, free_sd) END AS corr FROM v
UNION ALL
SELECT 'chlorides' AS column_a, 'total_sd' AS column_b, CASE WHEN regr_count(total_sd, chlorides) >= 2 AND var_pop(chlorides) FILTER (WHERE total_sd IS NOT NULL) > 0 AND var_pop(total_sd) FILTER (WHERE chlorides IS NOT NULL) > 0 THEN corr(chlorides, total_sd) END AS corr FROM v
UNION ALL
SELECT 'chlorides' AS column_a, 'density' AS column_b, CASE WHEN regr_count(density, chlorides) >= 2 AND var_pop(chlorides) FILTER (WHERE density IS NOT NULL) > 0 AND var_pop(density) FILTER (WHERE chlorides IS NOT NULL) > 0 THEN corr(chlorides, density) END AS corr FROM v
UNION ALL
SELECT 'chlorides' AS column_a, 'ph' AS column_b, CASE WHEN regr_count(ph, chlorides) >= 2 AND var_pop(chlorides) FILTER (WHERE ph IS NOT NULL) > 0 AND var_pop(ph) FILTER (WHERE chlorides IS NOT NULL) > 0 THEN corr(chlorides, ph) END AS corr FROM v
UNION ALL
SELECT 'chlorides' AS column_a, 'sulphates' AS column_b, CASE WHEN regr_count(sulphates, chlorides) >= 2 AND var_pop(chlorides) FILTER (WHERE sulphates IS NOT NULL) > 0 AND var_pop(sulphates) FILTER (WHERE chlorides IS NOT NULL) > 0 THEN corr(chlorides, sulphates) END AS corr FROM v
UNION ALL
SELECT 'chlorides' AS column_a, 'alcohol' AS column_b, CASE WHEN regr_count(alcohol, chlorides) >= 2 AND var_pop(chlorides) FILTER (WHERE alcohol IS NOT NULL) > 0 AND var_pop(alcohol) FILTER (WHERE chlorides IS NOT NULL) > 0 THEN corr(chlorides, alcohol) END AS corr FROM v
UNION ALL
SELECT 'chlorides' AS column_a, 'quality' AS column_b, CASE WHEN regr_count(quality, chlorides) >= 2 AND var_pop(chlorides) FILTER (WHERE quality IS NOT NULL) > 0 AND var_pop(quality) FILTER (WHERE chlorides IS NOT NULL) > 0 THEN corr(chlorides, quality) END AS corr FROM v
UNION ALL
SELECT 'free_sd' AS column_a, 'fixed_acid' AS column_b, CASE WHEN regr_count(fixed_acid, free_sd) >= 2 AND var_pop(free_sd) FILTER (WHERE fixed_acid IS NOT NULL) > 0 AND var_pop(fixed_acid) FILTER (WHERE free_sd IS NOT NULL) > 0 THEN corr(free_sd, fixed_acid) END AS corr FROM v
UNION ALL
SELECT 'free_sd' AS column_a, 'volatile_acid' AS column_b, CASE WHEN regr_count(volatile_acid, free_sd) >= 2 AND var_pop(free_sd) FILTER (WHERE volatile_acid IS NOT NULL) > 0 AND var_pop(volatile_acid) FILTER (WHERE free_sd IS NOT NULL) > 0 THEN corr(free_sd, volatile_acid) END AS corr FROM v
UNION ALL
SELECT 'free_sd' AS column_a, 'citric_acid' AS column_b, CASE WHEN regr_count(citric_acid, free_sd) >= 2 AND var_pop(free_sd) FILTER (WHERE citric_acid IS NOT NULL) > 0 AND var_pop(citric_acid) FILTER (WHERE free_sd IS NOT NULL) > 0 THEN corr(free_sd, citric_acid) END AS corr FROM v
UNION ALL
SELECT 'free_sd' AS column_a, 'residual_sugar' AS column_b, CASE WHEN regr_count(residual_sugar, free_sd) >= 2 AND var_pop(free_sd) FILTER (WHERE residual_sugar IS NOT NULL) > 0 AND var_pop(residual_sugar) FILTER (WHERE free_sd IS NOT NULL) > 0 THEN corr(free_sd, residual_sugar) END AS corr FROM v
UNION ALL
SELECT 'free_sd' AS column_a, 'chlorides' AS column_b, CASE WHEN regr_count(chlorides, free_sd) >= 2 AND var_pop(free_sd) FILTER (WHERE chlorides IS NOT NULL) > 0 AND var_pop(chlorides) FILTER (WHERE free_sd IS NOT NULL) > 0 THEN corr(free_sd, chlorides) END AS corr FROM v
UNION ALL
SELECT 'free_sd' AS column_a, 'free_sd' AS column_b, CASE WHEN regr_count(free_sd, free_sd) >= 2 AND var_pop(free_sd) FILTER (WHERE free_sd IS NOT NULL) > 0 AND var_pop(free_sd) FILTER (WHERE free_sd IS NOT NULL) > 0 THEN 1.0 END AS corr FROM v
UNION ALL
SELECT 'free_sd' AS column_a, 'total_sd' AS column_b, CASE WHEN regr_count(total_sd, free_sd) >= 2 AND var_pop(free_sd) FILTER (WHERE total_sd IS NOT NULL) > 0 AND var_pop(total_sd) FILTER (WHERE free_sd IS NOT NULL) > 0 THEN corr(free_sd, total_sd) END AS corr FROM v
UNION ALL
SELECT 'free_sd' AS column_a, 'density' AS column_b, CASE WHEN regr_count(density, free_sd) >= 2 AND var_pop(free_sd) FILTER (WHERE density IS NOT NULL) > 0 AND var_pop(density) FILTER (WHERE free_sd IS NOT NULL) > 0 THEN corr(free_sd, density) END AS corr FROM v
UNION ALL
SELECT 'free_sd' AS column_a, 'ph' AS column_b, CASE WHEN regr_count(ph, free_sd) >= 2 AND var_pop(free_sd) FILTER (WHERE ph IS NOT NULL) > 0 AND var_pop(ph) FILTER (WHERE free_sd IS NOT NULL) > 0 THEN corr(free_sd, ph) END AS corr FROM v
UNION ALL
SELECT 'free_sd' AS column_a, 'sulphates' AS column_b, CASE WHEN regr_count(sulphates, free_sd) >= 2 AND var_pop(free_sd) FILTER (WHERE sulphates IS NOT NULL) > 0 AND var_pop(sulphates) FILTER (WHERE free_sd IS NOT NULL) > 0 THEN corr(free_sd, sulphates) END AS corr FROM v
UNION ALL
SELECT 'free_sd' AS column_a, 'alcohol' AS column_b, CASE WHEN regr_count(alcohol, free_sd) >= 2 AND var_pop(free_sd) FILTER (WHERE alcohol IS NOT NULL) > 0 AND var_pop(alcohol) FILTER (WHERE free_sd IS NOT NULL) > 0 THEN corr(free_sd, alcohol) END AS corr FROM v
UNION ALL
SELECT 'free_sd' AS column_a, 'quality' AS column_b, CASE WHEN regr_count(quality, free_sd) >= 2 AND var_pop(free_sd) FILTER (WHERE quality IS NOT NULL) > 0 AND var_pop(quality) FILTER (WHERE free_sd IS NOT NULL) > 0 THEN corr(free_sd, quality) END AS corr FROM v
UNION ALL
SELECT 'total_sd' AS column_a, 'fixed_acid' AS column_b, CASE WHEN regr_count(fixed_acid, total_sd) >= 2 AND var_pop(total_sd) FILTER (WHERE fixed_acid IS NOT NULL) > 0 AND var_pop(fixed_acid) FILTER (WHERE total_sd IS NOT NULL) > 0 THEN corr(total_sd, fixed_acid) END AS corr FROM v
UNION ALL
SELECT 'total_sd' AS column_a, 'volatile_acid' AS column_b, CASE WHEN regr_count(volatile_acid, total_sd) >= 2 AND var_pop(total_sd) FILTER (WHERE volatile_acid IS NOT NULL) > 0 AND var_pop(volatile_acid) FILTER (WHERE total_sd IS NOT NULL) > 0 THEN corr(total_sd, volatile_acid) END AS corr FROM v
UNION ALL
SELECT 'total_sd' AS column_a, 'citric_acid' AS column_b, CASE WHEN regr_count(citric_acid, total_sd) >= 2 AND var_pop(total_sd) FILTER (WHERE citric_acid IS NOT NULL) > 0 AND var_pop(citric_acid) FILTER (WHERE total_sd IS NOT NULL) > 0 THEN corr(total_sd, citric_acid) END AS corr FROM v
UNION ALL
SELECT 'total_sd' AS column_a, 'residual_sugar' AS column_b, CASE WHEN regr_count(residual_sugar, total_sd) >= 2 AND var_pop(total_sd) FILTER (WHERE residual_sugar IS NOT NULL) > 0 AND var_pop(residual_sugar) FILTER (WHERE total_sd IS NOT NULL) > 0 THEN corr(total_sd, residual_sugar) END AS corr FROM v
UNION ALL
SELECT 'total_sd' AS column_a, 'chlorides' AS column_b, CASE WHEN regr_count(chlorides, total_sd) >= 2 AND var_pop(total_sd) FILTER (WHERE chlorides IS NOT NULL) > 0 AND var_pop(chlorides) FILTER (WHERE total_sd IS NOT NULL) > 0 THEN corr(total_sd, chlorides) END AS corr FROM v
UNION ALL
SELECT 'total_sd' AS column_a, 'free_sd' AS column_b, CASE WHEN regr_count(free_sd, total_sd) >= 2 AND var_pop(total_sd) FILTER (WHERE free_sd IS NOT NULL) > 0 AND var_pop(free_sd) FILTER (WHERE total_sd IS NOT NULL) > 0 THEN corr(total_sd, free_sd) END AS corr FROM v
UNION ALL
SELECT 'total_sd' AS column_a, 'total_sd' AS column_b, CASE WHEN regr_count(total_sd, total_sd) >= 2 AND var_pop(total_sd) FILTER (WHERE total_sd IS NOT NULL) > 0 AND var_pop(total_sd) FILTER (WHERE total_sd IS NOT NULL) > 0 THEN 1.0 END AS corr FROM v
UNION ALL
SELECT 'total_sd' AS column_a, 'density' AS column_b, CASE WHEN regr_count(density, total_sd) >= 2 AND var_pop(total_sd) FILTER (WHERE density IS NOT NULL) > 0 AND var_pop(density) FILTER (WHERE total_sd IS NOT NULL) > 0 THEN corr(total_sd, density) END AS corr FROM v
UNION ALL
SELECT 'total_sd' AS column_a, 'ph' AS column_b, CASE WHEN regr_count(ph, total_sd) >= 2 AND var_pop(total_sd) FILTER (WHERE ph IS NOT NULL) > 0 AND var_pop(ph) FILTER (WHERE total_sd IS NOT NULL) > 0 THEN corr(total_sd, ph) END AS corr FROM v
UNION ALL
SELECT 'total_sd' AS column_a, 'sulphates' AS column_b, CASE WHEN regr_count(sulphates, total_sd) >= 2 AND var_pop(total_sd) FILTER (WHERE sulphates IS NOT NULL) > 0 AND var_pop(sulphates) FILTER (WHERE total_sd IS NOT NULL) > 0 THEN corr(total_sd, sulphates) END AS corr FROM v
UNION ALL
SELECT 'total_sd' AS column_a, 'alcohol' AS column_b, CASE WHEN regr_count(alcohol, total_sd) >= 2 AND var_pop(total_sd) FILTER (WHERE alcohol IS NOT NULL) > 0 AND var_pop(alcohol) FILTER (WHERE total_sd IS NOT NULL) > 0 THEN corr(total_sd, alcohol) END AS corr FROM v
UNION ALL
SELECT 'total_sd' AS column_a, 'quality' AS column_b, CASE WHEN regr_count(quality, total_sd) >= 2 AND var_pop(total_sd) FILTER (WHERE quality IS NOT NULL) > 0 AND var_pop(quality) FILTER (WHERE total_sd IS NOT NULL) > 0 THEN corr(total_sd, quality) END AS corr FROM v
UNION ALL
SELECT 'density' AS column_a, 'fixed_acid' AS column_b, CASE WHEN regr_count(fixed_acid, density) >= 2 AND var_pop(density) FILTER (WHERE fixed_acid IS NOT NULL) > 0 AND var_pop(fixed_acid) FILTER (WHERE density IS NOT NULL) > 0 THEN corr(density, fixed_acid) END AS corr FROM v
UNION ALL
SELECT 'density' AS column_a, 'volatile_acid' AS column_b, CASE WHEN regr_count(volatile_acid, density) >= 2 AND var_pop(density) FILTER (WHERE volatile_acid IS NOT NULL) > 0 AND var_pop(volatile_acid) FILTER (WHERE density IS NOT NULL) > 0 THEN corr(density, volatile_acid) END AS corr FROM v
UNION ALL
SELECT 'density' AS column_a, 'citric_acid' AS column_b, CASE WHEN regr_count(citric_acid, density) >= 2 AND var_pop(density) FILTER (WHERE citric_acid IS NOT NULL) > 0 AND var_pop(citric_acid) FILTER (WHERE density IS NOT NULL) > 0 THEN corr(density, citric_acid) END AS corr FROM v
UNION ALL
SELECT 'density' AS column_a, 'residual_sugar' AS column_b, CASE WHEN regr_count(residual_sugar, density) >= 2 AND var_pop(density) FILTER (WHERE residual_sugar IS NOT NULL) > 0 AND var_pop(residual_sugar) FILTER (WHERE density IS NOT NULL) > 0 THEN corr(density, residual_sugar) END AS corr FROM v
UNION ALL
SELECT 'density' AS column_a, 'chlorides' AS column_b, CASE WHEN regr_count(chlorides, density) >= 2 AND var_pop(density) FILTER (WHERE chlorides IS NOT NULL) > 0 AND var_pop(chlorides) FILTER (WHERE density IS NOT NULL) > 0 THEN corr(density, chlorides) END AS corr FROM v
UNION ALL
SELECT 'density' AS column_a, 'free_sd' AS column_b, CASE WHEN regr_count(free_sd, density) >= 2 AND var_pop(density) FILTER (WHERE free_sd IS NOT NULL) > 0 AND var_pop(free_sd) FILTER (WHERE density IS NOT NULL) > 0 THEN corr(density, free_sd) END AS corr FROM v
UNION ALL
SELECT 'density' AS column_a, 'total_sd' AS column_b, CASE WHEN regr_count(total_sd, density) >= 2 AND var_pop(density) FILTER (WHERE total_sd IS NOT NULL) > 0 AND var_pop(total_sd) FILTER (WHERE density IS NOT NULL) > 0 THEN corr(density, total_sd) END AS corr FROM v
UNION ALL
SELECT 'density' AS column_a, 'density' AS column_b, CASE WHEN regr_count(density, density) >= 2 AND var_pop(density) FILTER (WHERE density IS NOT NULL) > 0 AND var_pop(density) FILTER (WHERE density IS NOT NULL) > 0 THEN 1.0 END AS corr FROM v
UNION ALL
SELECT 'density' AS column_a, 'ph' AS column_b, CASE WHEN regr_count(ph, density) >= 2 AND var_pop(density) FILTER (WHERE ph IS NOT NULL) > 0 AND var_pop(ph) FILTER (WHERE density IS NOT NULL) > 0 THEN corr(density, ph) END AS corr FROM v
UNION ALL
SELECT 'density' AS column_a, 'sulphates' AS column_b, CASE WHEN regr_count(sulphates, density) >= 2 AND var_pop(density) FILTER (WHERE sulphates IS NOT NULL) > 0 AND var_pop(sulphates) FILTER (WHERE density IS NOT NULL) > 0 THEN corr(density, sulphates) END AS corr FROM v
UNION ALL
SELECT 'density' AS column_a, 'alcohol' AS column_b, CASE WHEN regr_count(alcohol, density) >= 2 AND var_pop(density) FILTER (WHERE alcohol IS NOT NULL) > 0 AND var_pop(alcohol) FILTER (WHERE density IS NOT NULL) > 0 THEN corr(density, alcohol) END AS corr FROM v
UNION ALL
SELECT 'density' AS column_a, 'quality' AS column_b, CASE WHEN regr_count(quality, density) >= 2 AND var_pop(density) FILTER (WHERE quality IS NOT NULL) > 0 AND var_pop(quality) FILTER (WHERE density IS NOT NULL) > 0 THEN corr(density, quality) END AS corr FROM v
UNION ALL
SELECT 'ph' AS column_a, 'fixed_acid' AS column_b, CASE WHEN regr_count(fixed_acid, ph) >= 2 AND var_pop(ph) FILTER (WHERE fixed_acid IS NOT NULL) > 0 AND var_pop(fixed_acid) FILTER (WHERE ph IS NOT NULL) > 0 THEN corr(ph, fixed_acid) END AS corr FROM v
UNION ALL
SELECT 'ph' AS column_a, 'volatile_acid' AS column_b, CASE WHEN regr_count(volatile_acid, ph) >= 2 AND var_pop(ph) FILTER (WHERE volatile_acid IS NOT NULL) > 0 AND var_pop(volatile_acid) FILTER (WHERE ph IS NOT NULL) > 0 THEN corr(ph, volatile_acid) END AS corr FROM v
UNION ALL
SELECT 'ph' AS column_a, 'citric_acid' AS column_b, CASE WHEN regr_count(citric_acid, ph) >= 2 AND var_pop(ph) FILTER (WHERE citric_acid IS NOT NULL) > 0 AND var_pop(citric_acid) FILTER (WHERE ph IS NOT NULL) > 0 THEN corr(ph, citric_acid) END AS corr FROM v
UNION ALL
SELECT 'ph' AS column_a, 'residual_sugar' AS column_b, CASE WHEN regr_count(residual_sugar, ph) >= 2 AND var_pop(ph) FILTER (WHERE residual_sugar IS NOT NULL) > 0 AND var_pop(residual_sugar) FILTER (WHERE ph IS NOT NULL) > 0 THEN corr(ph, residual_sugar) END AS corr FROM v
UNION ALL
SELECT 'ph' AS column_a, 'chlorides' AS column_b, CASE WHEN regr_count(chlorides, ph) >= 2 AND var_pop(ph) FILTER (WHERE chlorides IS NOT NULL) > 0 AND var_pop(chlorides) FILTER (WHERE ph IS NOT NULL) > 0 THEN corr(ph, chlorides) END AS corr FROM v
UNION ALL
SELECT 'ph' AS column_a, 'free_sd' AS column_b, CASE WHEN regr_count(free_sd, ph) >= 2 AND var_pop(ph) FILTER (WHERE free_sd IS NOT NULL) > 0 AND var_pop(free_sd) FILTER (WHERE ph IS NOT NULL) > 0 THEN corr(ph, free_sd) END AS corr FROM v
UNION ALL
SELECT 'ph' AS column_a, 'total_sd' AS column_b, CASE WHEN regr_count(total_sd, ph) >= 2 AND var_pop(ph) FILTER (WHERE total_sd IS NOT NULL) > 0 AND var_pop(total_sd) FILTER (WHERE ph IS NOT NULL) > 0 THEN corr(ph, total_sd) END AS corr FROM v
UNION ALL
SELECT 'ph' AS column_a, 'density' AS column_b, CASE WHEN regr_count(density, ph) >= 2 AND var_pop(ph) FILTER (WHERE density IS NOT NULL) > 0 AND var_pop(density) FILTER (WHERE ph IS NOT NULL) > 0 THEN corr(ph, density) END AS corr FROM v
UNION ALL
SELECT 'ph' AS column_a, 'ph' AS column_b, CASE WHEN regr_count(ph, ph) >= 2 AND var_pop(ph) FILTER (WHERE ph IS NOT NULL) > 0 AND var_pop(ph) FILTER (WHERE ph IS NOT NULL) > 0 THEN 1.0 END AS corr FROM v
UNION ALL
SELECT 'ph' AS column_a, 'sulphates' AS column_b, CASE WHEN regr_count(sulphates, ph) >= 2 AND var_pop(ph) FILTER (WHERE sulphates IS NOT NULL) > 0 AND var_pop(sulphates) FILTER (WHERE ph IS NOT NULL) > 0 THEN corr(ph, sulphates) END AS corr FROM v
UNION ALL
SELECT 'ph' AS column_a, 'alcohol' AS column_b, CASE WHEN regr_count(alcohol, ph) >= 2 AND var_pop(ph) FILTER (WHERE alcohol IS NOT NULL) > 0 AND var_pop(alcohol) FILTER (WHERE ph IS NOT NULL) > 0 THEN corr(ph, alcohol) END AS corr FROM v
UNION ALL
SELECT 'ph' AS column_a, 'quality' AS column_b, CASE WHEN regr_count(quality, ph) >= 2 AND var_pop(ph) FILTER (WHERE quality IS NOT NULL) > 0 AND var_pop(quality) FILTER (WHERE ph IS NOT NULL) > 0 THEN corr(ph, quality) END AS corr FROM v
UNION ALL
SELECT 'sulphates' AS column_a, 'fixed_acid' AS column_b, CASE WHEN regr_count(fixed_acid, sulphates) >= 2 AND var_pop(sulphates) FILTER (WHERE fixed_acid IS NOT NULL) > 0 AND var_pop(fixed_acid) FILTER (WHERE sulphates IS NOT NULL) > 0 THEN corr(sulphates, fixed_acid) END AS corr FROM v
UNION ALL
SELECT 'sulphates' AS column_a, 'volatile_acid' AS column_b, CASE WHEN regr_count(volatile_acid, sulphates) >= 2 AND var_pop(sulphates) FILTER (WHERE volatile_acid IS NOT NULL) > 0 AND var_pop(volatile_acid) FILTER (WHERE sulphates IS NOT NULL) > 0 THEN corr(sulphates, volatile_acid) END AS corr FROM v
UNION ALL
SELECT 'sulphates' AS column_a, 'citric_acid' AS column_b, CASE WHEN regr_count(citric_acid, sulphates) >= 2 AND var_pop(sulphates) FILTER (WHERE citric_acid IS NOT NULL) > 0 AND var_pop(citric_acid) FILTER (WHERE sulphates IS NOT NULL) > 0 THEN corr(sulphates, citric_acid) END AS corr FROM v
UNION ALL
SELECT 'sulphates' AS column_a, 'residual_sugar' AS column_b, CASE WHEN regr_count(residual_sugar, sulphates) >= 2 AND var_pop(sulphates) FILTER (WHERE residual_sugar IS NOT NULL) > 0 AND var_pop(residual_sugar) FILTER (WHERE sulphates IS NOT NULL) > 0 THEN corr(sulphates, residual_sugar) END AS corr FROM v
UNION ALL
SELECT 'sulphates' AS column_a, 'chlorides' AS column_b, CASE WHEN regr_count(chlorides, sulphates) >= 2 AND var_pop(sulphates) FILTER (WHERE chlorides IS NOT NULL) > 0 AND var_pop(chlorides) FILTER (WHERE sulphates IS NOT NULL) > 0 THEN corr(sulphates, chlorides) END AS corr FROM v
UNION ALL
SELECT 'sulphates' AS column_a, 'free_sd' AS column_b, CASE WHEN regr_count(free_sd, sulphates) >= 2 AND var_pop(sulphates) FILTER (WHERE free_sd IS NOT NULL) > 0 AND var_pop(free_sd) FILTER (WHERE sulphates IS NOT NULL) > 0 THEN corr(sulphates, free_sd) END AS corr FROM v
UNION ALL
SELECT 'sulphates' AS column_a, 'total_sd' AS column_b, CASE WHEN regr_count(total_sd, sulphates) >= 2 AND var_pop(sulphates) FILTER (WHERE total_sd IS NOT NULL) > 0 AND var_pop(total_sd) FILTER (WHERE sulphates IS NOT NULL) > 0 THEN corr(sulphates, total_sd) END AS corr FROM v
UNION ALL
SELECT 'sulphates' AS column_a, 'density' AS column_b, CASE WHEN regr_count(density, sulphates) >= 2 AND var_pop(sulphates) FILTER (WHERE density IS NOT NULL) > 0 AND var_pop(density) FILTER (WHERE sulphates IS NOT NULL) > 0 THEN corr(sulphates, density) END AS corr FROM v
UNION ALL
SELECT 'sulphates' AS column_a, 'ph' AS column_b, CASE WHEN regr_count(ph, sulphates) >= 2 AND var_pop(sulphates) FILTER (WHERE ph IS NOT NULL) > 0 AND var_pop(ph) FILTER (WHERE sulphates IS NOT NULL) > 0 THEN corr(sulphates, ph) END AS corr FROM v
UNION ALL
SELECT 'sulphates' AS column_a, 'sulphates' AS column_b, CASE WHEN regr_count(sulphates, sulphates) >= 2 AND var_pop(sulphates) FILTER (WHERE sulphates IS NOT NULL) > 0 AND var_pop(sulphates) FILTER (WHERE sulphates IS NOT NULL) > 0 THEN 1.0 END AS corr FROM v
UNION ALL
SELECT 'sulphates' AS column_a, 'alcohol' AS column_b, CASE WHEN regr_count(alcohol, sulphates) >= 2 AND var_pop(sulphates) FILTER (WHERE alcohol IS NOT NULL) > 0 AND var_pop(alcohol) FILTER (WHERE sulphates IS NOT NULL) > 0 THEN corr(sulphates, alcohol) END AS corr FROM v
UNION ALL
SELECT 'sulphates' AS column_a, 'quality' AS column_b, CASE WHEN regr_count(quality, sulphates) >= 2 AND var_pop(sulphates) FILTER (WHERE quality IS NOT NULL) > 0 AND var_pop(quality) FILTER (WHERE sulphates IS NOT NULL) > 0 THEN corr(sulphates, quality) END AS corr FROM v
UNION ALL
SELECT 'alcohol' AS column_a, 'fixed_acid' AS column_b, CASE WHEN regr_count(fixed_acid, alcohol) >= 2 AND var_pop(alcohol) FILTER (WHERE fixed_acid IS NOT NULL) > 0 AND var_pop(fixed_acid) FILTER (WHERE alcohol IS NOT NULL) > 0 THEN corr(alcohol, fixed_acid) END AS corr FROM v
UNION ALL
SELECT 'alcohol' AS column_a, 'volatile_acid' AS column_b, CASE WHEN regr_count(volatile_acid, alcohol) >= 2 AND var_pop(alcohol) FILTER (WHERE volatile_acid IS NOT NULL) > 0 AND var_pop(volatile_acid) FILTER (WHERE alcohol IS NOT NULL) > 0 THEN corr(alcohol, volatile_acid) END AS corr FROM v
UNION ALL
SELECT 'alcohol' AS column_a, 'citric_acid' AS column_b, CASE WHEN regr_count(citric_acid, alcohol) >= 2 AND var_pop(alcohol) FILTER (WHERE citric_acid IS NOT NULL) > 0 AND var_pop(citric_acid) FILTER (WHERE alcohol IS NOT NULL) > 0 THEN corr(alcohol, citric_acid) END AS corr FROM v
UNION ALL
SELECT 'alcohol' AS column_a, 'residual_sugar' AS column_b, CASE WHEN regr_count(residual_sugar, alcohol) >= 2 AND var_pop(alcohol) FILTER (WHERE residual_sugar IS NOT NULL) > 0 AND var_pop(residual_sugar) FILTER (WHERE alcohol IS NOT NULL) > 0 THEN corr(alcohol, residual_sugar) END AS corr FROM v
UNION ALL
SELECT 'alcohol' AS column_a, 'chlorides' AS column_b, CASE WHEN regr_count(chlorides, alcohol) >= 2 AND var_pop(alcohol) FILTER (WHERE chlorides IS NOT NULL) > 0 AND var_pop(chlorides) FILTER (WHERE alcohol IS NOT NULL) > 0 THEN corr(alcohol, chlorides) END AS corr FROM v
UNION ALL
SELECT 'alcohol' AS column_a, 'free_sd' AS column_b, CASE WHEN regr_count(free_sd, alcohol) >= 2 AND var_pop(alcohol) FILTER (WHERE free_sd IS NOT NULL) > 0 AND var_pop(free_sd) FILTER (WHERE alcohol IS NOT NULL) > 0 THEN corr(alcohol, free_sd) END AS corr FROM v
UNION ALL
SELECT 'alcohol' AS column_a, 'total_sd' AS column_b, CASE WHEN regr_count(total_sd, alcohol) >= 2 AND var_pop(alcohol) FILTER (WHERE total_sd IS NOT NULL) > 0 AND var_pop(total_sd) FILTER (WHERE alcohol IS NOT NULL) > 0 THEN corr(alcohol, total_sd) END AS corr FROM v
UNION ALL
SELECT 'alcohol' AS column_a, 'density' AS column_b, CASE WHEN regr_count(density, alcohol) >= 2 AND var_pop(alcohol) FILTER (WHERE density IS NOT NULL) > 0 AND var_pop(density) FILTER (WHERE alcohol IS NOT NULL) > 0 THEN corr(alcohol, density) END AS corr FROM v
UNION ALL
SELECT 'alcohol' AS column_a, 'ph' AS column_b, CASE WHEN regr_count(ph, alcohol) >= 2 AND var_pop(alcohol) FILTER (WHERE ph IS NOT NULL) > 0 AND var_pop(ph) FILTER (WHERE alcohol IS NOT NULL) > 0 THEN corr(alcohol, ph) END AS corr FROM v
UNION ALL
SELECT 'alcohol' AS column_a, 'sulphates' AS column_b, CASE WHEN regr_count(sulphates, alcohol) >= 2 AND var_pop(alcohol) FILTER (WHERE sulphates IS NOT NULL) > 0 AND var_pop(sulphates) FILTER (WHERE alcohol IS NOT NULL) > 0 THEN corr(alcohol, sulphates) END AS corr FROM v
UNION ALL
SELECT 'alcohol' AS column_a, 'alcohol' AS column_b, CASE WHEN regr_count(alcohol, alcohol) >= 2 AND var_pop(alcohol) FILTER (WHERE alcohol IS NOT NULL) > 0 AND var_pop(alcohol) FILTER (WHERE alcohol IS NOT NULL) > 0 THEN 1.0 END AS corr FROM v
UNION ALL
SELECT 'alcohol' AS column_a, 'quality' AS column_b, CASE WHEN regr_count(quality, alcohol) >= 2 AND var_pop(alcohol) FILTER (WHERE quality IS NOT NULL) > 0 AND var_pop(quality) FILTER (WHERE alcohol IS NOT NULL) > 0 THEN corr(alcohol, quality) END AS corr FROM v
UNION ALL
SELECT 'quality' AS column_a, 'fixed_acid' AS column_b, CASE WHEN regr_count(fixed_acid, quality) >= 2 AND var_pop(quality) FILTER (WHERE fixed_acid IS NOT NULL) > 0 AND var_pop(fixed_acid) FILTER (WHERE quality IS NOT NULL) > 0 THEN corr(quality, fixed_acid) END AS corr FROM v
UNION ALL
SELECT 'quality' AS column_a, 'volatile_acid' AS column_b, CASE WHEN regr_count(volatile_acid, quality) >= 2 AND var_pop(quality) FILTER (WHERE volatile_acid IS NOT NULL) > 0 AND var_pop(volatile_acid) FILTER (WHERE quality IS NOT NULL) > 0 THEN corr(quality, volatile_acid) END AS corr FROM v
UNION ALL
SELECT 'quality' AS column_a, 'citric_acid' AS column_b, CASE WHEN regr_count(citric_acid, quality) >= 2 AND var_pop(quality) FILTER (WHERE citric_acid IS NOT NULL) > 0 AND var_pop(citric_acid) FILTER (WHERE quality IS NOT NULL) > 0 THEN corr(quality, citric_acid) END AS corr FROM v
UNION ALL
SELECT 'quality' AS column_a, 'residual_sugar' AS column_b, CASE WHEN regr_count(residual_sugar, quality) >= 2 AND var_pop(quality) FILTER (WHERE residual_sugar IS NOT NULL) > 0 AND var_pop(residual_sugar) FILTER (WHERE quality IS NOT NULL) > 0 THEN corr(quality, residual_sugar) END AS corr FROM v
UNION ALL
SELECT 'quality' AS column_a, 'chlorides' AS column_b, CASE WHEN regr_count(chlorides, quality) >= 2 AND var_pop(quality) FILTER (WHERE chlorides IS NOT NULL) > 0 AND var_pop(chlorides) FILTER (WHERE quality IS NOT NULL) > 0 THEN corr(quality, chlorides) END AS corr FROM v
UNION ALL
SELECT 'quality' AS column_a, 'free_sd' AS column_b, CASE WHEN regr_count(free_sd, quality) >= 2 AND var_pop(quality) FILTER (WHERE free_sd IS NOT NULL) > 0 AND var_pop(free_sd) FILTER (WHERE quality IS NOT NULL) > 0 THEN corr(quality, free_sd) END AS corr FROM v
UNION ALL
SELECT 'quality' AS column_a, 'total_sd' AS column_b, CASE WHEN regr_count(total_sd, quality) >= 2 AND var_pop(quality) FILTER (WHERE total_sd IS NOT NULL) > 0 AND var_pop(total_sd) FILTER (WHERE quality IS NOT NULL) > 0 THEN corr(quality, total_sd) END AS corr FROM v
UNION ALL
SELECT 'quality' AS column_a, 'density' AS column_b, CASE WHEN regr_count(density, quality) >= 2 AND var_pop(quality) FILTER (WHERE density IS NOT NULL) > 0 AND var_pop(density) FILTER (WHERE quality IS NOT NULL) > 0 THEN corr(quality, density) END AS corr FROM v
UNION ALL
SELECT 'quality' AS column_a, 'ph' AS column_b, CASE WHEN regr_count(ph, quality) >= 2 AND var_pop(quality) FILTER (WHERE ph IS NOT NULL) > 0 AND var_pop(ph) FILTER (WHERE quality IS NOT NULL) > 0 THEN corr(quality, ph) END AS corr FROM v
UNION ALL
SELECT 'quality' AS column_a, 'sulphates' AS column_b, CASE WHEN regr_count(sulphates, quality) >= 2 AND var_pop(quality) FILTER (WHERE sulphates IS NOT NULL) > 0 AND var_pop(sulphates) FILTER (WHERE quality IS NOT NULL) > 0 THEN corr(quality, sulphates) END AS corr FROM v
UNION ALL
SELECT 'quality' AS column_a, 'alcohol' AS column_b, CASE WHEN regr_count(alcohol, quality) >= 2 AND var_pop(quality) FILTER (WHERE alcohol IS NOT NULL) > 0 AND var_pop(alcohol) FILTER (WHERE quality IS NOT NULL) > 0 THEN corr(quality, alcohol) END AS corr FROM v
UNION ALL
SELECT 'quality' AS column_a, 'quality' AS column_b, CASE WHEN regr_count(quality, quality) >= 2 AND var_pop(quality) FILTER (WHERE quality IS NOT NULL) > 0 AND var_pop(quality) FILTER (WHERE quality IS NOT NULL) > 0 THEN 1.0 END AS corr FROM v
