-- 10 x 10 joint counts of every measurement pair per grade.
WITH r AS (SELECT quality, CASE WHEN isnan(fixed_acidity) THEN NULL ELSE fixed_acidity END AS fixed_acid, CASE WHEN isnan(volatile_acidity) THEN NULL ELSE volatile_acidity END AS volatile_acid, CASE WHEN isnan(citric_acid) THEN NULL ELSE citric_acid END AS citric_acid, CASE WHEN isnan(residual_sugar) THEN NULL ELSE residual_sugar END AS residual_sugar, CASE WHEN isnan(chlorides) THEN NULL ELSE chlorides END AS chlorides, CASE WHEN isnan(free_sulfur_dioxide) THEN NULL ELSE free_sulfur_dioxide END AS free_sd, CASE WHEN isnan(total_sulfur_dioxide) THEN NULL ELSE total_sulfur_dioxide END AS total_sd, CASE WHEN isnan(density) THEN NULL ELSE density END AS density, CASE WHEN isnan(ph) THEN NULL ELSE ph END AS ph, CASE WHEN isnan(sulphates) THEN NULL ELSE sulphates END AS sulphates, CASE WHEN isnan(alcohol) THEN NULL ELSE alcohol END AS alcohol FROM wine_readings),
b AS (SELECT min(fixed_acid) AS fixed_acid_lo, max(fixed_acid) AS fixed_acid_hi, min(volatile_acid) AS volatile_acid_lo, max(volatile_acid) AS volatile_acid_hi, min(citric_acid) AS citric_acid_lo, max(citric_acid) AS citric_acid_hi, min(residual_sugar) AS residual_sugar_lo, max(residual_sugar) AS residual_sugar_hi, min(chlorides) AS chlorides_lo, max(chlorides) AS chlorides_hi, min(free_sd) AS free_sd_lo, max(free_sd) AS free_sd_hi, min(total_sd) AS total_sd_lo, max(total_sd) AS total_sd_hi, min(density) AS density_lo, max(density) AS density_hi, min(ph) AS ph_lo, max(ph) AS ph_hi, min(sulphates) AS sulphates_lo, max(sulphates) AS sulphates_hi, min(alcohol) AS alcohol_lo, max(alcohol) AS alcohol_hi FROM r),
binned AS (SELECT r.quality, CASE WHEN r.fixed_acid IS NULL THEN NULL WHEN b.fixed_acid_hi = b.fixed_acid_lo THEN 1 ELSE least(10, 1 + CAST(floor(10 * (r.fixed_acid - b.fixed_acid_lo) / (b.fixed_acid_hi - b.fixed_acid_lo)) AS INTEGER)) END AS fixed_acid, CASE WHEN r.volatile_acid IS NULL THEN NULL WHEN b.volatile_acid_hi = b.volatile_acid_lo THEN 1 ELSE least(10, 1 + CAST(floor(10 * (r.volatile_acid - b.volatile_acid_lo) / (b.volatile_acid_hi - b.volatile_acid_lo)) AS INTEGER)) END AS volatile_acid, CASE WHEN r.citric_acid IS NULL THEN NULL WHEN b.citric_acid_hi = b.citric_acid_lo THEN 1 ELSE least(10, 1 + CAST(floor(10 * (r.citric_acid - b.citric_acid_lo) / (b.citric_acid_hi - b.citric_acid_lo)) AS INTEGER)) END AS citric_acid, CASE WHEN r.residual_sugar IS NULL THEN NULL WHEN b.residual_sugar_hi = b.residual_sugar_lo THEN 1 ELSE least(10, 1 + CAST(floor(10 * (r.residual_sugar - b.residual_sugar_lo) / (b.residual_sugar_hi - b.residual_sugar_lo)) AS INTEGER)) END AS residual_sugar, CASE WHEN r.chlorides IS NULL THEN NULL WHEN b.chlorides_hi = b.chlorides_lo THEN 1 ELSE least(10, 1 + CAST(floor(10 * (r.chlorides - b.chlorides_lo) / (b.chlorides_hi - b.chlorides_lo)) AS INTEGER)) END AS chlorides, CASE WHEN r.free_sd IS NULL THEN NULL WHEN b.free_sd_hi = b.free_sd_lo THEN 1 ELSE least(10, 1 + CAST(floor(10 * (r.free_sd - b.free_sd_lo) / (b.free_sd_hi - b.free_sd_lo)) AS INTEGER)) END AS free_sd, CASE WHEN r.total_sd IS NULL THEN NULL WHEN b.total_sd_hi = b.total_sd_lo THEN 1 ELSE least(10, 1 + CAST(floor(10 * (r.total_sd - b.total_sd_lo) / (b.total_sd_hi - b.total_sd_lo)) AS INTEGER)) END AS total_sd, CASE WHEN r.density IS NULL THEN NULL WHEN b.density_hi = b.density_lo THEN 1 ELSE least(10, 1 + CAST(floor(10 * (r.density - b.density_lo) / (b.density_hi - b.density_lo)) AS INTEGER)) END AS density, CASE WHEN r.ph IS NULL THEN NULL WHEN b.ph_hi = b.ph_lo THEN 1 ELSE least(10, 1 + CAST(floor(10 * (r.ph - b.ph_lo) / (b.ph_hi - b.ph_lo)) AS INTEGER)) END AS ph, CASE WHEN r.sulphates IS NULL THEN NULL WHEN b.sulphates_hi = b.sulphates_lo THEN 1 ELSE least(10, 1 + CAST(floor(10 * (r.sulphates - b.sulphates_lo) / (b.sulphates_hi - b.sulphates_lo)) AS INTEGER)) END AS sulphates, CASE WHEN r.alcohol IS NULL THEN NULL WHEN b.alcohol_hi = b.alcohol_lo THEN 1 ELSE least(10, 1 + CAST(floor(10 * (r.alcohol - b.alcohol_lo) / (b.alcohol_hi - b.alcohol_lo)) AS INTEGER)) END AS alcohol FROM r, b WHERE r.quality IS NOT NULL),
cells AS (
  SELECT 'fixed_acid' AS column_a, 'volatile_acid' AS column_b, quality, fixed_acid AS bin_a, volatile_acid AS bin_b FROM binned WHERE fixed_acid IS NOT NULL AND volatile_acid IS NOT NULL
  UNION ALL SELECT 'fixed_acid' AS column_a, 'citric_acid' AS column_b, quality, fixed_acid AS bin_a, citric_acid AS bin_b FROM binned WHERE fixed_acid IS NOT NULL AND citric_acid IS NOT NULL
  UNION ALL SELECT 'fixed_acid' AS column_a, 'residual_sugar' AS column_b, quality, fixed_acid AS bin_a, residual_sugar AS bin_b FROM binned WHERE fixed_acid IS NOT NULL AND residual_sugar IS NOT NULL
  UNION ALL SELECT 'fixed_acid' AS column_a, 'chlorides' AS column_b, quality, fixed_acid AS bin_a, chlorides AS bin_b FROM binned WHERE fixed_acid IS NOT NULL AND chlorides IS NOT NULL
  UNION ALL SELECT 'fixed_acid' AS column_a, 'free_sd' AS column_b, quality, fixed_acid AS bin_a, free_sd AS bin_b FROM binned WHERE fixed_acid IS NOT NULL AND free_sd IS NOT NULL
  UNION ALL SELECT 'fixed_acid' AS column_a, 'total_sd' AS column_b, quality, fixed_acid AS bin_a, total_sd AS bin_b FROM binned WHERE fixed_acid IS NOT NULL AND total_sd IS NOT NULL
  UNION ALL SELECT 'fixed_acid' AS column_a, 'density' AS column_b, quality, fixed_acid AS bin_a, density AS bin_b FROM binned WHERE fixed_acid IS NOT NULL AND density IS NOT NULL
  UNION ALL SELECT 'fixed_acid' AS column_a, 'ph' AS column_b, quality, fixed_acid AS bin_a, ph AS bin_b FROM binned WHERE fixed_acid IS NOT NULL AND ph IS NOT NULL
  UNION ALL SELECT 'fixed_acid' AS column_a, 'sulphates' AS column_b, quality, fixed_acid AS bin_a, sulphates AS bin_b FROM binned WHERE fixed_acid IS NOT NULL AND sulphates IS NOT NULL
  UNION ALL SELECT 'fixed_acid' AS column_a, 'alcohol' AS column_b, quality, fixed_acid AS bin_a, alcohol AS bin_b FROM binned WHERE fixed_acid IS NOT NULL AND alcohol IS NOT NULL
  UNION ALL SELECT 'volatile_acid' AS column_a, 'citric_acid' AS column_b, quality, volatile_acid AS bin_a, citric_acid AS bin_b FROM binned WHERE volatile_acid IS NOT NULL AND citric_acid IS NOT NULL
  UNION ALL SELECT 'volatile_acid' AS column_a, 'residual_sugar' AS column_b, quality, volatile_acid AS bin_a, residual_sugar AS bin_b FROM binned WHERE volatile_acid IS NOT NULL AND residual_sugar IS NOT NULL
  UNION ALL SELECT 'volatile_acid' AS column_a, 'chlorides' AS column_b, quality, volatile_acid AS bin_a, chlorides AS bin_b FROM binned WHERE volatile_acid IS NOT NULL AND chlorides IS NOT NULL
  UNION ALL SELECT 'volatile_acid' AS column_a, 'free_sd' AS column_b, quality, volatile_acid AS bin_a, free_sd AS bin_b FROM binned WHERE volatile_acid IS NOT NULL AND free_sd IS NOT NULL
  UNION ALL SELECT 'volatile_acid' AS column_a, 'total_sd' AS column_b, quality, volatile_acid AS bin_a, total_sd AS bin_b FROM binned WHERE volatile_acid IS NOT NULL AND total_sd IS NOT NULL
  UNION ALL SELECT 'volatile_acid' AS column_a, 'density' AS column_b, quality, volatile_acid AS bin_a, density AS bin_b FROM binned WHERE volatile_acid IS NOT NULL AND density IS NOT NULL
  UNION ALL SELECT 'volatile_acid' AS column_a, 'ph' AS column_b, quality, volatile_acid AS bin_a, ph AS bin_b FROM binned WHERE volatile_acid IS NOT NULL AND ph IS NOT NULL
  UNION ALL SELECT 'volatile_acid' AS column_a, 'sulphates' AS column_b, quality, volatile_acid AS bin_a, sulphates AS bin_b FROM binned WHERE volatile_acid IS NOT NULL AND sulphates IS NOT NULL
  UNION ALL SELECT 'volatile_acid' AS column_a, 'alcohol' AS column_b, quality, volatile_acid AS bin_a, alcohol AS bin_b FROM binned WHERE volatile_acid IS NOT NULL AND alcohol IS NOT NULL
  UNION ALL SELECT 'citric_acid' AS column_a, 'residual_sugar' AS column_b, quality, citric_acid AS bin_a, residual_sugar AS bin_b FROM binned WHERE citric_acid IS NOT NULL AND residual_sugar IS NOT NULL
  UNION ALL SELECT 'citric_acid' AS column_a, 'chlorides' AS column_b, quality, citric_acid AS bin_a, chlorides AS bin_b FROM binned WHERE citric_acid IS NOT NULL AND chlorides IS NOT NULL
  UNION ALL SELECT 'citric_acid' AS column_a, 'free_sd' AS column_b, quality, citric_acid AS bin_a, free_sd AS bin_b FROM binned WHERE citric_acid IS NOT NULL AND free_sd IS NOT NULL
  UNION ALL SELECT 'citric_acid' AS column_a, 'total_sd' AS column_b, quality, citric_acid AS bin_a, total_sd AS bin_b FROM binned WHERE citric_acid IS NOT NULL AND total_sd IS NOT NULL
  UNION ALL SELECT 'citric_acid' AS column_a, 'density' AS column_b, quality, citric_acid AS bin_a, density AS bin_b FROM binned WHERE citric_acid IS NOT NULL AND density IS NOT NULL
  UNION ALL SELECT 'citric_acid' AS column_a, 'ph' AS column_b, quality, citric_acid AS bin_a, ph AS bin_b FROM binned WHERE citric_acid IS NOT NULL AND ph IS NOT NULL
  UNION ALL SELECT 'citric_acid' AS column_a, 'sulphates' AS column_b, quality, citric_acid AS bin_a, sulphates AS bin_b FROM binned WHERE citric_acid IS NOT NULL AND sulphates IS NOT NULL
  UNION ALL SELECT 'citric_acid' AS column_a, 'alcohol' AS column_b, quality, citric_acid AS bin_a, alcohol AS bin_b FROM binned WHERE citric_acid IS NOT NULL AND alcohol IS NOT NULL
  UNION ALL SELECT 'residual_sugar' AS column_a, 'chlorides' AS column_b, quality, residual_sugar AS bin_a, chlorides AS bin_b FROM binned WHERE residual_sugar IS NOT NULL AND chlorides IS NOT NULL
  UNION ALL SELECT 'residual_sugar' AS column_a, 'free_sd' AS column_b, quality, residual_sugar AS bin_a, free_sd AS bin_b FROM binned WHERE residual_sugar IS NOT NULL AND free_sd IS NOT NULL
  UNION ALL SELECT 'residual_sugar' AS column_a, 'total_sd' AS column_b, quality, residual_sugar AS bin_a, total_sd AS bin_b FROM binned WHERE residual_sugar IS NOT NULL AND total_sd IS NOT NULL
  UNION ALL SELECT 'residual_sugar' AS column_a, 'density' AS column_b, quality, residual_sugar AS bin_a, density AS bin_b FROM binned WHERE residual_sugar IS NOT NULL AND density IS NOT NULL
  UNION ALL SELECT 'residual_sugar' AS column_a, 'ph' AS column_b, quality, residual_sugar AS bin_a, ph AS bin_b FROM binned WHERE residual_sugar IS NOT NULL AND ph IS NOT NULL
  UNION ALL SELECT 'residual_sugar' AS column_a, 'sulphates' AS column_b, quality, residual_sugar AS bin_a, sulphates AS bin_b FROM binned WHERE residual_sugar IS NOT NULL AND sulphates IS NOT NULL
  UNION ALL SELECT 'residual_sugar' AS column_a, 'alcohol' AS column_b, quality, residual_sugar AS bin_a, alcohol AS bin_b FROM binned WHERE residual_sugar IS NOT NULL AND alcohol IS NOT NULL
  UNION ALL SELECT 'chlorides' AS column_a, 'free_sd' AS column_b, quality, chlorides AS bin_a, free_sd AS bin_b FROM binned WHERE chlorides IS NOT NULL AND free_sd IS NOT NULL
  UNION ALL SELECT 'chlorides' AS column_a, 'total_sd' AS column_b, quality, chlorides AS bin_a, total_sd AS bin_b FROM binned WHERE chlorides IS NOT NULL AND total_sd IS NOT NULL
  UNION ALL SELECT 'chlorides' AS column_a, 'density' AS column_b, quality, chlorides AS bin_a, density AS bin_b FROM binned WHERE chlorides IS NOT NULL AND density IS NOT NULL
  UNION ALL SELECT 'chlorides' AS column_a, 'ph' AS column_b, quality, chlorides AS bin_a, ph AS bin_b FROM binned WHERE chlorides IS NOT NULL AND ph IS NOT NULL
  UNION ALL SELECT 'chlorides' AS column_a, 'sulphates' AS column_b, quality, chlorides AS bin_a, sulphates AS bin_b FROM binned WHERE chlorides IS NOT NULL AND sulphates IS NOT NULL
  UNION ALL SELECT 'chlorides' AS column_a, 'alcohol' AS column_b, quality, chlorides AS bin_a, alcohol AS bin_b FROM binned WHERE chlorides IS NOT NULL AND alcohol IS NOT NULL
  UNION ALL SELECT 'free_sd' AS column_a, 'total_sd' AS column_b, quality, free_sd AS bin_a, total_sd AS bin_b FROM binned WHERE free_sd IS NOT NULL AND total_sd IS NOT NULL
  UNION ALL SELECT 'free_sd' AS column_a, 'density' AS column_b, quality, free_sd AS bin_a, density AS bin_b FROM binned WHERE free_sd IS NOT NULL AND density IS NOT NULL
  UNION ALL SELECT 'free_sd' AS column_a, 'ph' AS column_b, quality, free_sd AS bin_a, ph AS bin_b FROM binned WHERE free_sd IS NOT NULL AND ph IS NOT NULL
  UNION ALL SELECT 'free_sd' AS column_a, 'sulphates' AS column_b, quality, free_sd AS bin_a, sulphates AS bin_b FROM binned WHERE free_sd IS NOT NULL AND sulphates IS NOT NULL
  UNION ALL SELECT 'free_sd' AS column_a, 'alcohol' AS column_b, quality, free_sd AS bin_a, alcohol AS bin_b FROM binned WHERE free_sd IS NOT NULL AND alcohol IS NOT NULL
  UNION ALL SELECT 'total_sd' AS column_a, 'density' AS column_b, quality, total_sd AS bin_a, density AS bin_b FROM binned WHERE total_sd IS NOT NULL AND density IS NOT NULL
  UNION ALL SELECT 'total_sd' AS column_a, 'ph' AS column_b, quality, total_sd AS bin_a, ph AS bin_b FROM binned WHERE total_sd IS NOT NULL AND ph IS NOT NULL
  UNION ALL SELECT 'total_sd' AS column_a, 'sulphates' AS column_b, quality, total_sd AS bin_a, sulphates AS bin_b FROM binned WHERE total_sd IS NOT NULL AND sulphates IS NOT NULL
  UNION ALL SELECT 'total_sd' AS column_a, 'alcohol' AS column_b, quality, total_sd AS bin_a, alcohol AS bin_b FROM binned WHERE total_sd IS NOT NULL AND alcohol IS NOT NULL
  UNION ALL SELECT 'density' AS column_a, 'ph' AS column_b, quality, density AS bin_a, ph AS bin_b FROM binned WHERE density IS NOT NULL AND ph IS NOT NULL
  UNION ALL SELECT 'density' AS column_a, 'sulphates' AS column_b, quality, density AS bin_a, sulphates AS bin_b FROM binned WHERE density IS NOT NULL AND sulphates IS NOT NULL
  UNION ALL SELECT 'density' AS column_a, 'alcohol' AS column_b, quality, density AS bin_a, alcohol AS bin_b FROM binned WHERE density IS NOT NULL AND alcohol IS NOT NULL
  UNION ALL SELECT 'ph' AS column_a, 'sulphates' AS column_b, quality, ph AS bin_a, sulphates AS bin_b FROM binned WHERE ph IS NOT NULL AND sulphates IS NOT NULL
  UNION ALL SELECT 'ph' AS column_a, 'alcohol' AS column_b, quality, ph AS bin_a, alcohol AS bin_b FROM binned WHERE ph IS NOT NULL AND alcohol IS NOT NULL
  UNION ALL SELECT 'sulphates' AS column_a, 'alcohol' AS column_b, quality, sulphates AS bin_a, alcohol AS bin_b FROM binned WHERE sulphates IS NOT NULL AND alcohol IS NOT NULL
)
SELECT column_a, column_b, quality, CAST(bin_a AS INTEGER) AS bin_a, CAST(bin_b AS INTEGER) AS bin_b, count(*) AS n
FROM cells GROUP BY ALL
