-- 100000 wines from the cleaned samples' statistics with the fixed random formula.
WITH r AS (
  SELECT reading_id, received_at, type, CASE WHEN isnan(fixed_acidity) THEN NULL ELSE fixed_acidity END AS fixed_acid, CASE WHEN isnan(volatile_acidity) THEN NULL ELSE volatile_acidity END AS volatile_acid, CASE WHEN isnan(citric_acid) THEN NULL ELSE citric_acid END AS citric_acid, CASE WHEN isnan(residual_sugar) THEN NULL ELSE residual_sugar END AS residual_sugar, CASE WHEN isnan(chlorides) THEN NULL ELSE chlorides END AS chlorides, CASE WHEN isnan(free_sulfur_dioxide) THEN NULL ELSE free_sulfur_dioxide END AS free_sd, CASE WHEN isnan(total_sulfur_dioxide) THEN NULL ELSE total_sulfur_dioxide END AS total_sd, CASE WHEN isnan(density) THEN NULL ELSE density END AS density, CASE WHEN isnan(ph) THEN NULL ELSE ph END AS ph, CASE WHEN isnan(sulphates) THEN NULL ELSE sulphates END AS sulphates, CASE WHEN isnan(alcohol) THEN NULL ELSE alcohol END AS alcohol, quality FROM wine_readings
), complete AS (
  SELECT * FROM r WHERE type IS NOT NULL AND quality IS NOT NULL AND fixed_acid IS NOT NULL AND volatile_acid IS NOT NULL AND citric_acid IS NOT NULL AND residual_sugar IS NOT NULL AND chlorides IS NOT NULL AND free_sd IS NOT NULL AND total_sd IS NOT NULL AND density IS NOT NULL AND ph IS NOT NULL AND sulphates IS NOT NULL AND alcohol IS NOT NULL
), dedup AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY type, fixed_acid, volatile_acid, citric_acid, residual_sugar, chlorides, free_sd, total_sd, density, ph, sulphates, alcohol, quality ORDER BY received_at, reading_id) AS rn FROM complete
  ) WHERE rn = 1
), f AS (
  SELECT round(quantile_cont(fixed_acid, 0.25), 9) AS fixed_acid_q1, round(quantile_cont(fixed_acid, 0.75), 9) AS fixed_acid_q3,
         round(quantile_cont(volatile_acid, 0.25), 9) AS volatile_acid_q1, round(quantile_cont(volatile_acid, 0.75), 9) AS volatile_acid_q3,
         round(quantile_cont(citric_acid, 0.25), 9) AS citric_acid_q1, round(quantile_cont(citric_acid, 0.75), 9) AS citric_acid_q3,
         round(quantile_cont(residual_sugar, 0.25), 9) AS residual_sugar_q1, round(quantile_cont(residual_sugar, 0.75), 9) AS residual_sugar_q3,
         round(quantile_cont(chlorides, 0.25), 9) AS chlorides_q1, round(quantile_cont(chlorides, 0.75), 9) AS chlorides_q3,
         round(quantile_cont(free_sd, 0.25), 9) AS free_sd_q1, round(quantile_cont(free_sd, 0.75), 9) AS free_sd_q3,
         round(quantile_cont(total_sd, 0.25), 9) AS total_sd_q1, round(quantile_cont(total_sd, 0.75), 9) AS total_sd_q3,
         round(quantile_cont(density, 0.25), 9) AS density_q1, round(quantile_cont(density, 0.75), 9) AS density_q3,
         round(quantile_cont(ph, 0.25), 9) AS ph_q1, round(quantile_cont(ph, 0.75), 9) AS ph_q3,
         round(quantile_cont(sulphates, 0.25), 9) AS sulphates_q1, round(quantile_cont(sulphates, 0.75), 9) AS sulphates_q3,
         round(quantile_cont(alcohol, 0.25), 9) AS alcohol_q1, round(quantile_cont(alcohol, 0.75), 9) AS alcohol_q3
  FROM dedup
), kept AS (
  SELECT d.* FROM dedup d, f
  WHERE d.fixed_acid > round(f.fixed_acid_q1 - 1.5 * (f.fixed_acid_q3 - f.fixed_acid_q1), 9) AND d.fixed_acid < round(f.fixed_acid_q3 + 1.5 * (f.fixed_acid_q3 - f.fixed_acid_q1), 9)
    AND d.volatile_acid > round(f.volatile_acid_q1 - 1.5 * (f.volatile_acid_q3 - f.volatile_acid_q1), 9) AND d.volatile_acid < round(f.volatile_acid_q3 + 1.5 * (f.volatile_acid_q3 - f.volatile_acid_q1), 9)
    AND d.citric_acid > round(f.citric_acid_q1 - 1.5 * (f.citric_acid_q3 - f.citric_acid_q1), 9) AND d.citric_acid < round(f.citric_acid_q3 + 1.5 * (f.citric_acid_q3 - f.citric_acid_q1), 9)
    AND d.residual_sugar > round(f.residual_sugar_q1 - 1.5 * (f.residual_sugar_q3 - f.residual_sugar_q1), 9) AND d.residual_sugar < round(f.residual_sugar_q3 + 1.5 * (f.residual_sugar_q3 - f.residual_sugar_q1), 9)
    AND d.chlorides > round(f.chlorides_q1 - 1.5 * (f.chlorides_q3 - f.chlorides_q1), 9) AND d.chlorides < round(f.chlorides_q3 + 1.5 * (f.chlorides_q3 - f.chlorides_q1), 9)
    AND d.free_sd > round(f.free_sd_q1 - 1.5 * (f.free_sd_q3 - f.free_sd_q1), 9) AND d.free_sd < round(f.free_sd_q3 + 1.5 * (f.free_sd_q3 - f.free_sd_q1), 9)
    AND d.total_sd > round(f.total_sd_q1 - 1.5 * (f.total_sd_q3 - f.total_sd_q1), 9) AND d.total_sd < round(f.total_sd_q3 + 1.5 * (f.total_sd_q3 - f.total_sd_q1), 9)
    AND d.density > round(f.density_q1 - 1.5 * (f.density_q3 - f.density_q1), 9) AND d.density < round(f.density_q3 + 1.5 * (f.density_q3 - f.density_q1), 9)
    AND d.ph > round(f.ph_q1 - 1.5 * (f.ph_q3 - f.ph_q1), 9) AND d.ph < round(f.ph_q3 + 1.5 * (f.ph_q3 - f.ph_q1), 9)
    AND d.sulphates > round(f.sulphates_q1 - 1.5 * (f.sulphates_q3 - f.sulphates_q1), 9) AND d.sulphates < round(f.sulphates_q3 + 1.5 * (f.sulphates_q3 - f.sulphates_q1), 9)
    AND d.alcohol > round(f.alcohol_q1 - 1.5 * (f.alcohol_q3 - f.alcohol_q1), 9) AND d.alcohol < round(f.alcohol_q3 + 1.5 * (f.alcohol_q3 - f.alcohol_q1), 9)
), samples AS (
  SELECT row_number() OVER (ORDER BY received_at, reading_id, type, fixed_acid, volatile_acid, citric_acid, residual_sugar, chlorides, free_sd, total_sd, density, ph, sulphates, alcohol, quality) - 1 AS key, *
  FROM kept
), c AS (
  SELECT round(quantile_cont(fixed_acid, 0.4), 9) AS fixed_acid_c1, round(quantile_cont(fixed_acid, 0.6), 9) AS fixed_acid_c2, round(quantile_cont(fixed_acid, 0.8), 9) AS fixed_acid_c3,
         round(quantile_cont(volatile_acid, 0.4), 9) AS volatile_acid_c1, round(quantile_cont(volatile_acid, 0.6), 9) AS volatile_acid_c2, round(quantile_cont(volatile_acid, 0.8), 9) AS volatile_acid_c3,
         round(quantile_cont(citric_acid, 0.4), 9) AS citric_acid_c1, round(quantile_cont(citric_acid, 0.6), 9) AS citric_acid_c2, round(quantile_cont(citric_acid, 0.8), 9) AS citric_acid_c3,
         round(quantile_cont(residual_sugar, 0.4), 9) AS residual_sugar_c1, round(quantile_cont(residual_sugar, 0.6), 9) AS residual_sugar_c2, round(quantile_cont(residual_sugar, 0.8), 9) AS residual_sugar_c3,
         round(quantile_cont(chlorides, 0.4), 9) AS chlorides_c1, round(quantile_cont(chlorides, 0.6), 9) AS chlorides_c2, round(quantile_cont(chlorides, 0.8), 9) AS chlorides_c3,
         round(quantile_cont(free_sd, 0.4), 9) AS free_sd_c1, round(quantile_cont(free_sd, 0.6), 9) AS free_sd_c2, round(quantile_cont(free_sd, 0.8), 9) AS free_sd_c3,
         round(quantile_cont(density, 0.4), 9) AS density_c1, round(quantile_cont(density, 0.6), 9) AS density_c2, round(quantile_cont(density, 0.8), 9) AS density_c3,
         round(quantile_cont(ph, 0.4), 9) AS ph_c1, round(quantile_cont(ph, 0.6), 9) AS ph_c2, round(quantile_cont(ph, 0.8), 9) AS ph_c3,
         round(quantile_cont(sulphates, 0.4), 9) AS sulphates_c1, round(quantile_cont(sulphates, 0.6), 9) AS sulphates_c2, round(quantile_cont(sulphates, 0.8), 9) AS sulphates_c3,
         round(quantile_cont(alcohol, 0.4), 9) AS alcohol_c1, round(quantile_cont(alcohol, 0.6), 9) AS alcohol_c2, round(quantile_cont(alcohol, 0.8), 9) AS alcohol_c3
  FROM samples
), features AS (
  SELECT s.key, CASE WHEN s.type = 'red' THEN 1 ELSE 2 END AS type,
       CASE WHEN s.fixed_acid IS NULL THEN NULL ELSE 1 + CAST(s.fixed_acid > c.fixed_acid_c1 AS BIGINT) + CAST(s.fixed_acid > c.fixed_acid_c2 AS BIGINT) + CAST(s.fixed_acid > c.fixed_acid_c3 AS BIGINT) END AS fixed_acid,
       CASE WHEN s.volatile_acid IS NULL THEN NULL ELSE 1 + CAST(s.volatile_acid > c.volatile_acid_c1 AS BIGINT) + CAST(s.volatile_acid > c.volatile_acid_c2 AS BIGINT) + CAST(s.volatile_acid > c.volatile_acid_c3 AS BIGINT) END AS volatile_acid,
       CASE WHEN s.citric_acid IS NULL THEN NULL ELSE 1 + CAST(s.citric_acid > c.citric_acid_c1 AS BIGINT) + CAST(s.citric_acid > c.citric_acid_c2 AS BIGINT) + CAST(s.citric_acid > c.citric_acid_c3 AS BIGINT) END AS citric_acid,
       CASE WHEN s.residual_sugar IS NULL THEN NULL ELSE 1 + CAST(s.residual_sugar > c.residual_sugar_c1 AS BIGINT) + CAST(s.residual_sugar > c.residual_sugar_c2 AS BIGINT) + CAST(s.residual_sugar > c.residual_sugar_c3 AS BIGINT) END AS residual_sugar,
       CASE WHEN s.chlorides IS NULL THEN NULL ELSE 1 + CAST(s.chlorides > c.chlorides_c1 AS BIGINT) + CAST(s.chlorides > c.chlorides_c2 AS BIGINT) + CAST(s.chlorides > c.chlorides_c3 AS BIGINT) END AS chlorides,
       CASE WHEN s.free_sd IS NULL THEN NULL ELSE 1 + CAST(s.free_sd > c.free_sd_c1 AS BIGINT) + CAST(s.free_sd > c.free_sd_c2 AS BIGINT) + CAST(s.free_sd > c.free_sd_c3 AS BIGINT) END AS free_sd,
       CASE WHEN s.density IS NULL THEN NULL ELSE 1 + CAST(s.density > c.density_c1 AS BIGINT) + CAST(s.density > c.density_c2 AS BIGINT) + CAST(s.density > c.density_c3 AS BIGINT) END AS density,
       CASE WHEN s.ph IS NULL THEN NULL ELSE 1 + CAST(s.ph > c.ph_c1 AS BIGINT) + CAST(s.ph > c.ph_c2 AS BIGINT) + CAST(s.ph > c.ph_c3 AS BIGINT) END AS ph,
       CASE WHEN s.sulphates IS NULL THEN NULL ELSE 1 + CAST(s.sulphates > c.sulphates_c1 AS BIGINT) + CAST(s.sulphates > c.sulphates_c2 AS BIGINT) + CAST(s.sulphates > c.sulphates_c3 AS BIGINT) END AS sulphates,
       CASE WHEN s.alcohol IS NULL THEN NULL ELSE 1 + CAST(s.alcohol > c.alcohol_c1 AS BIGINT) + CAST(s.alcohol > c.alcohol_c2 AS BIGINT) + CAST(s.alcohol > c.alcohol_c3 AS BIGINT) END AS alcohol,
       s.quality
  FROM samples s, c
), stats AS (
  SELECT 'fixed_acid' AS column_name, avg(fixed_acid) AS mean, min(fixed_acid) AS mn, max(fixed_acid) AS mx, stddev_samp(fixed_acid) AS sd FROM samples
  UNION ALL SELECT 'volatile_acid' AS column_name, avg(volatile_acid) AS mean, min(volatile_acid) AS mn, max(volatile_acid) AS mx, stddev_samp(volatile_acid) AS sd FROM samples
  UNION ALL SELECT 'citric_acid' AS column_name, avg(citric_acid) AS mean, min(citric_acid) AS mn, max(citric_acid) AS mx, stddev_samp(citric_acid) AS sd FROM samples
  UNION ALL SELECT 'residual_sugar' AS column_name, avg(residual_sugar) AS mean, min(residual_sugar) AS mn, max(residual_sugar) AS mx, stddev_samp(residual_sugar) AS sd FROM samples
  UNION ALL SELECT 'chlorides' AS column_name, avg(chlorides) AS mean, min(chlorides) AS mn, max(chlorides) AS mx, stddev_samp(chlorides) AS sd FROM samples
  UNION ALL SELECT 'free_sd' AS column_name, avg(free_sd) AS mean, min(free_sd) AS mn, max(free_sd) AS mx, stddev_samp(free_sd) AS sd FROM samples
  UNION ALL SELECT 'total_sd' AS column_name, avg(total_sd) AS mean, min(total_sd) AS mn, max(total_sd) AS mx, stddev_samp(total_sd) AS sd FROM samples
  UNION ALL SELECT 'density' AS column_name, avg(density) AS mean, min(density) AS mn, max(density) AS mx, stddev_samp(density) AS sd FROM samples
  UNION ALL SELECT 'ph' AS column_name, avg(ph) AS mean, min(ph) AS mn, max(ph) AS mx, stddev_samp(ph) AS sd FROM samples
  UNION ALL SELECT 'sulphates' AS column_name, avg(sulphates) AS mean, min(sulphates) AS mn, max(sulphates) AS mx, stddev_samp(sulphates) AS sd FROM samples
  UNION ALL SELECT 'alcohol' AS column_name, avg(alcohol) AS mean, min(alcohol) AS mn, max(alcohol) AS mx, stddev_samp(alcohol) AS sd FROM samples
), ids AS (SELECT range AS i FROM range(100000)),
gen AS (
  SELECT i AS row_id, CASE WHEN ('0x' || substr(md5('42:type:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 1.0 / 3 THEN 'red' ELSE 'white' END AS type,
         CASE WHEN s_fixed_acid.mean = 0 THEN NULL ELSE abs(s_fixed_acid.mean * (-5 + 15 * ('0x' || substr(md5('42:fixed_acid.a:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) + s_fixed_acid.sd * (-4.1 + (5.1 - (-4.1)) * ('0x' || substr(md5('42:fixed_acid.b:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) + ((s_fixed_acid.mn - s_fixed_acid.mx) / s_fixed_acid.mean) * (-7 + 15 * ('0x' || substr(md5('42:fixed_acid.c:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)) END AS fixed_acid,
         CASE WHEN s_volatile_acid.mean = 0 THEN NULL ELSE abs(s_volatile_acid.mean * (-5 + 15 * ('0x' || substr(md5('42:volatile_acid.a:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) + s_volatile_acid.sd * (-4.1 + (5.1 - (-4.1)) * ('0x' || substr(md5('42:volatile_acid.b:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) + ((s_volatile_acid.mn - s_volatile_acid.mx) / s_volatile_acid.mean) * (-7 + 15 * ('0x' || substr(md5('42:volatile_acid.c:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)) END AS volatile_acid,
         CASE WHEN s_citric_acid.mean = 0 THEN NULL ELSE abs(s_citric_acid.mean * (-5 + 15 * ('0x' || substr(md5('42:citric_acid.a:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) + s_citric_acid.sd * (-4.1 + (5.1 - (-4.1)) * ('0x' || substr(md5('42:citric_acid.b:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) + ((s_citric_acid.mn - s_citric_acid.mx) / s_citric_acid.mean) * (-7 + 15 * ('0x' || substr(md5('42:citric_acid.c:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)) END AS citric_acid,
         CASE WHEN s_residual_sugar.mean = 0 THEN NULL ELSE abs(s_residual_sugar.mean * (-5 + 15 * ('0x' || substr(md5('42:residual_sugar.a:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) + s_residual_sugar.sd * (-4.1 + (5.1 - (-4.1)) * ('0x' || substr(md5('42:residual_sugar.b:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) + ((s_residual_sugar.mn - s_residual_sugar.mx) / s_residual_sugar.mean) * (-7 + 15 * ('0x' || substr(md5('42:residual_sugar.c:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)) END AS residual_sugar,
         CASE WHEN s_chlorides.mean = 0 THEN NULL ELSE abs(s_chlorides.mean * (-5 + 15 * ('0x' || substr(md5('42:chlorides.a:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) + s_chlorides.sd * (-4.1 + (5.1 - (-4.1)) * ('0x' || substr(md5('42:chlorides.b:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) + ((s_chlorides.mn - s_chlorides.mx) / s_chlorides.mean) * (-7 + 15 * ('0x' || substr(md5('42:chlorides.c:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)) END AS chlorides,
         CASE WHEN s_free_sd.mean = 0 THEN NULL ELSE abs(s_free_sd.mean * (-5 + 15 * ('0x' || substr(md5('42:free_sd.a:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) + s_free_sd.sd * (-4.1 + (5.1 - (-4.1)) * ('0x' || substr(md5('42:free_sd.b:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) + ((s_free_sd.mn - s_free_sd.mx) / s_free_sd.mean) * (-7 + 15 * ('0x' || substr(md5('42:free_sd.c:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)) END AS free_sd,
         CASE WHEN s_total_sd.mean = 0 THEN NULL ELSE abs(s_total_sd.mean * (-5 + 15 * ('0x' || substr(md5('42:total_sd.a:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) + s_total_sd.sd * (-4.1 + (5.1 - (-4.1)) * ('0x' || substr(md5('42:total_sd.b:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) + ((s_total_sd.mn - s_total_sd.mx) / s_total_sd.mean) * (-7 + 15 * ('0x' || substr(md5('42:total_sd.c:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)) END AS total_sd,
         CASE WHEN s_density.mean = 0 THEN NULL ELSE abs(s_density.mean * (-5 + 15 * ('0x' || substr(md5('42:density.a:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) + s_density.sd * (-4.1 + (5.1 - (-4.1)) * ('0x' || substr(md5('42:density.b:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) + ((s_density.mn - s_density.mx) / s_density.mean) * (-7 + 15 * ('0x' || substr(md5('42:density.c:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)) END AS density,
         CASE WHEN s_ph.mean = 0 THEN NULL ELSE abs(s_ph.mean * (-5 + 15 * ('0x' || substr(md5('42:ph.a:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) + s_ph.sd * (-4.1 + (5.1 - (-4.1)) * ('0x' || substr(md5('42:ph.b:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) + ((s_ph.mn - s_ph.mx) / s_ph.mean) * (-7 + 15 * ('0x' || substr(md5('42:ph.c:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)) END AS ph,
         CASE WHEN s_sulphates.mean = 0 THEN NULL ELSE abs(s_sulphates.mean * (-5 + 15 * ('0x' || substr(md5('42:sulphates.a:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) + s_sulphates.sd * (-4.1 + (5.1 - (-4.1)) * ('0x' || substr(md5('42:sulphates.b:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) + ((s_sulphates.mn - s_sulphates.mx) / s_sulphates.mean) * (-7 + 15 * ('0x' || substr(md5('42:sulphates.c:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)) END AS sulphates,
         CASE WHEN s_alcohol.mean = 0 THEN NULL ELSE abs(s_alcohol.mean * (-5 + 15 * ('0x' || substr(md5('42:alcohol.a:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) + s_alcohol.sd * (-4.1 + (5.1 - (-4.1)) * ('0x' || substr(md5('42:alcohol.b:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) + ((s_alcohol.mn - s_alcohol.mx) / s_alcohol.mean) * (-7 + 15 * ('0x' || substr(md5('42:alcohol.c:' || CAST(i AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)) END AS alcohol
  FROM ids JOIN stats s_fixed_acid ON s_fixed_acid.column_name = 'fixed_acid' JOIN stats s_volatile_acid ON s_volatile_acid.column_name = 'volatile_acid' JOIN stats s_citric_acid ON s_citric_acid.column_name = 'citric_acid' JOIN stats s_residual_sugar ON s_residual_sugar.column_name = 'residual_sugar' JOIN stats s_chlorides ON s_chlorides.column_name = 'chlorides' JOIN stats s_free_sd ON s_free_sd.column_name = 'free_sd' JOIN stats s_total_sd ON s_total_sd.column_name = 'total_sd' JOIN stats s_density ON s_density.column_name = 'density' JOIN stats s_ph ON s_ph.column_name = 'ph' JOIN stats s_sulphates ON s_sulphates.column_name = 'sulphates' JOIN stats s_alcohol ON s_alcohol.column_name = 'alcohol'
)
SELECT * FROM gen
