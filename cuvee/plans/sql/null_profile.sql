-- Missing values per raw wine column; NaN counts as missing.
SELECT 'reading_id' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(reading_id) AS non_null, count(*) - count(reading_id) AS nulls FROM wine_readings
UNION ALL
SELECT 'winery_id' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(winery_id) AS non_null, count(*) - count(winery_id) AS nulls FROM wine_readings
UNION ALL
SELECT 'measured_at' AS column_name, 'timestamp' AS data_type, count(*) AS rows, count(measured_at) AS non_null, count(*) - count(measured_at) AS nulls FROM wine_readings
UNION ALL
SELECT 'received_at' AS column_name, 'timestamp' AS data_type, count(*) AS rows, count(received_at) AS non_null, count(*) - count(received_at) AS nulls FROM wine_readings
UNION ALL
SELECT 'source_file' AS column_name, 'string' AS data_type, count(*) AS rows, count(source_file) AS non_null, count(*) - count(source_file) AS nulls FROM wine_readings
UNION ALL
SELECT 'type' AS column_name, 'string' AS data_type, count(*) AS rows, count(type) AS non_null, count(*) - count(type) AS nulls FROM wine_readings
UNION ALL
SELECT 'fixed_acidity' AS column_name, 'double' AS data_type, count(*) AS rows, count(CASE WHEN isnan(fixed_acidity) THEN NULL ELSE fixed_acidity END) AS non_null, count(*) - count(CASE WHEN isnan(fixed_acidity) THEN NULL ELSE fixed_acidity END) AS nulls FROM wine_readings
UNION ALL
SELECT 'volatile_acidity' AS column_name, 'double' AS data_type, count(*) AS rows, count(CASE WHEN isnan(volatile_acidity) THEN NULL ELSE volatile_acidity END) AS non_null, count(*) - count(CASE WHEN isnan(volatile_acidity) THEN NULL ELSE volatile_acidity END) AS nulls FROM wine_readings
UNION ALL
SELECT 'citric_acid' AS column_name, 'double' AS data_type, count(*) AS rows, count(CASE WHEN isnan(citric_acid) THEN NULL ELSE citric_acid END) AS non_null, count(*) - count(CASE WHEN isnan(citric_acid) THEN NULL ELSE citric_acid END) AS nulls FROM wine_readings
UNION ALL
SELECT 'residual_sugar' AS column_name, 'double' AS data_type, count(*) AS rows, count(CASE WHEN isnan(residual_sugar) THEN NULL ELSE residual_sugar END) AS non_null, count(*) - count(CASE WHEN isnan(residual_sugar) THEN NULL ELSE residual_sugar END) AS nulls FROM wine_readings
UNION ALL
SELECT 'chlorides' AS column_name, 'double' AS data_type, count(*) AS rows, count(CASE WHEN isnan(chlorides) THEN NULL ELSE chlorides END) AS non_null, count(*) - count(CASE WHEN isnan(chlorides) THEN NULL ELSE chlorides END) AS nulls FROM wine_readings
UNION ALL
SELECT 'free_sulfur_dioxide' AS column_name, 'double' AS data_type, count(*) AS rows, count(CASE WHEN isnan(free_sulfur_dioxide) THEN NULL ELSE free_sulfur_dioxide END) AS non_null, count(*) - count(CASE WHEN isnan(free_sulfur_dioxide) THEN NULL ELSE free_sulfur_dioxide END) AS nulls FROM wine_readings
UNION ALL
SELECT 'total_sulfur_dioxide' AS column_name, 'double' AS data_type, count(*) AS rows, count(CASE WHEN isnan(total_sulfur_dioxide) THEN NULL ELSE total_sulfur_dioxide END) AS non_null, count(*) - count(CASE WHEN isnan(total_sulfur_dioxide) THEN NULL ELSE total_sulfur_dioxide END) AS nulls FROM wine_readings
UNION ALL
SELECT 'density' AS column_name, 'double' AS data_type, count(*) AS rows, count(CASE WHEN isnan(density) THEN NULL ELSE density END) AS non_null, count(*) - count(CASE WHEN isnan(density) THEN NULL ELSE density END) AS nulls FROM wine_readings
UNION ALL
SELECT 'ph' AS column_name, 'double' AS data_type, count(*) AS rows, count(CASE WHEN isnan(ph) THEN NULL ELSE ph END) AS non_null, count(*) - count(CASE WHEN isnan(ph) THEN NULL ELSE ph END) AS nulls FROM wine_readings
UNION ALL
SELECT 'sulphates' AS column_name, 'double' AS data_type, count(*) AS rows, count(CASE WHEN isnan(sulphates) THEN NULL ELSE sulphates END) AS non_null, count(*) - count(CASE WHEN isnan(sulphates) THEN NULL ELSE sulphates END) AS nulls FROM wine_readings
UNION ALL
SELECT 'alcohol' AS column_name, 'double' AS data_type, count(*) AS rows, count(CASE WHEN isnan(alcohol) THEN NULL ELSE alcohol END) AS non_null, count(*) - count(CASE WHEN isnan(alcohol) THEN NULL ELSE alcohol END) AS nulls FROM wine_readings
UNION ALL
SELECT 'quality' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(quality) AS non_null, count(*) - count(quality) AS nulls FROM wine_readings
