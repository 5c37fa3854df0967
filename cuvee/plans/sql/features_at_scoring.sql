WITH log AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(datetime, '\d{2}/\d{2}/\d{4}, \d{2}:\d{2}:\d{2}')
                       THEN try_strptime(datetime, '%m/%d/%Y, %H:%M:%S') END AS scored_at,
         model_name, model_version, reading_id, prediction, label
  FROM wine_predictions
), numbered AS (
  SELECT *, row_number() OVER () AS n FROM log
), delivered AS (
  SELECT reading_id, received_at::TIMESTAMP AS received_at, type,
         CASE WHEN NOT isnan(fixed_acidity) THEN fixed_acidity END AS fixed_acid,
         CASE WHEN NOT isnan(volatile_acidity) THEN volatile_acidity END AS volatile_acid,
         CASE WHEN NOT isnan(citric_acid) THEN citric_acid END AS citric_acid,
         CASE WHEN NOT isnan(residual_sugar) THEN residual_sugar END AS residual_sugar,
         CASE WHEN NOT isnan(chlorides) THEN chlorides END AS chlorides,
         free_sulfur_dioxide AS free_sd, total_sulfur_dioxide AS total_sd, density,
         CASE WHEN NOT isnan(ph) THEN ph END AS ph,
         CASE WHEN NOT isnan(sulphates) THEN sulphates END AS sulphates, alcohol, quality
  FROM wine_readings
), matched AS (
  SELECT l.n, d.* EXCLUDE (reading_id), row_number() OVER (PARTITION BY l.n ORDER BY received_at DESC, type DESC NULLS LAST,
         fixed_acid DESC NULLS LAST, volatile_acid DESC NULLS LAST, citric_acid DESC NULLS LAST, residual_sugar DESC NULLS LAST,
         chlorides DESC NULLS LAST, free_sd DESC NULLS LAST, total_sd DESC NULLS LAST, density DESC NULLS LAST,
         ph DESC NULLS LAST, sulphates DESC NULLS LAST, alcohol DESC NULLS LAST, quality DESC NULLS LAST) AS place
  FROM numbered l JOIN delivered d ON l.reading_id = d.reading_id AND d.received_at < l.scored_at
)
SELECT l.* EXCLUDE (n), m.* EXCLUDE (n, place),
       EXISTS (SELECT 1 FROM delivered d WHERE d.reading_id = l.reading_id AND d.received_at >= l.scored_at) AS corrected_later
FROM numbered l LEFT JOIN matched m ON m.n = l.n AND m.place = 1
