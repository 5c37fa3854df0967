-- Key 0..n-1 of every raw reading in arrival order (NULL first, NaN after every number).
SELECT CAST(row_number() OVER (ORDER BY received_at ASC NULLS FIRST, reading_id ASC NULLS FIRST, source_file ASC NULLS FIRST, type ASC NULLS FIRST, fixed_acidity ASC NULLS FIRST, volatile_acidity ASC NULLS FIRST, citric_acid ASC NULLS FIRST, residual_sugar ASC NULLS FIRST, chlorides ASC NULLS FIRST, free_sulfur_dioxide ASC NULLS FIRST, total_sulfur_dioxide ASC NULLS FIRST, density ASC NULLS FIRST, ph ASC NULLS FIRST, sulphates ASC NULLS FIRST, alcohol ASC NULLS FIRST, quality ASC NULLS FIRST) - 1 AS BIGINT) AS key, reading_id, received_at
FROM wine_readings
