-- Readings per grade, most frequent first.
SELECT quality, count(*) AS n FROM wine_readings WHERE quality IS NOT NULL
GROUP BY quality ORDER BY n DESC, quality ASC
