-- Keyed 80/20 split of the current readings.
SELECT DISTINCT reading_id,
       CASE WHEN ('0x' || substr(md5('42:split:' || CAST(reading_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.2
            THEN 'test' ELSE 'train' END AS split
FROM wine_readings
