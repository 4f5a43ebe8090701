-- uses: flight_weather_nearest
WITH factors (factor) AS (
    VALUES ('temperature_c'), ('wind_speed_ms'), ('visibility_m'), ('is_adverse')
), readings AS (
    SELECT factor, reading, delay_minutes
    FROM (SELECT * REPLACE (is_adverse::DOUBLE AS is_adverse) FROM flight_weather_nearest)
    UNPIVOT (reading FOR factor IN (temperature_c, wind_speed_ms, visibility_m, is_adverse))
    WHERE delay_minutes IS NOT NULL
)
SELECT factor, count(reading) AS pairs,
       CASE WHEN count(DISTINCT reading) > 1 AND count(DISTINCT delay_minutes) > 1
            THEN corr(reading, delay_minutes) END AS correlation
FROM factors LEFT JOIN readings USING (factor)
GROUP BY factor
