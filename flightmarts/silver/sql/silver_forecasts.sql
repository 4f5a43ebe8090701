-- uses: bus_drain_to_bronze, utc_times
WITH readings AS (
    SELECT payload ->> 'station_icao' AS station_icao, instant AS valid_at,
           CASE (payload -> 'is_forecast')::VARCHAR
               WHEN 'true' THEN true WHEN 'false' THEN false END AS is_forecast,
           try_cast((payload -> 'temperature_c')::VARCHAR AS DOUBLE) AS temperature_c,
           try_cast((payload -> 'precipitation_mm')::VARCHAR AS DOUBLE) AS precipitation_mm,
           try_cast((payload -> 'wind_speed_ms')::VARCHAR AS DOUBLE) AS wind_speed_ms,
           try_cast((payload -> 'weather_code')::VARCHAR AS INT) AS weather_code,
           collected_at, seq
    FROM bus_drain_to_bronze LEFT JOIN utc_times ON text = (payload ->> 'valid_at')
    WHERE dataset = 'weather_forecast'
)
SELECT *
FROM readings
WHERE station_icao IS NOT NULL AND valid_at IS NOT NULL AND temperature_c BETWEEN -80 AND 60
QUALIFY row_number() OVER (
    PARTITION BY station_icao, valid_at ORDER BY collected_at DESC, seq DESC) = 1
