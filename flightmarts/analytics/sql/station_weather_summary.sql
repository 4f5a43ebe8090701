-- uses: silver_weather
WITH latest AS (
    SELECT * REPLACE (coalesce(flight_category, 'unknown') AS flight_category)
    FROM silver_weather
    QUALIFY observed_at = max(observed_at) OVER (PARTITION BY station_icao)
)
SELECT flight_category, count(*) AS stations, avg(temperature_c) AS avg_temperature_c,
       avg(wind_speed_ms) AS avg_wind_speed_ms, max(wind_speed_ms) AS max_wind_speed_ms,
       first(station_icao ORDER BY wind_speed_ms DESC, station_icao)
           FILTER (wind_speed_ms IS NOT NULL) AS windiest_station,
       first(station_icao ORDER BY temperature_c DESC, station_icao) AS warmest_station,
       first(station_icao ORDER BY temperature_c, station_icao) AS coldest_station
FROM latest
GROUP BY ROLLUP (flight_category)
HAVING count(*) > 0
