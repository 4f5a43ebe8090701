-- uses: silver_flights, silver_weather
SELECT weather_condition, count(*) AS flight_count,
       round(avg(delay_minutes)::DECIMAL(30, 9), 2)::DOUBLE AS avg_delay_minutes,
       avg(temperature_c) AS avg_temperature_c, avg(wind_speed_ms) AS avg_wind_speed_ms
FROM silver_flights
ASOF LEFT JOIN silver_weather ON arrival_icao = station_icao
                             AND coalesce(actual_arrival, scheduled_arrival) >= observed_at
WHERE status <> 'cancelled'
GROUP BY ALL
