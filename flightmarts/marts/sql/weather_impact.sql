-- uses: fact_flights, silver_weather
SELECT weather_condition, count(*) AS flight_count,
       round(avg(delay_minutes)::DECIMAL(30, 9), 2)::DOUBLE AS avg_delay_minutes,
       avg(temperature_c) AS avg_temperature_c, avg(wind_speed_ms) AS avg_wind_speed_ms,
       round(avg(if(delay_minutes > 15, 1, 0))::DECIMAL(30, 9), 4)::DOUBLE AS delay_rate
FROM fact_flights
JOIN silver_weather ON station_icao = arrival_icao
                   AND date_trunc('hour', observed_at) = date_trunc('hour', scheduled_arrival)
WHERE weather_condition IS NOT NULL
GROUP BY ALL
