-- uses: flight_weather_nearest
SELECT weather_condition, year(scheduled_departure)::INT AS year,
       month(scheduled_departure)::INT AS month, count(*) AS flights,
       round(avg(delay_minutes)::DECIMAL(30, 9), 1)::DOUBLE AS avg_delay,
       quantile_cont(delay_minutes, 0.95) AS p95_delay,
       round(avg(if(status = 'cancelled', 100, 0))::DECIMAL(30, 9), 2)::DOUBLE AS cancellation_pct
FROM flight_weather_nearest
WHERE weather_condition IS NOT NULL
GROUP BY ALL
