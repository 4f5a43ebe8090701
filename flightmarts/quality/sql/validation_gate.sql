-- uses: checked_weather, checked_flights
WITH verdicts AS (
    SELECT 'weather' AS dataset, collected_at,
           temperature_c NOT BETWEEN -80 AND 60 OR humidity_pct NOT BETWEEN 0 AND 100
           OR wind_speed_ms * 3.6 NOT BETWEEN 0 AND 300 OR visibility_m NOT BETWEEN 0 AND 100000
           OR pressure_hpa NOT BETWEEN 800 AND 1100 AS bad
    FROM checked_weather
    UNION ALL
    SELECT 'flights', collected_at, isfinite(delay_minutes) AND (
           delay_minutes NOT BETWEEN 0 AND 1440
           OR delay_minutes > 0 AND actual_departure <= scheduled_departure)
    FROM checked_flights
)
SELECT dataset, collected_at::DATE AS batch_date, count(*) AS total_rows,
       count(*) FILTER (bad) AS bad_rows, bad_rows / total_rows AS error_rate,
       20 * bad_rows > total_rows AS batch_failed
FROM verdicts
GROUP BY dataset, batch_date
