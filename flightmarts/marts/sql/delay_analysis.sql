-- uses: fact_flights
SELECT status, count(*) AS flight_count,
       round(avg(delay_minutes)::DECIMAL(30, 9), 2)::DOUBLE AS avg_delay_minutes,
       min(delay_minutes) AS min_delay_minutes, max(delay_minutes) AS max_delay_minutes
FROM fact_flights
WHERE actual_departure IS NOT NULL
GROUP BY ALL
