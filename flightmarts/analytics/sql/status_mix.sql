-- uses: fact_flights
SELECT status, count(*) AS flight_count,
       round(avg(delay_minutes)::DECIMAL(30, 9), 1)::DOUBLE AS avg_delay,
       round((100 * count(*) / sum(count(*)) OVER ())::DECIMAL(30, 9), 1)::DOUBLE AS pct_of_flights
FROM fact_flights
GROUP BY status
