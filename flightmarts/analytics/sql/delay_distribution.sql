-- uses: classed_flights
SELECT delay_class, count(*) AS flight_count,
       round(avg(delay_minutes)::DECIMAL(30, 9), 1)::DOUBLE AS avg_delay,
       round((sum(delay_minutes) / 60)::DECIMAL(30, 9), 1)::DOUBLE AS total_delay_hours,
       round((100 * count(*) / sum(count(*)) OVER ())::DECIMAL(30, 9), 1)::DOUBLE AS pct_of_flights
FROM classed_flights
WHERE status <> 'cancelled'
GROUP BY delay_class
