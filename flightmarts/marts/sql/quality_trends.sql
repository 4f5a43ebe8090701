-- uses: flight_details
SELECT flight_date, count(*) AS total_flights,
       round(avg(delay_minutes)::DECIMAL(30, 9), 2)::DOUBLE AS avg_delay_minutes,
       round(avg(is_on_time::INT)::DECIMAL(30, 9), 4)::DOUBLE AS on_time_rate,
       count(*) FILTER (status = 'cancelled') AS cancelled_count,
       round(avg(if(status = 'cancelled', 1, 0))::DECIMAL(30, 9), 4)::DOUBLE AS cancellation_rate,
       round(avg(if(delay_minutes > 15, 1, 0))::DECIMAL(30, 9), 4)::DOUBLE AS delay_rate
FROM flight_details
WHERE flight_date IS NOT NULL
GROUP BY ALL
