-- uses: flight_details
SELECT flight_date, departure_hour AS hour_of_day, count(*) AS flight_count,
       round(avg(delay_minutes)::DECIMAL(30, 9), 2)::DOUBLE AS avg_delay_minutes,
       round(avg(is_on_time::INT)::DECIMAL(30, 9), 4)::DOUBLE AS on_time_rate,
       count(*) FILTER (status = 'cancelled') AS cancelled_flights
FROM flight_details
WHERE flight_date IS NOT NULL
GROUP BY ALL
