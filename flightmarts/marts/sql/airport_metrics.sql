-- uses: flight_details
SELECT departure_icao AS airport_icao, departure_airport_name AS airport_name,
       departure_country AS country, count(*) AS total_flights,
       round(avg(delay_minutes)::DECIMAL(30, 9), 2)::DOUBLE AS avg_delay_minutes,
       max(delay_minutes) AS max_delay_minutes,
       round(avg(is_on_time::INT)::DECIMAL(30, 9), 4)::DOUBLE AS on_time_rate,
       count(*) FILTER (status = 'cancelled') AS cancelled_flights,
       avg(flight_duration_minutes) AS avg_flight_duration_min
FROM flight_details
WHERE departure_icao IS NOT NULL
GROUP BY ALL
