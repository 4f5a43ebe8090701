-- uses: fact_flights
SELECT departure_icao AS airport_icao, count(*) AS total_flights,
       avg(delay_minutes) AS avg_delay_minutes, max(delay_minutes) AS max_delay_minutes,
       count(*) FILTER (status = 'cancelled') AS cancelled_flights
FROM fact_flights
WHERE scheduled_departure > (SELECT max(collected_at) FROM flight_reports) - INTERVAL 6 HOUR
GROUP BY ALL
