-- uses: fact_flights
SELECT departure_icao, date_trunc('hour', scheduled_departure) AS departure_hour,
       count(*) AS flights, count(*) FILTER (status = 'cancelled') AS cancelled_flights,
       count(*) FILTER (delay_minutes > 15) AS delayed_flights,
       avg(delay_minutes) AS avg_delay_minutes
FROM fact_flights
WHERE departure_icao IS NOT NULL AND scheduled_departure IS NOT NULL
GROUP BY ALL
