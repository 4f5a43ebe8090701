-- uses: fact_flights
SELECT flight_id, scheduled_departure, delay_minutes,
       CASE WHEN registration IS NOT NULL THEN lag(delay_minutes) OVER (
           PARTITION BY registration ORDER BY scheduled_departure, flight_id)
       END AS previous_leg_delay,
       CASE WHEN departure_icao IS NOT NULL AND arrival_icao IS NOT NULL
            THEN delay_minutes - lag(delay_minutes) OVER (
                PARTITION BY departure_icao, arrival_icao ORDER BY scheduled_departure, flight_id)
       END AS route_delay_change,
       CASE WHEN airline_icao IS NOT NULL THEN avg(delay_minutes) OVER (
           PARTITION BY airline_icao ORDER BY scheduled_departure)
       END AS airline_running_avg
FROM fact_flights
WHERE scheduled_departure IS NOT NULL
