-- uses: dim_route, fact_flights
SELECT origin, destination, airline, count(*) AS total_flights,
       round(avg(delay_minutes)::DECIMAL(30, 9), 2)::DOUBLE AS avg_delay_minutes,
       round(avg((delay_minutes <= 15)::INT)::DECIMAL(30, 9), 4)::DOUBLE AS on_time_rate,
       distance_km AS avg_distance_km
FROM dim_route JOIN fact_flights ON departure_icao = origin AND arrival_icao = destination
GROUP BY ALL
