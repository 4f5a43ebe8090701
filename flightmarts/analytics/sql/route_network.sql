-- uses: dim_route, fact_flights, silver_airports
WITH network AS (
    SELECT origin, destination, airline, distance_km, count(flight_id) AS total_flights,
           avg(delay_minutes) AS avg_delay_minutes,
           a.latitude_deg AS origin_lat, a.longitude_deg AS origin_lon,
           b.latitude_deg AS destination_lat, b.longitude_deg AS destination_lon
    FROM dim_route
    LEFT JOIN fact_flights ON departure_icao = origin AND arrival_icao = destination
    LEFT JOIN silver_airports a ON a.airport_icao = origin
    LEFT JOIN silver_airports b ON b.airport_icao = destination
    GROUP BY ALL
), ranked AS (
    SELECT *, total_flights > 0
              AND origin_lat + origin_lon + destination_lat + destination_lon IS NOT NULL AS drawn,
           row_number() OVER (
               ORDER BY drawn DESC, total_flights DESC, origin, destination, airline NULLS LAST) AS n
    FROM network
)
SELECT * EXCLUDE (drawn, n), CASE WHEN drawn AND n <= 120 THEN n::INT END AS arc_rank FROM ranked
