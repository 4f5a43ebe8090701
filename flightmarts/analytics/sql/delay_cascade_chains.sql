-- uses: fact_flights
WITH RECURSIVE legs AS MATERIALIZED (
    SELECT flight_id, registration, airline_icao, delay_minutes,
           CASE WHEN lag(delay_minutes) OVER rotation > 15
                    AND lag(arrival_icao) OVER rotation = departure_icao
                    AND lag(scheduled_departure) OVER rotation
                        >= scheduled_departure - INTERVAL 12 HOUR
                THEN lag(flight_id) OVER rotation END AS continues
    FROM fact_flights
    WHERE registration <> '' AND scheduled_departure IS NOT NULL
      AND status IS DISTINCT FROM 'cancelled'
    WINDOW rotation AS (PARTITION BY registration ORDER BY scheduled_departure, flight_id)
    QUALIFY delay_minutes > 15
), chains AS (
    SELECT *, flight_id AS root_flight_id, 0 AS depth FROM legs WHERE continues IS NULL
    UNION ALL
    SELECT legs.*, root_flight_id, depth + 1
    FROM legs JOIN chains ON legs.continues = chains.flight_id
)
SELECT * EXCLUDE (continues),
       (count(*) OVER (PARTITION BY root_flight_id))::INT AS chain_legs,
       sum(delay_minutes) OVER (PARTITION BY root_flight_id) AS chain_delay_minutes
FROM chains
