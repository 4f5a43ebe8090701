-- uses: fact_flights
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT departure_icao AS origin, arrival_icao AS target
    FROM fact_flights
    WHERE departure_icao <> '' AND arrival_icao <> '' AND status IS DISTINCT FROM 'cancelled'
), paths (origin, target, legs) USING KEY (origin, target) AS (
    SELECT origin, target, 1 FROM links
    UNION ALL
    SELECT DISTINCT p.origin, l.target, p.legs + 1
    FROM paths p
    JOIN links l ON l.origin = p.target
    ANTI JOIN recurring.paths known ON known.origin = p.origin AND known.target = l.target
    WHERE l.target <> p.origin
)
SELECT origin AS airport_icao, count(*) FILTER (legs = 1) AS direct_destinations,
       count(*) AS reachable_airports, avg(legs) AS avg_legs, max(legs) AS max_legs
FROM paths
GROUP BY origin
