-- uses: delay_cascade_chains
WITH disruptions AS (
    SELECT first(airline_icao ORDER BY depth) AS airline_icao, count(*) AS legs,
           sum(if(depth > 0, delay_minutes, 0)) AS spread, sum(delay_minutes) AS total
    FROM delay_cascade_chains
    GROUP BY root_flight_id
)
SELECT airline_icao, count(*) AS disruptions, avg(legs) AS avg_late_legs,
       max(legs)::INT AS max_late_legs, sum(spread) / sum(total) AS knock_on_share,
       (rank() OVER (ORDER BY avg(legs)))::INT AS recovery_rank
FROM disruptions
WHERE airline_icao IS NOT NULL
GROUP BY airline_icao
