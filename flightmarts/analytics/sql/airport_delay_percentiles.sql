-- uses: fact_flights
SELECT departure_icao AS airport_icao, count(*) AS flight_count,
       count(*) FILTER (status = 'cancelled') AS cancellations,
       quantile_cont(delay_minutes, 0.95) AS p95_delay,
       count(*) FILTER (delay_minutes > 0) AS delayed_flights,
       CASE WHEN delayed_flights > 100
            THEN avg(delay_minutes) FILTER (delay_minutes > 0) END AS avg_positive_delay,
       CASE WHEN delayed_flights > 100
            THEN quantile_cont(delay_minutes, 0.99) FILTER (delay_minutes > 0)
       END AS p99_positive_delay
FROM fact_flights
WHERE departure_icao IS NOT NULL
GROUP BY departure_icao
