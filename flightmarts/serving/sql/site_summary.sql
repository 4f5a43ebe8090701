-- uses: fact_flights, silver_airports, dim_airline, fact_positions, silver_weather
SELECT count(*) AS total_flights,
       round(coalesce(avg(delay_minutes) FILTER (status <> 'cancelled'), 0)::DECIMAL(30, 9), 2)
           ::DOUBLE AS avg_delay_minutes,
       round(coalesce(avg(if(status = 'cancelled', 1, 0)), 0)::DECIMAL(30, 9), 4)::DOUBLE
           AS cancellation_rate,
       (SELECT count(*) FROM silver_airports) AS airports,
       (SELECT count(*) FROM dim_airline) AS airlines,
       (SELECT count(*) FROM fact_positions) AS positions,
       greatest(max(collected_at), (SELECT max(collected_at) FROM fact_positions),
                (SELECT max(observed_at) FROM silver_weather)) AS as_of
FROM fact_flights
