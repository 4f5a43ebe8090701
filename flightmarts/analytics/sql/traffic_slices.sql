-- uses: fact_flights
SELECT sliced_by, code, count(*) AS flights,
       round(avg(delay_minutes)::DECIMAL(30, 9), 2)::DOUBLE AS avg_delay_minutes
FROM fact_flights
UNPIVOT INCLUDE NULLS (code FOR sliced_by IN (departure_icao, arrival_icao, airline_icao))
GROUP BY ALL
