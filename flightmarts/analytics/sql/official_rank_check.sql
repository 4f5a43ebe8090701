-- uses: official_traffic, airport_metrics
WITH observed AS (
    SELECT airport_icao, total_flights AS observed_flights,
           (row_number() OVER (ORDER BY total_flights DESC, airport_icao))::INT AS observed_rank
    FROM airport_metrics
)
SELECT airport_icao, airport_name, passengers_12m, official_rank, observed_flights, observed_rank,
       official_rank - observed_rank AS rank_delta, official_rank = observed_rank AS ranks_match,
       passengers_12m / observed_flights AS passengers_per_flight
FROM official_traffic LEFT JOIN observed USING (airport_icao)
