-- uses: official_rank_check
SELECT count(*) AS official_airports, count(observed_rank) AS observed_airports,
       count(*) FILTER (ranks_match) AS exact_rank_matches,
       avg(abs(rank_delta)) AS avg_rank_distance, sum(c.passengers_12m)::BIGINT AS passengers_12m,
       sum(c.observed_flights)::BIGINT AS observed_flights,
       weighted_avg(c.passengers_per_flight, c.observed_flights) AS passengers_per_flight
FROM official_rank_check c
