-- uses: airport_metrics
SELECT country, count(*) AS airports, sum(m.total_flights)::BIGINT AS total_flights,
       sum(cancelled_flights)::BIGINT AS cancelled_flights,
       weighted_avg(avg_delay_minutes, m.total_flights) AS weighted_delay_minutes,
       weighted_avg(on_time_rate, m.total_flights) AS weighted_on_time_rate
FROM airport_metrics m
GROUP BY country
