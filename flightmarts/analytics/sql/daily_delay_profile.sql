-- uses: seasonal_trends
SELECT flight_date, count(*) AS hours, sum(s.flight_count)::BIGINT AS flight_count,
       avg(avg_delay_minutes) AS avg_delay,
       weighted_avg(on_time_rate, s.flight_count) AS weighted_on_time_rate
FROM seasonal_trends s
GROUP BY flight_date
