-- uses: seasonal_trends
SELECT hour_of_day, count(*) AS days, sum(s.flight_count)::BIGINT AS flight_count,
       avg(avg_delay_minutes) AS avg_delay,
       weighted_avg(on_time_rate, s.flight_count) AS weighted_on_time_rate,
       row_number() OVER (ORDER BY sum(s.flight_count) DESC, hour_of_day) = 1 AS is_peak
FROM seasonal_trends s
GROUP BY hour_of_day
