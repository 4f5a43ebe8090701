-- uses: curated_flights
SELECT curated_table, partition_date, count(*) AS flights,
       count(delay_minutes) AS flights_with_known_delay,
       round(avg(delay_minutes)::DECIMAL(30, 9), 2)::DOUBLE AS avg_delay_minutes,
       round(avg((delay_minutes <= 15)::INT)::DECIMAL(30, 9), 4)::DOUBLE AS on_time_rate
FROM curated_flights
GROUP BY ALL
