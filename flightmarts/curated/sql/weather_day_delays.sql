-- uses: curated_flights, curated_weather
SELECT weather_condition, count(*) AS flights,
       round(avg(delay_minutes)::DECIMAL(30, 9), 2)::DOUBLE AS avg_delay_minutes
FROM curated_flights f
JOIN curated_weather w ON station = departure_icao AND w.partition_date = f.partition_date
WHERE curated_table = 'fact_schedules' AND delay_minutes IS NOT NULL
GROUP BY ALL
