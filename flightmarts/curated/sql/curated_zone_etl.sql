-- uses: curated_flights, curated_weather, curated_official
SELECT curated_table, partition_date, count(*) AS row_count
FROM (
    SELECT curated_table, partition_date FROM curated_flights
    UNION ALL SELECT 'weather', partition_date FROM curated_weather
    UNION ALL SELECT 'fact_airport_official', partition_date FROM curated_official
    UNION ALL SELECT 'fact_positions', collected_at::DATE
              FROM (SELECT DISTINCT trim(icao24, ' '), collected_at FROM position_reports)
)
GROUP BY ALL
