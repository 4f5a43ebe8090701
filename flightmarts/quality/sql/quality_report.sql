-- uses: silver_airports, silver_flights, silver_weather, silver_side_sources
WITH entries AS (
    SELECT unnest(['airports', 'flights', 'weather', 'holidays', 'fuel']) AS dataset
    UNION ALL BY NAME SELECT DISTINCT 'airports' AS dataset, seq, true AS valid FROM airport_records
    UNION ALL BY NAME SELECT 'flights' AS dataset, valid FROM checked_flights
    UNION ALL BY NAME SELECT 'weather' AS dataset, valid FROM checked_weather
    UNION ALL BY NAME SELECT dataset, valid FROM checked_side_messages
    UNION ALL BY NAME SELECT 'airports' AS dataset, collected_at FROM silver_airports
    UNION ALL BY NAME SELECT 'flights' AS dataset, collected_at FROM silver_flights
    UNION ALL BY NAME SELECT 'weather' AS dataset, collected_at FROM silver_weather
    UNION ALL BY NAME SELECT dataset, collected_at FROM silver_side_sources
)
SELECT coalesce(e.dataset, 'all') AS dataset, count(valid) AS bronze_rows,
       count(collected_at) AS silver_rows, count(*) FILTER (NOT valid) AS quarantined_rows,
       round((silver_rows / nullif(silver_rows + quarantined_rows, 0))::DECIMAL(30, 9), 4)::DOUBLE
           AS pass_rate,
       max(collected_at) AS freshness
FROM entries e
WHERE e.dataset IN ('airports', 'flights', 'weather', 'holidays', 'fuel')
GROUP BY ROLLUP (e.dataset)
