-- uses: fact_flights, silver_weather
WITH loads AS (
    SELECT table_name, max(coalesce(
               CASE WHEN regexp_full_match(ingestion_date, '\d{4}-\d\d-\d\d') THEN try_cast(ingestion_date AS DATE) END,
               collected_at::DATE)) AS last_loaded,
           greatest((SELECT max(collected_at) FROM flight_reports),
                    (SELECT max(collected_at) FROM weather_reports)) AS now
    FROM (SELECT 'fact_flights' AS table_name, ingestion_date, collected_at FROM fact_flights
          UNION ALL SELECT 'weather', ingestion_date, collected_at FROM silver_weather)
    GROUP BY table_name
)
SELECT table_name, last_loaded, epoch(now - last_loaded::TIMESTAMP) / 3600 AS staleness_hours,
       CASE WHEN staleness_hours > 24 THEN 'STALE' WHEN staleness_hours > 12 THEN 'WARNING'
            ELSE 'FRESH' END AS freshness_status
FROM loads
