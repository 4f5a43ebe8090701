-- uses: silver_flights
WITH members AS (
    SELECT 'airport' AS mart, departure_icao AS group_key, delay_minutes
    FROM silver_flights WHERE status <> 'cancelled'
    UNION ALL
    SELECT 'airline', airline_icao, delay_minutes FROM silver_flights WHERE status <> 'cancelled'
    UNION ALL
    SELECT 'status', status, delay_minutes FROM silver_flights
    UNION ALL
    SELECT 'hour', strftime(scheduled_departure, '%Y-%m-%d %H'), delay_minutes FROM silver_flights
), figures AS (
    SELECT mart, group_key, count(*) AS total_flights,
           round(avg(delay_minutes)::DECIMAL(30, 9), 2)::DOUBLE AS avg_delay_minutes,
           min(delay_minutes) AS min_delay_minutes, max(delay_minutes) AS max_delay_minutes,
           round(avg((delay_minutes <= 15)::INT)::DECIMAL(30, 9), 4)::DOUBLE AS on_time_rate
    FROM members
    GROUP BY ALL
)
SELECT *, CASE WHEN mart = 'airline' AND avg_delay_minutes IS NOT NULL THEN row_number() OVER (
              PARTITION BY mart ORDER BY avg_delay_minutes NULLS LAST, group_key NULLS LAST)
          END::INT AS rank
FROM figures
