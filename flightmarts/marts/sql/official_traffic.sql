-- uses: silver_airports
WITH monthly AS (
    SELECT airport_icao, try_cast(report_month || '-01' AS DATE) AS month_start, passengers,
           max(month_start) OVER () AS latest
    FROM official_passengers
    WHERE airport_icao IS NOT NULL AND regexp_full_match(report_month, '\d{4}-(0[1-9]|1[0-2])')
    QUALIFY row_number() OVER (
        PARTITION BY airport_icao, report_month ORDER BY collected_at DESC, seq DESC) = 1
), totals AS (
    SELECT airport_icao, airport_name, iso_country AS country, max(month_start) AS latest_month,
           sum(passengers) FILTER (month_start >= latest - INTERVAL 12 MONTH)::BIGINT
               AS passengers_12m,
           sum(passengers) FILTER (year(month_start) = year(latest))::BIGINT AS passengers_ytd,
           count(*) AS months_reported
    FROM monthly LEFT JOIN silver_airports USING (airport_icao)
    GROUP BY ALL
)
SELECT *, (row_number() OVER (ORDER BY passengers_12m DESC, airport_icao))::INT AS official_rank
FROM totals
WHERE passengers_12m IS NOT NULL
