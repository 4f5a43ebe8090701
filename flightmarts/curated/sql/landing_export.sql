WITH stamps AS (
    SELECT 'positions' AS domain, collected_at FROM position_reports
    UNION ALL SELECT CASE data_source WHEN 'movement' THEN 'movements'
                                      WHEN 'schedule' THEN 'schedules' END, collected_at
              FROM flight_reports
    UNION ALL SELECT 'weather', collected_at FROM weather_reports
    UNION ALL SELECT 'official', collected_at FROM official_passengers
), recent AS (
    SELECT * FROM stamps QUALIFY collected_at >= max(collected_at) OVER () - INTERVAL 6 HOUR
)
SELECT domain, (SELECT max(collected_at)::DATE FROM stamps) AS dt, count(collected_at) AS records,
       min(collected_at) AS first_collected_at, max(collected_at) AS last_collected_at
FROM unnest(['positions', 'movements', 'schedules', 'weather', 'official']) AS t(domain)
LEFT JOIN recent USING (domain)
GROUP BY domain
