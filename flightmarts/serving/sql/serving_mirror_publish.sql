-- uses: warehouse_build, gold_build, insight_stories, site_summary
WITH mirrored AS (
    SELECT view_name AS table_name, row_count FROM gold_build
    UNION ALL SELECT 'site_summary', 4
), held AS (
    SELECT unnest(['primary', 'mirror']) AS target, * FROM mirrored
    UNION ALL SELECT 'primary', table_name, row_count FROM warehouse_build
    WHERE table_name NOT IN ('fact_positions', 'fact_notams')
    UNION ALL SELECT 'primary', 'site_stories', count(*) FROM insight_stories
    WHERE story <> 'live-weather'
    UNION ALL SELECT 'primary', 'site_ops', 1
)
SELECT *, (SELECT as_of FROM site_summary) AS as_of FROM held
