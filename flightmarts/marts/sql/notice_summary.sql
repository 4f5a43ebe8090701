-- uses: silver_notices
SELECT icao_location, notam_type, count(*) AS notam_count, max(collected_at) AS latest_notam,
       min(valid_from) AS earliest_valid_from, max(valid_to) AS latest_valid_to
FROM silver_notices
GROUP BY ALL
