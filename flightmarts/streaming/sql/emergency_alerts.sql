SELECT DISTINCT seq, icao24, coalesce(nullif(callsign, ''), icao24) AS display_name, squawk,
       CASE WHEN squawk = '7500' THEN 'unlawful interference'
            WHEN squawk = '7600' THEN 'radio failure'
            WHEN squawk = '7700' THEN 'general emergency'
            WHEN emergency NOT IN ('', 'none') THEN replace(emergency, '_', ' ') END AS alert,
       latitude, longitude, collected_at
FROM position_reports
WHERE alert IS NOT NULL
