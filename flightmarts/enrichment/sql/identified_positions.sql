-- uses: type_reference, operator_reference
WITH reports AS (
    SELECT DISTINCT seq, upper(regexp_replace(
        COLUMNS(['icao24', 'callsign', 'aircraft_type', 'category']), '^\s+|\s+$', '', 'g'))
    FROM position_reports
)
SELECT * REPLACE (coalesce(airframe, 'unknown') AS airframe),
       CASE WHEN category = 'A1' THEN 'light' WHEN category = 'A2' THEN 'small'
            WHEN category IN ('A3', 'A4') THEN 'large' WHEN category = 'A5' THEN 'heavy'
            WHEN category = 'A6' THEN 'high_performance' WHEN category = 'A7' THEN 'helicopter'
            WHEN category = 'B1' THEN 'glider' WHEN category = 'B2' THEN 'balloon'
            WHEN category = 'B3' THEN 'parachutist' WHEN category = 'B4' THEN 'ultralight'
            WHEN category = 'B6' THEN 'drone' WHEN category = 'B7' THEN 'space'
            WHEN category = 'C1' THEN 'ground_emergency' WHEN category = 'C2' THEN 'ground_service'
            WHEN category IN ('C3', 'C4', 'C5') THEN 'obstacle' ELSE 'unknown' END AS emitter_class
FROM reports
LEFT JOIN operator_reference ON operator_code = CASE
    WHEN regexp_matches(callsign, '^[A-Z]{3}') AND regexp_matches(callsign, '[0-9]')
    THEN left(callsign, 3) END
LEFT JOIN type_reference ON type_code = aircraft_type
