-- uses: checked_flights, checked_weather, checked_positions
SELECT 'flights' AS dataset, seq,
       'missing or invalid flight/departure/arrival keys' AS quarantine_reason, collected_at
FROM checked_flights WHERE NOT valid
UNION
SELECT 'weather', seq, 'invalid station/timestamp or temperature outside [-80, 60]', collected_at
FROM checked_weather WHERE NOT valid
UNION
SELECT 'positions', seq, 'invalid icao24 or out-of-range coordinates', collected_at
FROM checked_positions WHERE NOT valid
UNION
SELECT 'routes', seq, 'missing origin/destination or same origin/dest', collected_at
FROM route_records WHERE origin IS NULL OR destination IS NULL OR origin = destination
UNION
SELECT 'notams', seq, 'missing notam_id or icao_location', collected_at
FROM notice_reports WHERE notam_id IS NULL OR icao_location IS NULL
