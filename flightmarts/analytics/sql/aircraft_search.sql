-- uses: silver_positions
SELECT term, icao24, callsign, registration, aircraft_type, collected_at,
       row_number() OVER (PARTITION BY term ORDER BY collected_at DESC, icao24) AS result_no
FROM (SELECT *, unnest(['QA', '7F', 'Q-']) AS term FROM silver_positions)
WHERE contains(upper(callsign), term) OR contains(upper(icao24), term)
   OR contains(upper(registration), term) OR contains(upper(aircraft_type), term)
