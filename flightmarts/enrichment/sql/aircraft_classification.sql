-- uses: identified_positions
WITH listed AS (
    SELECT *,
           (SELECT list(list_name) FROM code_lists WHERE code = left(callsign, 3)) AS by_prefix,
           (SELECT list(list_name) FROM code_lists WHERE code = aircraft_type) AS by_type
    FROM identified_positions
)
SELECT seq,
       CASE WHEN emitter_class IN ('ground_emergency', 'ground_service', 'obstacle') THEN 'ground'
            WHEN 'military' IN (operator_category, type_category)
                OR list_contains(by_prefix, 'military_callsign')
                OR regexp_matches(icao24, '^(AE|AF|43C)') THEN 'military'
            WHEN 'cargo' IN (operator_category, type_category)
                OR list_contains(by_prefix, 'cargo_callsign')
                OR list_contains(by_type, 'freighter_type')
                OR regexp_full_match(aircraft_type, '[A-Z]{1,2}[0-9]{2,3}F') THEN 'cargo'
            WHEN 'helicopter' IN (emitter_class, airframe)
                OR list_contains(by_type, 'helicopter_type') THEN 'helicopter'
            WHEN 'glider' IN (emitter_class, type_category) THEN 'glider'
            WHEN 'drone' IN (emitter_class, type_category) THEN 'drone'
            WHEN emitter_class = 'balloon' THEN 'balloon'
            WHEN emitter_class IN ('ultralight', 'parachutist') OR airframe = 'gyrocopter'
                OR aircraft_type IN ('GYRO', 'AUTOGYRO') THEN 'ultralight'
            WHEN type_category = 'business' OR list_contains(by_type, 'business_type')
                THEN 'business'
            WHEN airframe = 'landplane' AND engine_type = 'piston' AND coalesce(engines, 0) < 2
                THEN 'private'
            WHEN operator_category = 'passenger'
                OR emitter_class IN ('large', 'heavy', 'high_performance')
                OR list_contains(by_prefix, 'airline_callsign')
                OR airframe = 'landplane' AND engines >= 2 THEN 'passenger'
            WHEN emitter_class IN ('light', 'small') OR airframe = 'landplane' THEN 'private'
            ELSE 'other' END AS aircraft_class,
       aircraft_class = 'cargo' AS is_cargo,
       aircraft_class = 'military' AS is_military
FROM listed
