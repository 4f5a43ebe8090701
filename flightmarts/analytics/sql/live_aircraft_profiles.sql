-- uses: live_positions_state, silver_positions, aircraft_identity, leg_estimates
SELECT icao24, callsign, registration, aircraft_type, type_name, wake_category, p.operator_name,
       operator_country, aircraft_class, p.emitter_class, route, co2_kg_per_hour,
       nullif(regexp_extract(type_name, '[^\s\pZ]+'), '') AS manufacturer
FROM silver_positions p
SEMI JOIN live_positions_state USING (icao24)
JOIN aircraft_identity USING (seq)
JOIN leg_estimates USING (seq)
