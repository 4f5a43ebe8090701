-- uses: live_positions_state, route_resolution, aircraft_identity, aircraft_classification
-- uses: position_emissions
SELECT icao24, callsign, latitude, longitude, collected_at, seq, route_origin, route_destination,
       route, route_source, operator_name, type_name,
       nullif(regexp_extract(type_name, '[^\s\pZ]+'), '') AS manufacturer,
       aircraft_class, co2_kg_per_hour
FROM live_positions_state
JOIN route_resolution USING (seq)
JOIN aircraft_identity USING (seq)
JOIN aircraft_classification USING (seq)
JOIN position_emissions USING (seq)
