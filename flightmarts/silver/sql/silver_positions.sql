-- uses: checked_positions, aircraft_identity, aircraft_classification, position_emissions
SELECT icao24, callsign, registration, aircraft_type, latitude, longitude, altitude, velocity,
       heading, vertical_rate, aircraft_class, is_cargo, is_military, emitter_class, operator_name,
       fuel_burn_kg_per_hour, co2_kg_per_hour, co2_estimated, data_source, collected_at, seq
FROM checked_positions
JOIN aircraft_identity USING (seq)
JOIN aircraft_classification USING (seq)
JOIN position_emissions USING (seq)
WHERE valid
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY collected_at DESC, seq DESC) = 1
