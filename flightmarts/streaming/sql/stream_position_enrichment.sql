-- uses: aircraft_identity, aircraft_classification, position_emissions, leg_estimates
SELECT seq, icao24, collected_at, operator_name, aircraft_class, co2_kg_per_hour, co2_estimated,
       route, if(route IS NULL, 'none', 'estimated') AS route_source
FROM checked_positions
JOIN aircraft_identity USING (seq)
JOIN aircraft_classification USING (seq)
JOIN position_emissions USING (seq)
JOIN leg_estimates USING (seq)
WHERE valid
