-- uses: provider_position_reports as position_reports, position_sampling
-- uses: aircraft_classification, position_emissions, leg_estimates
SELECT s.icao24, window_start, s.collected_at, data_source, s.callsign, s.latitude, s.longitude,
       aircraft_class, co2_kg_per_hour, route
FROM position_sampling s
JOIN position_reports USING (seq)
JOIN aircraft_classification USING (seq)
JOIN position_emissions USING (seq)
JOIN leg_estimates USING (seq)
