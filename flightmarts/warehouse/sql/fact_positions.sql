-- uses: silver_positions
SELECT icao24, callsign, aircraft_type, aircraft_class, is_cargo, is_military, latitude, longitude,
       altitude, velocity, co2_kg_per_hour, co2_estimated, collected_at
FROM silver_positions
QUALIFY collected_at >= max(collected_at) OVER () - INTERVAL 1 HOUR
ORDER BY collected_at DESC, icao24
LIMIT 5000
