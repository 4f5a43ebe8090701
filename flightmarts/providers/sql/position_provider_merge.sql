-- uses: merged_polls
SELECT collected_at, icao24, data_source, callsign, latitude, longitude, altitude, velocity,
       on_ground, sightings
FROM merged_polls
