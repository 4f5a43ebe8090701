SELECT icao24, time_bucket(INTERVAL 300 SECOND, collected_at) AS window_start, seq, callsign,
       latitude, longitude, altitude, velocity, collected_at
FROM position_reports
WHERE icao24 IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY icao24, window_start ORDER BY collected_at DESC, seq DESC) = 1
