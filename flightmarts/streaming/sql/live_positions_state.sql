-- uses: checked_positions
WITH latest AS (
    SELECT icao24, callsign, aircraft_type, latitude, longitude, altitude, velocity, heading,
           vertical_rate, collected_at, seq,
           epoch((SELECT max(collected_at) FROM position_reports) - collected_at) AS age_seconds
    FROM checked_positions
    WHERE valid
    QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY collected_at DESC, seq DESC) = 1
)
SELECT * FROM latest WHERE age_seconds <= 120
