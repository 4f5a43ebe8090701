-- uses: live_positions_state
WITH moving AS (
    SELECT *, if(velocity <> 0 AND heading IS NOT NULL, least(age_seconds, 30), 0) AS seconds_ahead,
           velocity * 1.852 / 3600 * seconds_ahead AS km
    FROM live_positions_state
)
SELECT icao24, seconds_ahead,
       m.latitude + coalesce(km * cos(radians(heading)) / 111.32, 0) AS latitude,
       m.longitude + coalesce(
           km * sin(radians(heading)) / (111.32 * greatest(cos(radians(m.latitude)), 0.1)), 0)
           AS longitude,
       if(seconds_ahead = 0 OR altitude IS NULL OR vertical_rate IS NULL, altitude,
          greatest(0, altitude + vertical_rate * seconds_ahead / 60)) AS altitude
FROM moving m
