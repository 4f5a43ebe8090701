-- uses: listed_items
SELECT payload_id, item_no, upper(item ->> 'hex') AS icao24,
       coalesce(regexp_replace(item ->> 'flight', '^\s+|\s+$', '', 'g'), '') AS callsign,
       item ->> 'r' AS registration, item ->> 't' AS aircraft_type,
       item ->> 'category' AS category,
       try_cast((numbers -> 'lat')::VARCHAR AS DOUBLE) AS latitude,
       try_cast((numbers -> 'lon')::VARCHAR AS DOUBLE) AS longitude,
       coalesce(nullif(try_cast((numbers -> 'alt_baro')::VARCHAR AS DOUBLE), 0),
                try_cast((numbers -> 'alt_geom')::VARCHAR AS DOUBLE)) AS altitude,
       try_cast((numbers -> 'gs')::VARCHAR AS DOUBLE) AS velocity,
       coalesce(nullif(try_cast((numbers -> 'track')::VARCHAR AS DOUBLE), 0),
                try_cast((numbers -> 'true_heading')::VARCHAR AS DOUBLE)) AS heading,
       try_cast((numbers -> 'baro_rate')::VARCHAR AS DOUBLE) AS vertical_rate,
       coalesce((item -> 'ground')::VARCHAR = 'true', false) AS on_ground,
       collected_at
FROM listed_items
WHERE feed = 'adsb' AND icao24 <> '' AND latitude IS NOT NULL AND longitude IS NOT NULL
