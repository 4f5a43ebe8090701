-- uses: listed_items
WITH vectors AS (
    SELECT *, [try_cast(value::VARCHAR AS DOUBLE) FOR value IN json_extract(item, '$[*]')] AS n
    FROM listed_items
    WHERE feed = 'states'
)
SELECT payload_id, item_no, coalesce(upper(item ->> '$[0]'), '') AS icao24,
       coalesce(regexp_replace(item ->> '$[1]', '^\s+|\s+$', '', 'g'), '') AS callsign,
       n[7] AS latitude, n[6] AS longitude,
       round_even(coalesce(n[8], n[14]) / 0.3048, 0) AS altitude,
       round_even(n[10] * 1.94384, 0) AS velocity,
       n[11] AS heading,
       round_even(n[12] * 196.85, 0) AS vertical_rate,
       item ->> '$[14]' AS squawk,
       coalesce((item -> '$[8]')::VARCHAR = 'true', false) AS on_ground,
       latitude BETWEEN 35 AND 62 AND longitude BETWEEN -12 AND 32 AS in_coverage,
       collected_at
FROM vectors
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
