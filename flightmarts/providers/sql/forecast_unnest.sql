-- uses: json_responses
WITH entries AS (
    SELECT *, -1 AS item_no, '$.current.{0}' AS path
    FROM json_responses
    WHERE feed = 'forecast' AND len(json_keys(doc, '$.current')) > 0
    UNION ALL
    SELECT r.*, item_no::INT, '$.hourly.{0}[' || item_no || ']'
    FROM json_responses r, range(json_array_length(doc, '$.hourly.time')::INT) AS t(item_no)
    WHERE feed = 'forecast'
), readings AS (
    SELECT *, doc ->> format(path, 'time') AS time_text,
           [try_cast(json_extract(doc, format(path, f))::VARCHAR AS DOUBLE)
            FOR f IN ['temperature_2m', 'precipitation', 'wind_speed_10m', 'weather_code']] AS n
    FROM entries
)
SELECT payload_id, item_no, subject AS station_icao,
       CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d')
            THEN try_cast(time_text AS TIMESTAMP) END AS valid_at,
       item_no >= 0 AS is_forecast, n[1] AS temperature_c, n[2] AS precipitation_mm,
       n[3] AS wind_speed_ms, n[4]::INT AS weather_code,
       coalesce(meaning, 'Unknown') AS weather_condition
FROM readings LEFT JOIN code_lists ON list_name = 'weather_code' AND code = n[4]::INT::VARCHAR
WHERE item_no = -1
   OR valid_at BETWEEN collected_at - INTERVAL 1 HOUR AND collected_at + INTERVAL 24 HOUR
