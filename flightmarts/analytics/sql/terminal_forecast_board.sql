-- uses: silver_side_sources, utc_times
SELECT payload ->> 'station_icao' AS station_icao, instant AS issued_at,
       make_timestamp(try_cast((payload -> 'valid_from')::VARCHAR AS BIGINT) * 1000000)
           AS valid_from,
       make_timestamp(try_cast((payload -> 'valid_to')::VARCHAR AS BIGINT) * 1000000) AS valid_to,
       payload ->> 'raw_taf' AS raw_taf
FROM silver_side_sources LEFT JOIN utc_times ON text = (payload ->> 'issue_time')
WHERE dataset = 'weather_taf'
QUALIFY row_number() OVER (
    PARTITION BY station_icao ORDER BY instant DESC NULLS LAST, collected_at DESC, seq DESC) = 1
