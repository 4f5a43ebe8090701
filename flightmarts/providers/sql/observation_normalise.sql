-- uses: listed_items, utc_times
SELECT payload_id, item_no, feed AS data_source, item ->> 'icaoId' AS station_icao,
       CASE WHEN (item ->> 'reportTime') <> '' THEN instant
            ELSE make_timestamp(try_cast(item ->> 'obsTime' AS BIGINT) * 1000000) END AS observed_at,
       try_cast((numbers -> 'temp')::VARCHAR AS DOUBLE) AS temperature_c,
       NULL::DOUBLE AS humidity_pct,
       try_cast((numbers -> 'altim')::VARCHAR AS DOUBLE) AS pressure_hpa,
       round_even(try_cast((numbers -> 'wspd')::VARCHAR AS DOUBLE) * 0.514444, 2) AS wind_speed_ms,
       CASE WHEN regexp_full_match(replace(item ->> 'visib', '+', ''), '-?\d+(\.\d+)?')
            THEN round_even(replace(item ->> 'visib', '+', '')::DOUBLE * 1609.344, 0)
       END AS visibility_m,
       coalesce(nullif(item ->> 'fltCat', ''), item ->> 'cover') AS weather_condition
FROM listed_items LEFT JOIN utc_times ON text = (item ->> 'reportTime')
WHERE feed = 'metar' AND station_icao <> '' AND (item ->> 'lat') IS NOT NULL
UNION ALL
SELECT payload_id, item_no, feed, subject,
       make_timestamp(try_cast(item ->> 'dt' AS BIGINT) * 1000000),
       try_cast((numbers -> '$.main.temp')::VARCHAR AS DOUBLE),
       try_cast((numbers -> '$.main.humidity')::VARCHAR AS DOUBLE),
       try_cast((numbers -> '$.main.pressure')::VARCHAR AS DOUBLE),
       try_cast((numbers -> '$.wind.speed')::VARCHAR AS DOUBLE),
       try_cast((numbers -> 'visibility')::VARCHAR AS DOUBLE),
       item ->> '$.weather[0].main'
FROM listed_items
WHERE feed = 'city_weather' AND (item ->> 'dt') IS NOT NULL
