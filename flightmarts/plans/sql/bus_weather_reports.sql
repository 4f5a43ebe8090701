-- uses: bus_drain_to_bronze
SELECT seq, collected_at,
       unnest(json_transform(payload, '{
           "station_icao": "VARCHAR", "observed_at": "VARCHAR", "wind_dir_deg": "VARCHAR",
           "visibility_m": "VARCHAR", "weather_condition": "VARCHAR", "flight_category": "VARCHAR",
           "raw_metar": "VARCHAR", "data_source": "VARCHAR", "ingestion_date": "VARCHAR"}')),
       try_cast((payload -> 'temperature_c')::VARCHAR AS DOUBLE) AS temperature_c,
       try_cast((payload -> 'dewpoint_c')::VARCHAR AS DOUBLE) AS dewpoint_c,
       try_cast((payload -> 'humidity_pct')::VARCHAR AS DOUBLE) AS humidity_pct,
       try_cast((payload -> 'wind_speed_ms')::VARCHAR AS DOUBLE) AS wind_speed_ms,
       try_cast((payload -> 'gust_kt')::VARCHAR AS DOUBLE) AS gust_kt,
       try_cast((payload -> 'pressure_hpa')::VARCHAR AS DOUBLE) AS pressure_hpa
FROM bus_drain_to_bronze
WHERE dataset = 'weather'
