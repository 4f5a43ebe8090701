-- uses: utc_times
SELECT DISTINCT station_icao, instant AS observed_at,
       CASE WHEN isfinite(temperature_c) THEN temperature_c END AS temperature_c,
       CASE WHEN isfinite(humidity_pct) THEN humidity_pct END AS humidity_pct,
       CASE WHEN isfinite(wind_speed_ms) THEN wind_speed_ms END AS wind_speed_ms,
       CASE WHEN regexp_full_match(visibility_m, '-?\d+(\.\d+)?') THEN visibility_m::DOUBLE END AS visibility_m,
       CASE WHEN isfinite(pressure_hpa) THEN pressure_hpa END AS pressure_hpa,
       weather_condition, flight_category, data_source, collected_at, ingestion_date, seq,
       station_icao IS NOT NULL AND instant IS NOT NULL
           AND coalesce(temperature_c BETWEEN -80 AND 60, false) AS valid
FROM weather_reports r LEFT JOIN utc_times ON text = r.observed_at
