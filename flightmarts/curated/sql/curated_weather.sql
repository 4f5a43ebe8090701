-- uses: utc_times
SELECT trim(w.station_icao, ' ') AS station, trim(weather_condition, ' ') AS weather_condition,
       collected_at::DATE AS partition_date
FROM weather_reports w LEFT JOIN utc_times ON text = trim(observed_at, ' ')
QUALIFY row_number() OVER (PARTITION BY station, instant ORDER BY collected_at DESC, seq DESC) = 1
