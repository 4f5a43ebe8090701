-- uses: silver_forecasts, silver_airports
SELECT station_icao, coalesce(nullif(airport_name, ''), station_icao) AS airport_name,
       valid_at AS current_at, temperature_c, wind_speed_ms, weather_code,
       coalesce((
           SELECT list(struct_pack(h.valid_at, h.temperature_c, h.precipitation_mm)
                       ORDER BY h.valid_at)
           FROM silver_forecasts h WHERE h.station_icao = f.station_icao AND h.is_forecast
       ), []) AS hourly
FROM silver_forecasts f JOIN silver_airports ON airport_icao = station_icao
WHERE latitude_deg IS NOT NULL AND longitude_deg IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_icao ORDER BY is_forecast IS NOT FALSE, valid_at DESC) = 1
