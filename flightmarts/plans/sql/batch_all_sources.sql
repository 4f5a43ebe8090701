-- uses: provider_flight_reports as flight_reports, silver_flights, observation_normalise
-- uses: provider_passengers as official_passengers, official_traffic
-- uses: forecast_unnest, airport_file_import, route_file_import
WITH stamps AS (
    SELECT payload_id, collected_at FROM provider_payloads
), silver_weather AS (
    SELECT * FROM observation_normalise JOIN stamps USING (payload_id)
    WHERE station_icao IS NOT NULL AND observed_at IS NOT NULL AND temperature_c BETWEEN -80 AND 60
    QUALIFY row_number() OVER (PARTITION BY station_icao, observed_at
                               ORDER BY collected_at DESC, payload_id DESC, item_no DESC) = 1
), weather_impact_asof AS (
    SELECT weather_condition, count(*) AS flight_count,
           round(avg(delay_minutes)::DECIMAL(30, 9), 2)::DOUBLE AS avg_delay_minutes,
           avg(temperature_c) AS avg_temperature_c, avg(wind_speed_ms) AS avg_wind_speed_ms
    FROM silver_flights
    ASOF LEFT JOIN silver_weather ON arrival_icao = station_icao
                                 AND coalesce(actual_arrival, scheduled_arrival) >= observed_at
    WHERE status <> 'cancelled'
    GROUP BY ALL
), forecasts AS (
    SELECT * FROM forecast_unnest JOIN stamps USING (payload_id)
    WHERE station_icao IS NOT NULL AND valid_at IS NOT NULL AND temperature_c BETWEEN -80 AND 60
    QUALIFY row_number() OVER (PARTITION BY station_icao, valid_at
                               ORDER BY collected_at DESC, payload_id DESC, item_no DESC) = 1
), airports AS (
    SELECT airport_icao, latitude_deg AS lat, longitude_deg AS lon FROM silver_airports
    UNION ALL
    SELECT airport_icao, latitude, longitude
    FROM airport_file_import JOIN stamps USING (payload_id)
    ANTI JOIN silver_airports USING (airport_icao)
    QUALIFY row_number() OVER (PARTITION BY airport_icao
                               ORDER BY collected_at DESC, payload_id DESC, line_no DESC) = 1
), located AS (
    SELECT * FROM airports WHERE abs(lat) <= 90 AND abs(lon) <= 180
), routes AS (
    SELECT * FROM route_file_import JOIN stamps USING (payload_id)
    WHERE origin <> destination
    QUALIFY row_number() OVER (PARTITION BY airline, origin, destination
                               ORDER BY collected_at DESC, payload_id DESC, line_no DESC) = 1
)
SELECT 'silver_weather' AS table_name, station_icao AS subject, observed_at AS event_at,
       NULL::VARCHAR AS destination, NULL::VARCHAR AS airline, temperature_c AS measure,
       NULL::BIGINT AS flight_count
FROM silver_weather
UNION ALL
SELECT 'silver_forecasts', station_icao, valid_at, NULL, NULL, temperature_c, NULL FROM forecasts
UNION ALL
SELECT 'silver_airports', airport_icao, NULL, NULL, NULL, lat, NULL FROM airports
UNION ALL
SELECT 'dim_route', origin, NULL, destination, airline,
       round(2 * 6371 * asin(sqrt(
           sin(radians(z.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(z.lat)) * sin(radians(z.lon - a.lon) / 2) ** 2)), 1),
       NULL
FROM routes
LEFT JOIN located a ON a.airport_icao = origin
LEFT JOIN located z ON z.airport_icao = destination
UNION ALL
SELECT 'official_traffic', airport_icao, NULL, NULL, NULL, passengers_12m, NULL
FROM official_traffic
UNION ALL
SELECT 'weather_impact_asof', weather_condition, NULL, NULL, NULL, avg_delay_minutes, flight_count
FROM weather_impact_asof
