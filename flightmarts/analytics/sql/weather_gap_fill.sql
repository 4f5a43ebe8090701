-- uses: fact_flights, silver_weather, silver_airports
WITH places AS (
    SELECT airport_icao, latitude_deg AS lat, longitude_deg AS lon
    FROM silver_airports
    WHERE abs(latitude_deg) <= 90 AND abs(longitude_deg) <= 180
), busy_hours AS (
    SELECT DISTINCT airport_icao, date_trunc('hour', scheduled_departure) AS hour_start
    FROM fact_flights JOIN places ON airport_icao = departure_icao
    WHERE scheduled_departure IS NOT NULL
), nearby AS (
    SELECT a.airport_icao, b.airport_icao AS station_icao,
           2 * 6371 * asin(least(1, sqrt(
               sin(radians(b.lat - a.lat) / 2) ** 2 + cos(radians(a.lat)) * cos(radians(b.lat))
                   * sin(radians(b.lon - a.lon) / 2) ** 2))) AS km
    FROM places a JOIN places b ON b.lat BETWEEN a.lat - 2 AND a.lat + 2
    WHERE km <= 150
), winners AS (
    SELECT *
    FROM busy_hours JOIN nearby USING (airport_icao) JOIN silver_weather USING (station_icao)
    WHERE observed_at BETWEEN hour_start - INTERVAL 3 HOUR AND hour_start
    QUALIFY row_number() OVER (
        PARTITION BY airport_icao, hour_start
        ORDER BY station_icao <> airport_icao, km, station_icao, observed_at DESC) = 1
)
SELECT airport_icao, hour_start,
       CASE WHEN station_icao = airport_icao THEN 'own'
            WHEN station_icao <> airport_icao THEN 'neighbour' ELSE 'missing' END AS fill_kind,
       station_icao, observed_at, temperature_c, weather_condition
FROM busy_hours LEFT JOIN winners USING (airport_icao, hour_start)
