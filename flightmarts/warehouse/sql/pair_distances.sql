-- uses: silver_airports
WITH pairs AS (
    SELECT origin, destination FROM route_records
    UNION SELECT departure_icao, arrival_icao FROM flight_reports
), places AS (
    SELECT airport_icao, radians(latitude_deg) AS lat, radians(longitude_deg) AS lon
    FROM silver_airports
    WHERE abs(latitude_deg) <= 90 AND abs(longitude_deg) <= 180
)
SELECT origin, destination,
       2 * 6371 * asin(least(1, sqrt(
           sin((b.lat - a.lat) / 2) ** 2
           + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS km
FROM pairs JOIN places a ON a.airport_icao = origin JOIN places b ON b.airport_icao = destination
