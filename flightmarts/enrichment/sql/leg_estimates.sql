-- uses: checked_positions, silver_airports
WITH nearest AS (
    SELECT p.seq, airport_icao,
           2 * 6371 * asin(sqrt(
               sin(radians(latitude_deg - latitude) / 2) ** 2
               + cos(radians(latitude)) * cos(radians(latitude_deg))
                   * sin(radians(longitude_deg - longitude) / 2) ** 2)) AS distance_km
    FROM checked_positions p
    JOIN silver_airports ON abs(latitude_deg - latitude) <= 0.5
                        AND abs(longitude_deg - longitude) <= 0.5
    WHERE distance_km < CASE WHEN on_ground THEN 15
                             WHEN altitude < 12000 OR abs(vertical_rate) > 500 THEN 40 END
    QUALIFY row_number() OVER (PARTITION BY p.seq ORDER BY distance_km, airport_icao) = 1
)
SELECT seq,
       CASE WHEN airport_icao IS NULL THEN 'enroute' WHEN on_ground THEN 'ground'
            WHEN vertical_rate < -500 THEN 'arriving' ELSE 'departing' END AS phase,
       CASE WHEN phase IN ('ground', 'departing') THEN airport_icao END AS route_origin,
       CASE WHEN phase = 'arriving' THEN airport_icao END AS route_destination,
       coalesce(route_origin || ' → ?', '? → ' || route_destination) AS route,
       distance_km
FROM checked_positions LEFT JOIN nearest USING (seq)
