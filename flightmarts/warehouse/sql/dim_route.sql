-- uses: pair_distances
SELECT airline, origin, destination, stops, equipment, round(km, 1) AS distance_km
FROM route_records LEFT JOIN pair_distances USING (origin, destination)
WHERE origin <> destination
QUALIFY row_number() OVER (
    PARTITION BY airline, origin, destination ORDER BY collected_at DESC, seq DESC) = 1
