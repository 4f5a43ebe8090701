-- uses: dim_route, emission_factors
SELECT type_code AS type_icao, manufacturer, family, engine, capacity, range_km,
       count(origin) AS routes_served,
       count(DISTINCT [origin, destination]) FILTER (origin IS NOT NULL) AS airport_pairs,
       avg(distance_km) AS avg_route_distance_km, e.co2_kg_per_hour, e.fuel_burn_liters_per_hour
FROM aircraft_types
LEFT JOIN dim_route ON equipment = type_code
LEFT JOIN emission_factors e ON aircraft_type = type_code
WHERE manufacturer IS NOT NULL AND capacity > 0
GROUP BY ALL
