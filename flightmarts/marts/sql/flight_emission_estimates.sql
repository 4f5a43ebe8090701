-- uses: fact_flights, pair_distances
SELECT flight_id, airline_icao, departure_icao, arrival_icao, km AS estimated_distance_km,
       km * 25 * 0.8 * 2.52 AS estimated_co2_kg,
       if(estimated_co2_kg >= 1000, printf('%.2f tonnes', estimated_co2_kg / 1000),
          printf('%.2f kg', estimated_co2_kg)) AS co2_label
FROM fact_flights
LEFT JOIN pair_distances ON origin = departure_icao AND destination = arrival_icao
