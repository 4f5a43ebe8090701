-- uses: fact_positions
SELECT aircraft_class, count(*) AS aircraft, round(avg(altitude)) AS avg_altitude_ft,
       round(avg(velocity)) AS avg_ground_speed_kt,
       sum(co2_kg_per_hour) AS total_co2_kg_per_hour, avg(co2_kg_per_hour) AS avg_co2_kg_per_hour,
       count(*) FILTER (is_cargo) AS cargo_aircraft,
       count(*) FILTER (is_military) AS military_aircraft
FROM fact_positions
GROUP BY ALL
