-- uses: emission_factors
SELECT count(DISTINCT aircraft_type) AS aircraft_types,
       sum(co2_kg_per_hour) AS total_co2_kg_per_hour, avg(co2_kg_per_hour) AS avg_co2_kg_per_hour,
       sum(fuel_burn_liters_per_hour) AS total_fuel_liters_per_hour
FROM emission_factors
