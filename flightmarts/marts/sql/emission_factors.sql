SELECT type_code AS aircraft_type, fuel_burn_liters_per_hour,
       round(litres * 0.8, 1)::DOUBLE AS fuel_burn_kg_per_hour,
       round(litres * 0.8 * 2.52, 1)::DOUBLE AS co2_kg_per_hour,
       round(litres * 0.8 * 2.52 * 0.001, 3)::DOUBLE AS co2_tonnes_per_hour
FROM (SELECT *, try_cast(fuel_burn_liters_per_hour AS DECIMAL(24, 9)) AS litres FROM aircraft_types)
WHERE isfinite(fuel_burn_liters_per_hour)
