-- uses: dim_date, dim_airline, dim_route, fact_flights, fact_positions, silver_airports
-- uses: fuel_price_series, silver_weather, emission_factors, silver_notices
SELECT 'dim_date' AS table_name, 'dim' AS layer, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_airline', 'dim', count(*) FROM dim_airline
UNION ALL SELECT 'dim_route', 'dim', count(*) FROM dim_route
UNION ALL SELECT 'dim_airport', 'dim', count(*) FROM silver_airports
UNION ALL SELECT 'dim_fuel', 'dim', count(*) FROM fuel_price_series
UNION ALL SELECT 'dim_aircraft', 'dim', count(manufacturer) FROM aircraft_types WHERE capacity > 0
UNION ALL SELECT 'fact_flights', 'fact', count(*) FROM fact_flights
UNION ALL SELECT 'fact_positions', 'fact', count(*) FROM fact_positions
UNION ALL SELECT 'fact_emissions', 'fact', count(*) FROM emission_factors
UNION ALL SELECT 'fact_notams', 'fact', count(*) FROM silver_notices
UNION ALL SELECT 'weather', 'raw', count(*) FROM silver_weather
