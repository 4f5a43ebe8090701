-- uses: fact_flights, dim_airline, silver_airports, silver_weather, airport_metrics
WITH counts (test_name, failures) AS (
    SELECT 'flight_id_unique', count(*)
    FROM (SELECT flight_id FROM fact_flights GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'one_airport', count(*) FROM fact_flights
    WHERE departure_icao IS NULL AND arrival_icao IS NULL
    UNION ALL SELECT 'status_accepted', count(*) FROM fact_flights
    WHERE status NOT IN ('landed', 'scheduled', 'cancelled', 'diverted', 'active', 'en-route')
    UNION ALL SELECT 'delay_range', count(*) FROM fact_flights
    WHERE delay_minutes < 0 OR delay_minutes > 1440
    UNION ALL SELECT 'airline_known', count(airline_icao)
    FROM fact_flights ANTI JOIN dim_airline USING (airline_icao)
    UNION ALL SELECT 'departure_known', count(*)
    FROM fact_flights ANTI JOIN silver_airports ON airport_icao = departure_icao
    WHERE departure_icao[1] IN ('E', 'L', 'B')
    UNION ALL SELECT 'arrival_known', count(*)
    FROM fact_flights ANTI JOIN silver_airports ON airport_icao = arrival_icao
    WHERE arrival_icao[1] IN ('E', 'L', 'B')
    UNION ALL SELECT 'temperature_range', count(*) FROM silver_weather
    WHERE temperature_c < -80 OR temperature_c > 60
    UNION ALL SELECT 'wind_range', count(*) FROM silver_weather
    WHERE wind_speed_ms < 0 OR wind_speed_ms > 100
    UNION ALL SELECT 'visibility_positive', count(*) FROM silver_weather WHERE visibility_m <= 0
    UNION ALL SELECT 'coordinates_valid', count(*) FROM silver_airports
    WHERE abs(latitude_deg) > 90 OR abs(longitude_deg) > 180
    UNION ALL SELECT 'latitude_not_null', count(*) FROM silver_airports WHERE latitude_deg IS NULL
    UNION ALL SELECT 'rate_range', count(*) FROM airport_metrics
    WHERE on_time_rate < 0 OR on_time_rate > 1
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' WHEN ends_with(test_name, '_known') THEN 'warn'
               ELSE 'fail' END AS outcome
FROM counts
