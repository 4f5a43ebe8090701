-- uses: airport_metrics, airline_rankings, weather_impact, hourly_delay_profile, dim_route
-- uses: emission_factors, station_weather_summary, live_positions_state, fact_flights
WITH candidates AS (
    SELECT 'busiest-hub' AS story, airport_icao AS subject,
           100 * total_flights / (SELECT count(*) FROM fact_flights) AS metric
    FROM airport_metrics
    UNION ALL
    SELECT 'punctuality-league', airline_icao, on_time_rate - min(on_time_rate) OVER ()
    FROM airline_rankings QUALIFY count(on_time_rate) OVER () > 1
    UNION ALL
    SELECT 'weather-penalty', weather_condition, avg_delay_minutes - min(avg_delay_minutes) OVER ()
    FROM weather_impact QUALIFY count(avg_delay_minutes) OVER () > 1
    UNION ALL
    SELECT 'peak-hour', printf('%02d', hour_of_day), flight_count FROM hourly_delay_profile
    UNION ALL
    SELECT 'network-reach', origin || '-' || destination, distance_km FROM dim_route
    UNION ALL
    SELECT 'emissions', aircraft_type, co2_kg_per_hour FROM emission_factors
    UNION ALL
    SELECT 'live-weather', windiest_station, max_wind_speed_ms
    FROM station_weather_summary WHERE flight_category IS NULL
    UNION ALL
    SELECT 'live-airspace', count(*)::VARCHAR, avg(nullif(altitude, 0)) FROM live_positions_state
    UNION ALL
    SELECT 'delay-burden', if(share > 0.3, 'critical', 'warning'), share
    FROM (SELECT avg(if(delay_minutes > 15 AND status <> 'cancelled', 1, 0)) AS share
          FROM fact_flights)
)
SELECT * FROM candidates
WHERE metric IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY story ORDER BY metric DESC, subject) = 1
