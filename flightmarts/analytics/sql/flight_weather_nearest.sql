-- uses: fact_flights, silver_weather
SELECT flight_id, departure_icao, scheduled_departure, status, delay_minutes, observed_at,
       weather_condition, temperature_c, wind_speed_ms, visibility_m,
       CASE WHEN observed_at IS NOT NULL THEN coalesce(
           visibility_m < 3000 OR wind_speed_ms * 3.6 > 50
           OR weather_condition IN ('Thunderstorm', 'Snow', 'Fog', 'Blizzard'), false)
       END AS is_adverse
FROM fact_flights
LEFT JOIN silver_weather ON station_icao = departure_icao
                        AND abs(epoch(observed_at - scheduled_departure)) <= 3600
QUALIFY row_number() OVER (
    PARTITION BY flight_id ORDER BY abs(epoch(observed_at - scheduled_departure)), observed_at) = 1
