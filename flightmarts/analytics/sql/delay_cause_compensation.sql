-- uses: flight_weather_nearest, flight_emission_estimates
SELECT flight_id,
       CASE WHEN status = 'cancelled' THEN 'CANCELLED' WHEN delay_minutes IS NULL THEN 'UNKNOWN'
            WHEN delay_minutes <= 0 THEN 'ON_TIME' WHEN is_adverse THEN 'WEATHER'
            WHEN delay_minutes > 30 THEN 'CARRIER' ELSE 'OPERATIONAL' END AS delay_cause,
       CASE WHEN delay_cause IN ('CANCELLED', 'UNKNOWN') THEN NULL
            WHEN delay_cause <> 'CARRIER' OR delay_minutes < 180 THEN 0
            WHEN estimated_distance_km IS NULL THEN NULL
            WHEN estimated_distance_km < 1500 THEN 250
            WHEN estimated_distance_km <= 3500 THEN 400
            WHEN delay_minutes < 240 THEN 300 ELSE 600 END AS compensation_eur
FROM flight_weather_nearest JOIN flight_emission_estimates USING (flight_id)
