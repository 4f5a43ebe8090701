-- uses: silver_flights
SELECT flight_id, callsign, registration,
       coalesce(airline_icao, nullif(left(upper(trim(callsign, ' ')), 3), '')) AS airline_icao,
       departure_icao, arrival_icao, scheduled_departure, scheduled_arrival,
       actual_departure, actual_arrival,
       CASE WHEN status IN ('landed', 'scheduled', 'cancelled', 'diverted', 'active', 'en-route')
            THEN status END AS status,
       if(data_source = 'movement', NULL, delay_minutes) AS delay_minutes,
       cancelled, data_source,
       coalesce(ingestion_date, strftime(collected_at, '%Y-%m-%d')) AS ingestion_date, collected_at
FROM silver_flights
