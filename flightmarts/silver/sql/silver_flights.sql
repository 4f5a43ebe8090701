-- uses: checked_flights
SELECT flight_id, callsign, registration, airline_icao, airline_name,
       departure_icao, departure_iata, arrival_icao, arrival_iata,
       scheduled_departure, scheduled_arrival, actual_departure, actual_arrival,
       regexp_replace(lower(regexp_replace(status, '^\s+|\s+$', '', 'g')),
                      '^en[_ ]?route$', 'en-route') AS status,
       CASE WHEN isfinite(delay_minutes) THEN greatest(delay_minutes, 0) END AS delay_minutes,
       coalesce(cancelled, false) AS cancelled, data_source, collected_at, ingestion_date, seq
FROM checked_flights
WHERE valid
QUALIFY row_number() OVER (
    PARTITION BY flight_id
    ORDER BY (departure_icao IS NULL)::INT + (arrival_icao IS NULL)::INT,
             collected_at DESC, seq DESC) = 1
