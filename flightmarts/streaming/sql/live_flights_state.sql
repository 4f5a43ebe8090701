SELECT flight_id, callsign, departure_icao, arrival_icao, status, delay_minutes, data_source,
       collected_at, seq
FROM flight_reports
WHERE flight_id <> ''
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY collected_at DESC, seq DESC) = 1
    AND collected_at >= (SELECT max(collected_at) FROM flight_reports) - INTERVAL 12 HOUR
ORDER BY collected_at DESC, flight_id
LIMIT 20000
