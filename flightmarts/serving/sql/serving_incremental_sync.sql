-- uses: fact_flights
SELECT flight_id, departure_icao, arrival_icao,
       strftime(COLUMNS(['scheduled_departure', 'actual_arrival']), '%Y-%m-%dT%H:%M:%S+00:00'),
       status, delay_minutes, cancelled::INT AS cancelled,
       epoch_us(collected_at) // 1000 AS collected_ms,
       if(collected_at <= (SELECT max(collected_at) FROM flight_reports) - INTERVAL 24 HOUR, 1, 2)
           AS sync_run
FROM fact_flights
