-- uses: bus_drain_to_bronze
SELECT seq, collected_at,
       unnest(json_transform(payload, '{
           "flight_id": "VARCHAR", "callsign": "VARCHAR", "registration": "VARCHAR",
           "airline_icao": "VARCHAR", "airline_name": "VARCHAR",
           "departure_icao": "VARCHAR", "departure_iata": "VARCHAR",
           "arrival_icao": "VARCHAR", "arrival_iata": "VARCHAR",
           "scheduled_departure": "VARCHAR", "scheduled_arrival": "VARCHAR",
           "actual_departure": "VARCHAR", "actual_arrival": "VARCHAR",
           "status": "VARCHAR", "data_source": "VARCHAR", "ingestion_date": "VARCHAR"}')),
       try_cast((payload -> 'delay_minutes')::VARCHAR AS DOUBLE) AS delay_minutes,
       (payload -> 'cancelled')::VARCHAR = 'true' AS cancelled
FROM bus_drain_to_bronze
WHERE dataset = 'flights'
