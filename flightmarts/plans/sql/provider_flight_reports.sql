-- uses: movement_normalise, schedule_normalise
SELECT * EXCLUDE (scheduled_departure, scheduled_arrival, actual_departure, actual_arrival),
       strftime(COLUMNS('^(scheduled|actual)_'), '%Y-%m-%dT%H:%M:%S'),
       row_number() OVER (ORDER BY payload_id, item_no) AS seq,
       NULL::VARCHAR AS registration, NULL::VARCHAR AS airline_name,
       NULL::VARCHAR AS departure_iata, NULL::VARCHAR AS arrival_iata,
       NULL::VARCHAR AS ingestion_date
FROM (SELECT * FROM movement_normalise UNION ALL BY NAME SELECT * FROM schedule_normalise)
