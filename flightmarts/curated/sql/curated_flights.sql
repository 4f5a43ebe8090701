-- uses: utc_times
WITH trimmed AS (
    SELECT trim(COLUMNS(['data_source', 'callsign', 'departure_icao', 'arrival_icao', 'flight_id',
                         'scheduled_departure', 'status']), ' '),
           delay_minutes, collected_at, seq
    FROM flight_reports
)
SELECT if(data_source = 'movement', 'fact_flights', 'fact_schedules') AS curated_table,
       callsign, departure_icao, arrival_icao, collected_at::DATE AS partition_date, flight_id,
       instant AS scheduled_departure, status,
       CASE WHEN isfinite(delay_minutes) THEN delay_minutes END AS delay_minutes, collected_at, seq
FROM trimmed t LEFT JOIN utc_times ON text = t.scheduled_departure
WHERE data_source IN ('movement', 'schedule')
QUALIFY row_number() OVER (
    PARTITION BY data_source, callsign, departure_icao, arrival_icao, partition_date
    ORDER BY collected_at DESC, seq DESC) = 1
